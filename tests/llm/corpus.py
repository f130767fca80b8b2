"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    " leading and trailing ",
    "wide" + " " * 37 + "gap",
    "line\r\nbreaks\n\n and\ttabs",
    "ÉÀ Straße ñandú Ωμέγα привет",
    "日本語のテキスト 🙂👩‍👩‍👧 é",
    "no break   and em \u0085 space",
    "nul \x00 and \x1f controls",
    "<s> <unk> </s> <0x41> <|endoftext|> it's they'll 12345",
    "x" * 3_000,
]
# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "carried fields secrets draw lane rank number turn node id digest leads row count _slice"
).split() + ["Score", "predicted", "position", "ids", "a.b c"]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return (
        " ".join(token + rng.choices(["", ",", "."], [8, 1, 1])[0] for token in tokens)
        + "."
    )


def table(table_name: str, rows) -> pa.Table:
    """Build an Arrow corpus table from tuples, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows)).repartition(3)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return make_dataframe(spark, "documents", enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to ``data_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table from ``data_dir`` as a list of tuples."""
    rows = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()
