"""Table readers and helpers. Table ``name`` is the file or folder ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.sources.schemas import TABLES

# Approximate micro-batch size when processing a backlog; limits reprocessing after a failure.
STREAM_BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files added to its folder later."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", STREAM_BATCH_BYTES
    )
    # The file source rejects a plain file path, but accepts a glob matching a file or folder.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small local relation from ``rows``, so the optimizer knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``spark``, so it runs with that session's configuration."""
    # A union uses the session of its left side, and the optimizer prunes the empty relation.
    return literal_table(spark, df.schema).union(df)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    input_columns = set(df.columns)
    cols = [
        F.col(name) if name in input_columns else lit(None) for name in schema.names
    ]
    return df.select(
        [col.cast(f.dataType).alias(f.name) for col, f in zip(cols, schema)]
    )
