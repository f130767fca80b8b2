"""Convert raw documents to training token ids: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages except the last preserve the input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallybook.llm.mixing import build_mixed_corpus, build_tempered_mix_config
from tallybook.llm.pieces import encode_pieces
from tallybook.llm.quality import drop_low_quality
from tallybook.llm.queries import PIECE_MODEL, quality_model
from tallybook.llm.secret_scan import redact_secrets
from tallybook.llm.simhash import drop_near_duplicates
from tallybook.llm.tables import read_documents
from tallybook.llm.word_cache import resolve_tokenizer_file
from tallybook.session import build_session, local_settings
from tallybook.sources.scratch import materialize_and_cleanup, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``.

    Null texts are scored as empty strings. If there are no labels, nothing is dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Exact duplicates also form a cluster. All null texts and texts without words share one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources (including null), downsampling those above the median size.

    A source ``r`` times the median size gets ``sqrt(r)`` times the weight, and rows beyond its
    quota are dropped. Rows are returned in interleaved order, so each output file is also mixed.
    """
    return build_mixed_corpus(docs, build_tempered_mix_config(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and their check columns. Null and empty texts get no ids."""
    return encode_pieces(docs, resolve_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args()
    spark = build_session(extra=local_settings(args.cores) if args.cores else None)
    run_pipeline(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
