"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallybook.llm.grid_join import cluster_embeddings
from tallybook.llm.language_model import score_with_language_model
from tallybook.llm.mixing import mix_sources, build_tempered_mix_config
from tallybook.llm.pieces import encode_pieces
from tallybook.llm.quality import QualityModel, score_quality, train_quality_model
from tallybook.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from tallybook.llm.simhash import cluster_by_simhash
from tallybook.llm.tables import in_fold, read_documents, read_embeddings, read_labels
from tallybook.llm.token_files import read_token_files, write_token_files
from tallybook.llm.top_k import quantize, top_k_by_inner_product
from tallybook.llm.toxicity import score_toxicity, train_toxicity_model
from tallybook.llm.word_cache import resolve_tokenizer_file
from tallybook.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights sources above the median size."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source")
    return mix_sources(docs, build_tempered_mix_config(docs))


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, validated against the library and by decoding them."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return encode_pieces(docs, resolve_tokenizer_file(PIECE_MODEL)).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity and find offending sentences, holding out 25% of the labels."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on a data directory, holding out 20% of the labels."""
    labels = read_labels(spark, sf_dir, "quality").filter(~in_fold(0, 5))
    return train_quality_model(read_documents(spark, sf_dir), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, sf_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_path = output_dir or scratch_path(spark)
    docs = read_documents(spark, sf_dir)
    write_token_files(
        docs, output_path, resolve_tokenizer_file(BYTE_TOKENIZER), end_id=2
    )
    stored = read_token_files(spark, output_path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantized to 1/256 steps."""
    quantized = quantize(col("embedding"), 256).alias("embedding")
    vectors = read_embeddings(spark, sf_dir).select("vec_id", quantized)
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind, a hash of the regex spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*KINDS)).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under two models trained on 90% of the corpus."""
    docs = read_documents(spark, sf_dir)
    return score_with_language_model(
        docs, in_fold(0, 10), resolve_tokenizer_file(PIECE_MODEL)
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster among those with the same label."""
    return cluster_embeddings(read_embeddings(spark, sf_dir), min_cosine=0.93)
