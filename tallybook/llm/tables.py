"""Read the corpus tables from a data directory and assign documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallybook.sources.folders import locate
from tallybook.sources.tables import table_path

# A Parquet file up to this size is usually a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file across all cores.

    The columns are ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
    """
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    file_system, hadoop_path = locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the binary ``label_col`` (aliased to ``label``) from the labels table."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", col(label_col).alias("label"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test ``crc32(doc_id) % num_folds == fold`` on the id cast to string; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
