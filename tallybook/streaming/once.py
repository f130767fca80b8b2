"""Helpers for exactly-once processing despite duplicate input rows and replayed batches.

Duplicates can arrive arbitrarily late, so deduplication needs the full history. When a batch
touches only a few keys, such as the matches in progress, that history is kept in a table and
executors hold no state. When a batch can touch any key, it is kept in Spark's state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, current_timestamp, lit
from pyspark.sql.types import StructType

from tallybook.operators.groups import merge_duplicates
from tallybook.sources.scratch import materialize
from tallybook.sources.versioned import VersionedTable

# Number of batches before a table is compacted into one directory. History tables are much larger
# than their aggregates and need no merge on read, so they are compacted less often.
LIVE_COMPACTION_THRESHOLD = 50
HISTORY_COMPACTION_THRESHOLD = 1000

BatchWriter = Callable[[DataFrame, str], object]


def open_live_table(
    spark: SparkSession, path: str, schema: StructType, key_cols: Sequence[str]
) -> VersionedTable:
    """Open a keyed table for per-batch upserts, compacted often to keep reads fast."""
    return VersionedTable(
        spark, path, schema, key_cols, compact_after=LIVE_COMPACTION_THRESHOLD
    )


def open_history_table(
    spark: SparkSession, path: str, schema: StructType
) -> VersionedTable:
    """Open an append-only table."""
    return VersionedTable(
        spark, path, schema, compact_after=HISTORY_COMPACTION_THRESHOLD
    )


def append_unseen(
    table: VersionedTable,
    batch_df: DataFrame,
    existing_df: DataFrame,
    cluster_col: str,
    label: str,
) -> DataFrame:
    """Append and return the distinct rows of ``batch_df`` that are not in ``existing_df``.

    Rows are clustered by the non-null column ``cluster_col`` so that later batches can read only
    the rows they need. A group is split if it is too large for one task.
    """
    combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        batch_df.withColumn("_is_new", lit(True))
    )

    def filter_new_rows(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(table.schema.names).agg(
            bool_and("_is_new").alias("_is_new")
        )
        return distinct_df.filter("_is_new").sortWithinPartitions(cluster_col)

    return table.append(
        merge_duplicates(combined_df, [cluster_col], filter_new_rows), label
    )


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the batch where it first appears.

    ``dropDuplicates`` shuffles every copy of a row to one task, whereas an aggregation combines
    them map-side. A combination is new if and only if its first and last batch times are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def stateful_sink(
    table: VersionedTable, writer: BatchWriter | None = None
) -> BatchWriter:
    """Return an idempotent batch writer that saves a stateful stream to ``table``.

    Uses ``writer`` if given; otherwise upserts into a keyed table or appends to an unkeyed one.
    """
    writer = writer or (table.put if table.key else table.append)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # The batch is already written, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            writer(batch_df, label)

    return write_batch


def add_to_totals(totals: VersionedTable, increments: DataFrame, label: str) -> None:
    """Add ``increments`` to the stored totals, upserting only the affected keys."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in totals.schema.names
        if name not in totals.key
    ]
    updated_df = increments.groupBy(totals.key).agg(*sum_exprs)
    if totals.exists():
        batch_totals_df = materialize(updated_df)
        existing_df = totals.read(batch_totals_df.select(totals.key), before=label)
        updated_df = (
            batch_totals_df.unionByName(existing_df).groupBy(totals.key).agg(*sum_exprs)
        )
    totals.put(updated_df, label)
