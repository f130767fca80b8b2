"""Streaming monitors for transactions and file notifications."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, when, window

from tallybook.functions.file_keys import (
    AVRO,
    OTHER,
    PARQUET,
    notification_object_keys,
    file_format,
)
from tallybook.functions.money import money_sum
from tallybook.functions.numbers import or_zero, ratio
from tallybook.plans.intake.quality import (
    POSTING_REJECT_REASONS,
    is_postable,
    posting_reject_reason,
)
from tallybook.sources.schemas import TIMESTAMP_NTZ, LONG, TRANSACTIONS, build_schema
from tallybook.streaming.job import StreamJob
from tallybook.streaming.once import (
    add_to_totals,
    deduplicate_stream,
    open_history_table,
    open_live_table,
    stateful_sink,
)

# Alert on a file if it has at least this many rows and more than one in five is invalid.
ALERT_MIN_ROWS = 10
ALERT_RATE_DENOMINATOR = 5

ARRIVAL_WINDOWS_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    event_count=LONG,
    empty_events=LONG,
    parquet_files=LONG,
    avro_files=LONG,
    other_files=LONG,
    broken_records=LONG,
)


def deduplicate_transactions(transactions_df: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate transactions across files and append them to ``unique_transactions``."""
    path = f"{output_dir}/unique_transactions"
    table = open_history_table(transactions_df.sparkSession, path, TRANSACTIONS)
    deduplicated_df = deduplicate_stream(transactions_df, TRANSACTIONS.names)
    checkpoint = f"{output_dir}/checkpoints/unique_transactions"
    return StreamJob(deduplicated_df, stateful_sink(table), table.read, checkpoint)


def reject_monitor(transactions_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ``reject_rates``: per-file reject counts by reason, with an alert flag."""
    total = col("txn_rows")
    rejected = col("txn_rows") - col("valid_rows")
    file_stats_df = (
        transactions_df.groupBy("file_key")
        .agg(
            count("*").alias("txn_rows"),
            count_if(is_postable()).alias("valid_rows"),
            *(
                count_if(posting_reject_reason() == reason).alias(reason)
                for reason in POSTING_REJECT_REASONS
            ),
            money_sum(when(is_postable(), col("trn_amount"))).alias("valid_amount"),
        )
        .withColumn("reject_share", ratio(rejected, total))
        .withColumn(
            "alert",
            (total >= ALERT_MIN_ROWS) & (ALERT_RATE_DENOMINATOR * rejected > total),
        )
    )
    path = f"{output_dir}/reject_rates"
    table = open_live_table(
        transactions_df.sparkSession, path, file_stats_df.schema, ["file_key"]
    )
    checkpoint = f"{output_dir}/checkpoints/reject_rates"
    return StreamJob(file_stats_df, stateful_sink(table), table.read, checkpoint)


def arrival_windows(events_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain ``arrival_windows``: notification and file counts per hourly tumbling window."""

    def count_files(target_format: str | None) -> Column:
        matching_keys = F.filter(
            notification_object_keys(),
            lambda key: file_format(key).eqNullSafe(target_format),
        )
        return or_zero(array_size(matching_keys))

    counts_df = events_df.select(
        "event_id",
        window("event_time", "1 hour")["start"].alias("window_start"),
        lit(1).alias("event_count"),
        (or_zero(array_size("records")) == 0).cast("int").alias("empty_events"),
        count_files(PARQUET).alias("parquet_files"),
        count_files(AVRO).alias("avro_files"),
        count_files(OTHER).alias("other_files"),
        count_files(None).alias("broken_records"),
    )
    spark = events_df.sparkSession
    table = open_live_table(
        spark, f"{output_dir}/arrival_windows", ARRIVAL_WINDOWS_SCHEMA, ["window_start"]
    )
    write_batch = stateful_sink(table, partial(add_to_totals, table))
    deduplicated_df = deduplicate_stream(counts_df, counts_df.columns)
    return StreamJob(
        deduplicated_df,
        write_batch,
        table.read,
        f"{output_dir}/checkpoints/arrival_windows",
    )
