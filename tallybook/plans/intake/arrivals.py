"""Reports on file-arrival notifications and a trigger that starts one run per notification.

The trigger reads only a notification's first record and does not deduplicate files. These reports
show the resulting gaps and duplicates; :mod:`tallybook.streaming.postings` posts every file
exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from tallybook.functions.dates import month_start
from tallybook.functions.file_keys import (
    OTHER,
    PARQUET,
    notification_object_keys,
    file_format,
)
from tallybook.functions.money import money_sum
from tallybook.functions.numbers import or_zero
from tallybook.operators.groups import join_lookup
from tallybook.operators.ordered import over_groups, over_small_groups, running_sum
from tallybook.operators.quantiles import with_cumulative_counts, percentile
from tallybook.plans.intake.quality import is_postable, filter_postable_sales
from tallybook.sources.schemas import TRANSACTIONS
from tallybook.sources.scratch import materialize

STATUS_ACCEPTED = 200
STATUS_FAILED = 500


def _parse_dispatch_events(events: DataFrame) -> DataFrame:
    first_record = get("records", 0)["s3"]
    bucket = first_record["bucket"]["name"]
    key = first_record["object"]["key"]
    error = when(bucket.isNull() | key.isNull(), "malformed_event").when(
        file_format(key) == OTHER, "unsupported_format"
    )
    return events.select(
        "event_id",
        "event_time",
        bucket.alias("bucket"),
        key.alias("file_key"),
        nullif(file_format(key), lit(OTHER)).alias("file_format"),
        when(error.isNull(), STATUS_ACCEPTED)
        .otherwise(STATUS_FAILED)
        .alias("status_code"),
        error.alias("error_kind"),
    )


def dispatch(events: DataFrame) -> DataFrame:
    """Return each notification's posting run arguments, or the error that prevents the run."""
    return _parse_dispatch_events(events).drop("event_time")


def build_posting_run_log(
    events: DataFrame, transactions: DataFrame, last_txn_id: int, lines_per_sale: int
) -> DataFrame:
    """Return each run's read, rejected and posted counts, with ID ranges assigned in arrival order.

    A file with two notifications is posted twice. A run on an Avro file reads no rows.
    """
    invalid_row = when(~is_postable(), struct(*TRANSACTIONS.names))
    file_stats = transactions.groupBy("file_key").agg(
        lit(PARQUET).alias("file_format"),
        count("*").alias("rows_read"),
        count_distinct(invalid_row).alias("rows_rejected"),
        (lines_per_sale * count_if(is_postable())).alias("lines_posted"),
    )
    runs = (
        _parse_dispatch_events(events)
        .filter(col("status_code") == STATUS_ACCEPTED)
        .select("event_id", "event_time", "file_key", "file_format")
        .distinct()
    )
    runs = join_lookup(
        runs, materialize(file_stats), ["file_key", "file_format"], "left"
    ).fillna(0)
    runs = over_groups(
        runs, [], ["event_time", "event_id"], so_far=running_sum("lines_posted")
    )
    end_txn_id = when(col("lines_posted") > 0, last_txn_id + col("so_far"))
    return runs.select(
        "event_id",
        "file_key",
        "file_format",
        "rows_read",
        "rows_rejected",
        "lines_posted",
        (end_txn_id - col("lines_posted") + 1).alias("first_txn_id"),
        end_txn_id.alias("last_txn_id"),
    )


def explode_file_notifications(events: DataFrame) -> DataFrame:
    """Return one row per notification record with a file key, plus its zero-based ``record_no``."""
    records = posexplode(notification_object_keys()).alias("record_no", "file_key")
    return events.select("event_id", "event_time", records).filter(
        col("file_key").isNotNull()
    )


def audit_landing(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile notifications with landed rows to show whether each file is posted exactly once."""
    event_counts = (
        explode_file_notifications(events)
        .groupBy("file_key", "event_id")
        .agg(F.min("record_no").alias("record_no"))
        .groupBy("file_key")
        .agg(
            count("*").alias("event_count"),
            count_if(col("record_no") == 0).alias("first_record_events"),
        )
    )
    row_counts = transactions.groupBy("file_key").agg(count("*").alias("source_rows"))
    status = (
        when(col("event_count") == 0, "unannounced")
        .when(file_format("file_key") != PARQUET, "not_read")
        .when(col("first_record_events") == 0, "missed")
        .when(col("source_rows") == 0, "empty")
        .when(col("first_record_events") > 1, "posted_again")
        .otherwise("posted_once")
    )
    files = event_counts.join(row_counts, "file_key", "full").fillna(0)
    return files.select(
        "file_key",
        file_format("file_key").alias("file_format"),
        "event_count",
        "first_record_events",
        "source_rows",
        status.alias("status"),
    )


def arrival_lag(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize sales arrival lag in days, and prior-month sales totals, per arrival month."""
    arrivals = explode_file_notifications(events).groupBy("file_key")
    arrivals = arrivals.agg(F.min("event_time").cast("date").alias("arrived"))
    sales = (
        filter_postable_sales(transactions)
        .groupBy("file_key", "txn_date")
        .agg(count("*").alias("rows"), money_sum("trn_amount").alias("amount"))
        .filter(col("txn_date").isNotNull())
    )
    is_prior_month = col("txn_date") < month_start("arrived")
    lags = (
        sales.join(arrivals, "file_key")
        .groupBy(
            month_start("arrived").alias("arrival_month"),
            datediff("arrived", "txn_date").alias("lag"),
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(is_prior_month, col("rows"))).alias("prior_rows"),
            money_sum(when(is_prior_month, col("amount"))).alias("prior_amount"),
        )
    )
    # Window partitions stay small: two-digit years limit distinct lags to a century's worth of days.
    return (
        with_cumulative_counts(
            lags, ["arrival_month"], "lag", "rows", over=over_small_groups
        )
        .groupBy("arrival_month")
        .agg(
            F.sum("rows").alias("txn_rows"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            or_zero(F.sum(when(col("lag") < 0, col("rows")))).alias("future_rows"),
            or_zero(F.sum("prior_rows")).alias("prior_month_rows"),
            money_sum("prior_amount").alias("prior_month_amount"),
        )
    )
