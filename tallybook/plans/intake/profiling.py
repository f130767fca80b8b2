"""Profiling of incoming transactions for anomalies that row-level checks cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, count, inline, lit

from tallybook.functions.dates import month_start
from tallybook.functions.numbers import ratio
from tallybook.operators.quantiles import (
    with_cumulative_counts,
    clamp,
    median,
    median_bounds,
)
from tallybook.plans.intake.quality import filter_postable_sales
from tallybook.sources.scratch import materialize

OUTLIER_MAD_THRESHOLD = 5

PROFILED_COLUMNS = ("code", "tdate", "file_key")
# The sketch error is below 0.1% of the row count, so no value with a 1% frequency can be missed.
SKETCH_MAX_ITEMS = 4096
MIN_FREQUENT_SHARE = 0.0075
# Exceeds the maximum number of values that can each reach MIN_FREQUENT_SHARE.
MAX_CANDIDATES = 200


def _monthly_median(rates: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return the median per month. Safe to broadcast: two-digit years allow at most 1,200 rows."""
    values = rates.select("txn_month", value.alias("value"))
    bounds = values.groupBy("txn_month").agg(median_bounds("value").alias("middle"))
    histogram = (
        values.join(broadcast(bounds), "txn_month")
        .groupBy("txn_month", clamp("value", "middle").alias("value"))
        .count()
    )
    by_month = with_cumulative_counts(
        histogram, ["txn_month"], "value", "count"
    ).groupBy("txn_month")
    return broadcast(materialize(by_month.agg(median("value").alias(output_col))))


def find_vat_outliers(
    transactions: DataFrame, threshold: float = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Return sales whose VAT rate is more than ``threshold`` MADs from the monthly median.

    The median absolute deviation (MAD), returned as ``spread``, is robust to outliers. Both
    medians are exact. Sales with an unparseable date have no month and are excluded.
    """
    sales = (
        filter_postable_sales(transactions)
        .dropna(subset=["vat"])
        .select(
            "trn_ref_id",
            "file_key",
            month_start("txn_date").alias("txn_month"),
            "trn_amount",
            "vat",
            ratio("vat", "trn_amount").alias("vat_rate"),
        )
    )
    rates = materialize(sales.select("txn_month", "vat_rate"))
    abs_deviation = F.abs(col("vat_rate") - col("median_rate"))
    medians = _monthly_median(rates, col("vat_rate"), "median_rate")
    monthly_mad = _monthly_median(
        rates.join(medians, "txn_month"), abs_deviation, "spread"
    )
    return (
        sales.join(medians, "txn_month")
        .join(monthly_mad, "txn_month")
        .filter(abs_deviation > threshold * col("spread"))
        .select(*sales.columns, "median_rate", "spread")
    )


def find_frequent_values(transactions: DataFrame) -> DataFrame:
    """Find voucher codes, dates and files that occur in about 1% of rows or more, in one pass."""
    sketches = [
        call_function(
            "approx_top_k", col(name), lit(MAX_CANDIDATES), lit(SKETCH_MAX_ITEMS)
        )
        for name in PROFILED_COLUMNS
    ]
    summary = transactions.agg(count("*"), *sketches).toDF(
        "total_rows", *PROFILED_COLUMNS
    )
    is_frequent = col("count") >= MIN_FREQUENT_SHARE * col("total_rows")
    return (
        summary.unpivot(
            "total_rows", list(PROFILED_COLUMNS), "column_name", "candidates"
        )
        .select("column_name", inline("candidates"), "total_rows")
        .filter(col("item").isNotNull() & is_frequent)
        .withColumnsRenamed({"item": "frequent_value", "count": "approx_rows"})
    )
