"""Single-pass approximate ledger aggregates using fixed-size sketches."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallybook.functions.dates import month_start
from tallybook.functions.sketches import hll_sketch
from tallybook.sources.schemas import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
CENT = Decimal("0.01")


def build_monthly_sketches(ledger: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of sale references and vouchers per source system and month."""
    return (
        ledger.dropna(subset=["source_system_id", "txn_date"])
        .groupBy("source_system_id", month_start("txn_date").alias("txn_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch(col("source_system_txn_id")).alias("refs"),
            hll_sketch(col("voucher_code")).alias("vouchers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct references and vouchers from sketches, per month and overall (``all``)."""
    periods = array(date_format("txn_month", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("source_system_id", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("refs")).alias("approx_refs"),
            hll_sketch_estimate(hll_union_agg("vouchers")).alias("approx_vouchers"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Return each account's exact min and max amounts and approximate p50, p90 and p99.

    The sketch stores integer cents, so every estimate is an amount that was actually posted.
    """
    cents = (col("txn_amt") * 100).cast("long")
    account_stats = (
        ledger.dropna(subset=["txn_amt"])
        .groupBy("acc_no")
        .agg(
            count("*").alias("line_count"),
            F.min("txn_amt").alias("min_amt"),
            F.max("txn_amt").alias("max_amt"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: (kll_sketch_get_quantile_bigint("sketch", lit(quantile)) * CENT).cast(
            MONEY
        )
        for name, quantile in QUANTILES.items()
    }
    return account_stats.withColumns(estimates).drop("sketch")
