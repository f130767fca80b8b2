"""Apply puts (full-row upserts by key) to the ledger and report the resulting changes.

The put with the latest ``put_at`` wins, then the highest ``put_id``. Its nulls overwrite values.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from tallybook.functions.dates import month_start
from tallybook.functions.money import money_sum, signed_amount
from tallybook.operators.groups import materialize_groups
from tallybook.operators.keyed import latest_per_key, upsert
from tallybook.operators.ordered import (
    lead,
    over_groups,
    over_small_groups,
    lag,
    row_number,
)
from tallybook.sources.schemas import LEDGER, LINE_ATTRIBUTES, MONEY_TOTAL
from tallybook.sources.scratch import materialize
from tallybook.sources.versioned import publish

PUT_ORDER = ["put_at", "put_id"]


def _drop_null_keys(puts: DataFrame) -> DataFrame:
    return puts.filter(col("txn_id").isNotNull())


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest put for each non-null ``txn_id``."""
    return latest_per_key(_drop_null_keys(puts), ["txn_id"], PUT_ORDER)


def apply_puts(ledger: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the ledger with the latest puts upserted, adding ``put_id`` and ``merge_action``."""
    merged = upsert(
        ledger.select(LEDGER.names), materialize(get_latest_puts(puts)), ["txn_id"]
    )
    return merged.select(*LEDGER.names, "put_id", "merge_action")


def merge_puts(ledger: DataFrame, puts: DataFrame, output_dir: str) -> DataFrame:
    """Publish the upserted ledger as ``merged_ledger`` and null-key puts as ``keyless_puts``."""
    publish(puts.filter(col("txn_id").isNull()), f"{output_dir}/keyless_puts")
    return publish(apply_puts(ledger, puts), f"{output_dir}/merged_ledger")


def build_version_history(ledger: DataFrame, puts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every line; null validity bounds are open-ended.

    No-op puts do not create a version. Only lines that have puts are sorted.
    """
    puts_per_line = (
        _drop_null_keys(puts).groupBy("txn_id").agg(count("*").alias("puts"))
    )
    changed_ids, hot_keys = materialize_groups(puts_per_line, ["txn_id"], "puts")
    originals = ledger.join(changed_ids, "txn_id", "left_semi")
    versions = hot_keys.route(
        _drop_null_keys(puts).unionByName(originals, allowMissingColumns=True),
        ordinary=lambda states: _drop_unchanged_states(states, over_small_groups),
        hot=lambda states: _drop_unchanged_states(states.distinct(), over_groups),
    )
    unchanged = ledger.join(changed_ids, "txn_id", "left_anti").withColumn(
        "version_no", lit(1)
    )
    return versions.unionByName(unchanged, allowMissingColumns=True).select(
        "txn_id",
        "version_no",
        col("put_at").alias("valid_from"),
        "valid_to",
        *LINE_ATTRIBUTES.names,
    )


def _drop_unchanged_states(
    states: DataFrame, apply_window: Callable[..., DataFrame]
) -> DataFrame:
    """Drop consecutive duplicate states, including repeated puts, and version the rest."""
    attributes = struct(*LINE_ATTRIBUTES.names)
    states = apply_window(states, ["txn_id"], PUT_ORDER, before=lag(attributes))
    changes = states.filter(~attributes.eqNullSafe(col("before"))).drop("before")
    return apply_window(
        changes, ["txn_id"], PUT_ORDER, version_no=row_number(), valid_to=lead("put_at")
    )


def as_of(history: DataFrame, timestamp: datetime.datetime) -> DataFrame:
    """Return the ledger snapshot at a local time, from :func:`build_version_history` output."""
    as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired).select(LEDGER.names)


def balances_by_write_date(history: DataFrame) -> DataFrame:
    """Return each account's running balance at the end of every day a write affected it.

    A line version is added on the day it was written and subtracted on the day it was superseded.
    The row with a null ``written_on`` is the opening balance before any write.
    """
    validity_bounds = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "at", "sign"
    )
    movement = money_sum(col("sign") * signed_amount())
    daily_movements = (
        history.select("*", validity_bounds)
        .filter((col("sign") > 0) | col("at").isNotNull())
        .groupBy("acc_no", col("at").cast("date").alias("written_on"))
        .agg(F.sum("sign").alias("lines"), movement.alias("movement"))
    )
    # Each partition has one row per day, so high-volume accounts do not skew the window.
    running_window = Window.partitionBy("acc_no").orderBy("written_on")
    return daily_movements.select(
        "acc_no",
        "written_on",
        F.sum("lines").over(running_window).alias("line_count"),
        "movement",
        F.sum("movement").over(running_window).cast(MONEY_TOTAL).alias("balance"),
    )


def compute_restatement(ledger: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the accounts and months whose line count or signed amount the puts changed."""
    latest_puts = materialize(get_latest_puts(puts))
    replaced_ids = latest_puts.select("txn_id", lit(False).alias("after"))
    old_lines = ledger.join(replaced_ids, "txn_id", "left").fillna({"after": True})
    new_lines = latest_puts.select(*LEDGER.names, lit(True).alias("after"))
    lines = old_lines.withColumn("before", lit(True)).unionByName(
        new_lines.withColumn("before", lit(False))
    )
    amount_change = (col("amount_after") - col("amount_before")).cast(MONEY_TOTAL)
    return (
        lines.groupBy("acc_no", month_start("txn_date").alias("txn_month"))
        .agg(
            count_if("before").alias("lines_before"),
            count_if("after").alias("lines_after"),
            money_sum(when(col("before"), signed_amount())).alias("amount_before"),
            money_sum(when(col("after"), signed_amount())).alias("amount_after"),
        )
        .withColumn("amount_change", amount_change)
        .filter(
            (col("lines_before") != col("lines_after")) | (col("amount_change") != 0)
        )
    )
