"""Threshold crossings: the number of events needed for a running total to reach a target.

Events are grouped by non-null ``keys`` and sorted by ``order_by``, then by their integer ``value``.
A *race* is a (group, target) pair. If ``overshoot`` is set, a total that exceeds the target by more
than that amount does not count as reaching it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tallybook.operators.groups import materialize_groups
from tallybook.operators.hot_keys import is_large_group
from tallybook.operators.ordered import over_groups, over_small_groups, running_sum


def race_aggregates(value: Column | str) -> list[Column]:
    """Return aggregates for a group's ``events`` count and ``gains``, an upper bound on its total."""
    return [count(value).alias("events"), F.sum(greatest(value, lit(0))).alias("gains")]


def find_threshold_crossings(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    targets: Sequence[int],
    overshoot: int | None = None,
) -> DataFrame:
    """Return one row per group and positive target that the group reaches.

    The result has the keys, ``target``, ``events_taken``, ``total_then``, the ``order_by``
    columns of the event that first reaches the target, and the group's ``final_total``.
    """
    groups = events.groupBy(*keys).agg(
        *race_aggregates(value), F.sum(value).alias("final_total")
    )
    races = groups.withColumn("target", explode(lit(sorted(set(targets)))))
    return resolve_races(events, races, keys, order_by, value, overshoot).select(
        *keys, "target", "events_taken", "total_then", *order_by, "final_total"
    )


def resolve_races(
    events: DataFrame,
    races: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    overshoot: int | None = None,
) -> DataFrame:
    """Return the ``races`` that reach their target.

    ``races`` has one row per group and ``target``, with the :func:`race_aggregates` columns. The
    result adds ``events_taken``, ``total_then`` and the ``order_by`` columns of the first crossing.
    """
    steps = _running_totals(events.select(*keys, *order_by, value), races, list(keys))
    previous_total = col("_total") - col("_copies") * col(value)
    copies_needed = _copies_needed(previous_total, col(value), overshoot)
    total = previous_total + copies_needed * col(value)
    reached = (copies_needed <= col("_copies")) & (total >= col("target"))
    if overshoot is not None:
        reached &= total <= col("target") + overshoot
    crossing = struct(
        (col("_events") - col("_copies") + copies_needed).alias("events_taken"),
        total.alias("total_then"),
        *order_by,
    )
    first_crossings = (
        steps.filter(reached)
        .groupBy(races.columns)
        .agg(F.min(crossing).alias("_first"))
    )
    return first_crossings.select(*races.columns, "_first.*")


def _running_totals(events: DataFrame, races: DataFrame, keys: list[str]) -> DataFrame:
    """Compute running totals per reachable target. Each row represents ``_copies`` equal events."""
    order_by = events.columns[len(keys) :]
    # Most targets are unreachable, so their events are pruned before sorting. Large groups are
    # retained regardless, so that hot keys are detected and kept out of the ordinary join.
    reachable = col("target").between(1, col("gains"))
    races, hot = materialize_groups(
        races.filter(reachable | is_large_group("events")), keys, "events"
    )
    measures = {
        "_events": running_sum("_copies"),
        "_total": running_sum(col("_copies") * col(order_by[-1])),
    }

    def accumulate_per_event(df: DataFrame) -> DataFrame:
        steps = df.withColumn("_copies", lit(1)).join(races.filter(reachable), keys)
        return over_small_groups(steps, [*keys, "target"], order_by, **measures)

    def accumulate_preaggregated(df: DataFrame) -> DataFrame:
        steps = df.groupBy(df.columns).agg(count("*").alias("_copies"))
        steps = steps.join(broadcast(races.filter(reachable & hot.match())), keys)
        return over_groups(steps, [*keys, "target"], order_by, **measures)

    return hot.route(events, accumulate_per_event, accumulate_preaggregated)


def _copies_needed(
    previous_total: Column, value: Column, overshoot: int | None
) -> Column:
    """Return the minimum number of identical events (at least one) that could reach the target."""
    threshold = col("target")
    if overshoot is not None:
        threshold = when(value < 0, threshold + overshoot).otherwise(threshold)
    return greatest(ceil(try_divide(threshold - previous_total, value)), lit(1))
