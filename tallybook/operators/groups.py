"""Skew-aware joins and per-key aggregations that stay parallel when one key dominates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length

from tallybook.functions.numbers import or_zero
from tallybook.operators.hot_keys import HotKeys, Transform, is_large_group
from tallybook.session import choose_min_task_count
from tallybook.sources.scratch import materialize_with_metrics

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = 64 * 2**20
# Upper bound on a value's size in Spark's memory, excluding string contents.
BYTES_PER_VALUE = 24
# Bounds for tasks that hold all their rows in memory: amortize task overhead, but still fit.
LEAST_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table with only a few rows per key.

    The lookup is broadcast if its measured size is small. Otherwise both sides are shuffled, with
    hot keys salted. Either side may be read twice, so materialize expensive inputs first.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return HotKeys.estimate(rows, keys).join(rows, lookup, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a DataFrame of primitive columns is small enough to broadcast."""
    return df.agg(_size_in_bytes(df)).first()[0] <= BROADCAST_BYTES


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join ``rows`` to ``groups``, which has one row per key and its row count in ``size``.

    Like :func:`join_lookup`, but for aggregates of ``rows`` itself: the join is null-safe,
    and the hot keys are known without sampling.
    """
    groups, hot = materialize_groups(groups, keys, size)
    return hot.unsalt(
        join_null_safe(hot.scatter(rows), hot.repeat(groups), hot.salted_keys)
    )


def materialize_groups(
    groups: DataFrame, keys: Sequence[str], size: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize per-group aggregates and detect hot keys from the row counts in ``size``.

    The result carries a broadcast hint if it is small enough.
    """
    groups, metrics = materialize_with_metrics(
        groups, large=count_if(is_large_group(size)), bytes=_size_in_bytes(groups)
    )
    hot = (
        HotKeys.count(groups, keys, col(size))
        if metrics["large"]
        else HotKeys.none(groups, keys)
    )
    return (broadcast(groups) if metrics["bytes"] <= BROADCAST_BYTES else groups), hot


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add per-group aggregates to each row, treating null as a regular key.

    Ordinary groups need one shuffle. The rows of hot groups are not shuffled. ``rows`` is read
    more than once, so materialize it first if it is expensive.
    """

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    def aggregate_with_broadcast(df: DataFrame) -> DataFrame:
        groups = df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
        return join_null_safe(df, broadcast(groups), keys)

    return HotKeys.estimate(rows, keys).route(
        rows, aggregate_with_window, aggregate_with_broadcast
    )


def merge_duplicates(
    rows: DataFrame, keys: Sequence[str], merge: Transform
) -> DataFrame:
    """Apply ``merge``, which groups by ``keys`` and other columns and barely reduces the row count.

    Such an aggregation holds a task's whole input in memory, so the rows are first repartitioned by
    ``keys``, with a partition count that scales with the input. Hot keys skip the repartition so
    that their duplicates are not shuffled to a single task. ``rows`` is read more than once.
    """
    hot = HotKeys.estimate(rows, keys)
    num_tasks = choose_min_task_count(
        rows.sparkSession, hot.total_rows, LEAST_ROWS_PER_TASK, MOST_ROWS_PER_TASK
    )
    return hot.route(
        rows, ordinary=lambda df: merge(df.repartition(num_tasks, *keys)), hot=merge
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a DataFrame of primitive columns."""
    string_sizes = [
        or_zero(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return or_zero(F.sum(sum(string_sizes, lit(BYTES_PER_VALUE * len(df.columns)))))
