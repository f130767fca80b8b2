"""Ordered window functions over groups of any size.

A Spark window sorts each group in one task, which fails for a whole table or a high-volume account.
This module range-partitions the rows into slices using sampled bounds. Each slice computes its
window locally, then applies a carry derived from one-row summaries of the neighbouring slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallybook.functions.numbers import as_column, or_zero
from tallybook.operators import hot_keys
from tallybook.operators.groups import join_null_safe
from tallybook.session import shuffle_tasks, choose_task_count
from tallybook.sources.scratch import materialize, materialize_with_metrics

SAMPLES_PER_SLICE = 100

_SLICE = "_slice"

# Either over_small_groups or over_groups.
Windowing = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    ``local`` evaluates it within one slice. ``summary`` aggregates a slice, given its sort columns.
    ``carry`` uses a window over the slice summaries to compute the contribution of the other
    slices, and ``combine`` merges the local value with that carry.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Sequence[Column | str]], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + or_zero(carry)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        local=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order_by: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_carry,
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum of a non-null value over the row's entire group."""
    return WindowMeasure(
        local=lambda rows: F.sum(value).over(_unbounded_frame(rows)),
        summary=lambda order_by: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add_carry,
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return the maximum over all preceding rows, or null for the first row."""
    return WindowMeasure(
        local=lambda rows: F.max(value).over(_preceding_frame(rows)),
        summary=lambda order_by: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def lag(value: Column | str) -> WindowMeasure:
    """Return the previous row's value, or null for the first row. Requires ascending order."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column | str) -> WindowMeasure:
    """Return the next row's value, or null for the last row. Requires ascending order."""
    return _offset_measure(value, F.lead, min_by)


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
    wrapped = struct(as_column(value).alias("value"))
    return WindowMeasure(
        local=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda order_by: boundary_fn(wrapped, struct(*order_by)),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def over_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` using a standard window, for groups that are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: m.combine(m.local(window), lit(None)) for name, m in measures.items()}
    )


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` over each group of ``keys``, or over all rows if there are no keys.

    ``order_by`` is ascending, nulls first, and must be unique within a group. Null is treated as
    a regular key. Slice bounds are computed up front, so the rows are shuffled only once.
    """
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    num_tasks = min(
        shuffle_tasks(rows.sparkSession), metrics["count"] // hot_keys.SMALL_GROUP_ROWS
    )
    if num_tasks < 2:
        return over_small_groups(materialized, keys, order_by, **measures)
    sliced = _with_slices(materialized, [*keys, *order_by], num_tasks, metrics["count"])
    slice_keys = [*keys, _SLICE]

    summaries = sliced.groupBy(slice_keys).agg(
        *(m.summary(order_by).alias(name) for name, m in measures.items())
    )
    carry_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carries = summaries.select(
        *slice_keys,
        *(
            m.carry(F.col(name), carry_window).alias(f"_carry_{name}")
            for name, m in measures.items()
        ),
        count("*").over(_unbounded_frame(carry_window)).alias("_slices"),
    )
    # Only a slice's first and last groups can span slices, so this is at most two rows per slice.
    carries = broadcast(carries.filter(F.col("_slices") > 1))

    local_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    partitioned = sliced.repartitionById(num_tasks, _SLICE)
    return join_null_safe(partitioned, carries, slice_keys, "left").select(
        *rows.columns,
        *(
            m.combine(m.local(local_window), F.col(f"_carry_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def apply_skew_aware_windows(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, Windowing], DataFrame],
) -> DataFrame:
    """Run ``compute`` with sliced windows for hot keys and standard ones for the rest, then union."""
    return hot_keys.HotKeys.estimate(rows, keys).route(
        rows,
        lambda df: compute(df, over_small_groups),
        lambda df: compute(df, over_groups),
    )


def repartition_wide(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition materialized rows in ascending order, nulls first.

    ``repartitionByRange`` reads entire rows to sample its bounds. This samples only the sort
    columns and reads the other columns once. Tied rows go to the same partition.
    """
    row_count = max(rows.count(), 1)
    tasks = choose_task_count(rows.sparkSession, row_count, SAMPLES_PER_SLICE)
    return (
        _with_slices(rows, order_by, tasks, row_count)
        .repartitionById(tasks, _SLICE)
        .drop(_SLICE)
    )


def _with_slices(
    rows: DataFrame, order_by: Sequence[Column | str], num_slices: int, row_count: int
) -> DataFrame:
    """Add each row's slice ID. Bounds are sampled once, so all consumers see the same slices."""
    sort_key = struct(
        *(as_column(col).alias(f"part_{i}") for i, col in enumerate(order_by))
    )
    sample = rows.sample(min(SAMPLES_PER_SLICE * num_slices / row_count, 1.0), seed=0)
    sampled_keys = sample.agg(sort_array(collect_list(sort_key)).alias("places"))
    quantiles = transform(
        sequence(lit(1), lit(num_slices - 1)),
        lambda i: get("places", (i / num_slices * F.size("places")).cast("int")),
    )
    bounds = materialize(sampled_keys.select(quantiles.alias("bounds"))).scalar()
    # Unroll the binary search so that it is compiled together with the scan.
    sliced = rows.withColumn(_SLICE, lit(0))
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate = F.col(_SLICE) + 2**bit
        reaches_bound = get(bounds, candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            _SLICE, when(reaches_bound, candidate).otherwise(F.col(_SLICE))
        )
    return sliced


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    first: int = 1,
    wide: bool = False,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in the given order, with a single shuffle.

    Ties are numbered arbitrarily, so order by every column for a deterministic result. Any number
    of rows may tie. If ``wide`` is set, the rows are shuffled with :func:`repartition_wide`.
    """
    # Including the input partition ID lets range bounds split a run of identical rows.
    tagged = rows.withColumn("_origin", spark_partition_id())
    range_cols = [*order_by, "_origin"]
    ranges = (
        repartition_wide(tagged, range_cols)
        if wide
        else tagged.repartitionByRange(*range_cols)
    )
    sliced = materialize(
        ranges.sortWithinPartitions(*order_by).select(
            *rows.columns,
            spark_partition_id().alias(_SLICE),
            monotonically_increasing_id().alias("_counter"),
        )
    )
    sizes = sliced.groupBy(_SLICE).agg(
        count("*").alias("rows"), F.min("_counter").alias("start")
    )
    # Only one row per shuffle partition is collected to the driver.
    offset_by_slice, next_number = {}, first
    for slice_id, size, start in sorted(sizes.collect()):
        offset_by_slice[slice_id] = next_number - start
        next_number += size
    offsets = [
        offset_by_slice.get(i, 0) for i in range(max(offset_by_slice, default=0) + 1)
    ]
    row_num = F.col("_counter") + lit(offsets)[F.col(_SLICE)]
    return sliced.select(*rows.columns, row_num.alias(name))
