"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. These
functions use a histogram (one row per group and value) whose counts are accumulated in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, percentile_approx, when

from tallybook.operators.ordered import group_sum, over_groups, running_sum

# The sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY, a tenth of MEDIAN_MARGIN.
PERCENTILE_ACCURACY = 10_000
MEDIAN_MARGIN = 0.001


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    over: Callable[..., DataFrame] = over_groups,
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`percentile` and :func:`median`."""
    return over(
        histogram,
        keys,
        [value_col],
        _up_to=running_sum(count_col),
        _all=group_sum(count_col),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count reaches ``percent`` percent of the group."""
    return F.min(
        when(100 * F.col("_up_to") >= percent * F.col("_all"), F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(2 * F.col("_up_to") > F.col("_all"), F.col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2


def median_bounds(col: str) -> Column:
    """Return an aggregate of tight lower and upper bounds around the group's middle values."""
    return percentile_approx(
        col, [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], PERCENTILE_ACCURACY
    )


def clamp(value_col: str, bounds_col: str) -> Column:
    """Clamp values to :func:`median_bounds`, shrinking the histogram without changing the median."""
    return least(greatest(value_col, F.col(bounds_col)[0]), F.col(bounds_col)[1])
