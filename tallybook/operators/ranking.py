"""Ranking for groups that are too large to sort in a single task.

Seasons are few and the player count keeps growing, so a window partitioned by season does not scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from tallybook.operators.groups import join_groups
from tallybook.operators.ordered import over_groups, row_number
from tallybook.sources.scratch import materialize


def rank_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``pos``, the 1-based row number per group. The order must be ascending with no ties."""
    return over_groups(rows, keys, order_by, pos=row_number())


def rank_with_ties(
    rows: DataFrame, keys: Sequence[str], score: str, ascending: bool = False
) -> DataFrame:
    """Add the rank ``pos``: 1 plus the number of rows in the group with a better integer ``score``.

    Only distinct scores are sorted. Since they sum to no more than the group's total, their
    count grows at most with the square root of that total.
    """
    rows = materialize(rows)
    histogram = rows.groupBy(*keys, score).agg(count("*").alias("_tied"))
    rank_window = Window.partitionBy(*keys).orderBy(
        asc(score) if ascending else desc(score)
    )
    ranks = histogram.withColumn(
        "pos", F.sum("_tied").over(rank_window) - col("_tied") + 1
    )
    return join_groups(rows, ranks, [*keys, score], "_tied").drop("_tied")


def top_n_with_ties(
    rows: DataFrame, keys: Sequence[str], score: str, places: int
) -> DataFrame:
    """Return each group's top ``places`` rows by descending ``score``, including ties, with ``pos``.

    Ranks are computed from score counts, so any number of rows may tie.
    """
    return rank_with_ties(rows, keys, score).filter(col("pos") <= places)
