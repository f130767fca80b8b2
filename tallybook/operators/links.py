"""Pre-partitioned edge tables for iterative algorithms that join new values on every sweep.

The edges are shuffled and sorted once and then cached, so a sweep shuffles only the values. The
cache is backed by a materialized table, from which Spark rebuilds a lost executor's partitions.

In a sweep, each task emits one partial sum per opposite endpoint of its edges. With many tasks that
approaches one sum per edge, so the edges use the fewest partitions that keep all cores busy.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallybook.operators.hot_keys import HotKeys
from tallybook.session import choose_min_task_count, clone_session
from tallybook.sources.tables import bind_to_session

# Below this many edges, a task's startup overhead outweighs its work in a sweep.
LEAST_LINKS_PER_TASK = 20_000
# A task can sort this many edges in a few hundred megabytes.
MOST_LINKS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges partitioned by one endpoint column, with hot keys salted across partitions."""

    rows: DataFrame
    hot: HotKeys

    def join(self, values: DataFrame) -> DataFrame:
        """Join the edges to ``values``, which has one row per value of the partition key."""
        joined = self.rows.join(self.hot.repeat(values), self.hot.salted_keys)
        return self.hot.unsalt(joined)


@contextmanager
def hold_links(stored: DataFrame, *ends: str) -> Iterator[list[PartitionedEdges]]:
    """Cache a materialized table for the block, partitioned by each non-null column in ``ends``.

    The edges and anything joined to them use a dedicated session. Its shuffle partition count is
    fixed to match the edges and automatic broadcasts are disabled, so that each sweep's sums are
    already co-partitioned with the edges for the next sweep.
    """
    spark = stored.sparkSession
    num_tasks = choose_min_task_count(
        spark, stored.count(), LEAST_LINKS_PER_TASK, MOST_LINKS_PER_TASK
    )
    endpoint_hot_keys = [HotKeys.estimate(stored, [endpoint]) for endpoint in ends]
    session_conf = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    edges = bind_to_session(clone_session(spark, session_conf), stored)
    cached_edges = [
        _partition_edges(edges, hot, num_tasks) for hot in endpoint_hot_keys
    ]
    try:
        yield cached_edges
    finally:
        for cached in cached_edges:
            cached.rows.unpersist()


def _partition_edges(
    stored: DataFrame, hot: HotKeys, num_tasks: int
) -> PartitionedEdges:
    partitioned = hot.scatter(stored).repartition(num_tasks, *hot.salted_keys)
    return PartitionedEdges(
        partitioned.sortWithinPartitions(*hot.salted_keys).persist(), hot
    )
