"""Label each cluster of connected rows with its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallybook.operators.components import connected_components
from tallybook.operators.groups import join_groups
from tallybook.sources.scratch import materialize


def assign_cluster_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have edges or represent multiple rows, with their cluster's ``leader``.

    ``nodes`` has one row per integer ``node``, with its row count in ``copies`` and its smallest
    row id in ``first``. ``edges`` has two node columns. ``leader`` is the minimum ``first`` in the
    connected component. Singletons, the majority of rows, are excluded to keep the result small.
    """
    members = connected_components(edges)
    roots = members.select(col("component").alias("node"), "component").distinct()
    clustered_nodes = materialize(
        nodes.join(members.unionByName(roots), "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = clustered_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("nodes")
    )
    return join_groups(clustered_nodes, clusters, ["component"], "nodes").drop(
        "component", "nodes"
    )
