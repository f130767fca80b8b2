"""Connected components of a graph with integer node IDs.

Each task first contracts the edges in its own partition. Components that still span partitions are
resolved by the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), whose iteration count is logarithmic in the path length. Adjacency
lists are never collected: each step is a per-node minimum followed by a salted join back.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, when

from tallybook.operators.groups import with_group_totals
from tallybook.sources.scratch import materialize, release

# Limits a task to one million edges in memory at a time, at Spark's default Arrow batch size.
ARROW_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for a two-column edge list.

    A component is identified by its smallest node ID. That root node gets no row of its own.
    """
    links = edges.toDF("node", "parent").filter(F.col("node") != F.col("parent"))
    # A contracted chunk lists each node once, so even a high-degree node shuffles one edge per chunk.
    by_node = _merge_within_chunks(links).repartition("node")
    links = materialize(_merge_within_chunks(by_node).distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous, links = links, materialize(step(links))
            release(previous)
    return links.withColumnRenamed("parent", "component")


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return the new roots (smallest connected indices)."""
    root = root.copy()
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_within_chunks(links: DataFrame) -> DataFrame:
    """Contract each chunk of edges so that nodes point to the root of their chunk-local component."""

    def merge_batches(batches):
        while chunk := list(itertools.islice(batches, ARROW_BATCHES_PER_CHUNK)):
            ids = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            nodes, indices = np.unique(ids, return_inverse=True)
            root = union_components(np.arange(len(nodes)), *np.split(indices, 2))
            is_child = nodes[root] != nodes
            yield pa.record_batch(
                [nodes[is_child], nodes[root][is_child]], names=["node", "parent"]
            )

    return links.mapInArrow(merge_batches, links.schema)


def _neighbours(links: DataFrame) -> DataFrame:
    return links.toDF("node", "neighbour").union(links.select("parent", "node"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _neighbours(links).groupBy("node")
    nodes = nodes.agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_totals(
        _neighbours(links), ["node"], lowest=F.min("neighbour")
    )
    larger = with_min.filter(F.col("neighbour") > F.col("node"))
    return (
        larger.select("neighbour", least("node", "lowest"))
        .toDF("node", "parent")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_totals(links, ["node"], lowest=F.min("parent"))
    child = when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min.select(child, "lowest").toDF("node", "parent").distinct()
