"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` are within ``epsilon = sqrt(2 - 2c)`` of each
other, as are their projections onto the leading principal axes. Sorting by cell in a grid of that
width puts similar vectors in nearby intervals. Interval pairs are split recursively and pruned as
soon as their bounding boxes are more than epsilon apart. Spark runs the upper levels of the
recursion as joins on interval bounding boxes, down to block pairs; the remaining levels run inside
each task.

The join is exact. Identical vectors are deduplicated first, and each task returns only link counts
and a spanning forest, so vector pairs are never materialized as rows. Pruning depends on the data:
if vectors are spread uniformly in all directions, all blocks within a label must be compared.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from tallybook.llm import batches
from tallybook.llm.classes import assign_cluster_leaders
from tallybook.llm.vectors import as_matrix, is_finite, max_vector_length
from tallybook.operators.components import union_components
from tallybook.operators.groups import join_lookup
from tallybook.operators.ordered import number_rows
from tallybook.session import shuffle_tasks
from tallybook.sources.scratch import materialize, materialize_with_metrics

# Spark splits each interval FAN_OUT ways per level; tasks then bisect to at most TILE_ROWS rows.
FAN_OUT, TILE_ROWS = 32, 256
# Tolerance added to epsilon so that rounding errors never prune a valid link.
MARGIN = 1e-6

Interval = tuple[int, int]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    axes: int = 8,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``min_cosine`` in double precision. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``. A row has no links if its label is null,
    or its vector is null, zero or contains a null or non-finite element. Shorter vectors are
    zero-padded. Duplicate rows link to each other. Rows with a null id can be linked, but never
    supply the component id and are not kept. Other columns are ignored.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    # The two hashes together identify a vector, so only distinct vectors need to be shuffled.
    hash_cols = {
        f"hash_{n}": when(is_valid, xxhash64(lit(n), "label", vector)) for n in (1, 2)
    }
    hashed_df = embeddings.select("vec_id", "label", "embedding").withColumns(hash_cols)
    distinct_df, metrics = materialize_with_metrics(
        hashed_df.dropna(subset=list(hash_cols))
        .groupBy(*hash_cols, "label", "embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies")),
        count=count("*"),
        width=F.max(size(vector)),
    )

    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0)) + MARGIN
    basis = compute_principal_axes(distinct_df, metrics["width"] or 1, axes)
    ordered_df = _with_grid_order(distinct_df, basis, epsilon)
    ordered_df = ordered_df.withColumn("block", expr(f"node div {block_rows}"))
    pairs_df = find_candidate_block_pairs(
        ordered_df, math.ceil(metrics["count"] / block_rows), basis.shape[1], epsilon
    )
    links_df = materialize(_join_blocks(ordered_df, pairs_df, min_cosine, epsilon))

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = ordered_df.select("node", "first", "copies", *hash_cols).join(
        degrees_df, "node", "left"
    )
    clusters_df = assign_cluster_leaders(nodes_df, links_df.select("node", "root"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    clusters_df = clusters_df.select(*hash_cols, "leader", n_links.alias("n_links"))
    component_id = coalesce("leader", "vec_id")
    return join_lookup(
        hashed_df.select("vec_id", *hash_cols), clusters_df, list(hash_cols), "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def compute_principal_axes(
    vectors_df: DataFrame, dim: int, num_axes: int
) -> np.ndarray:
    """Return the leading principal axes of normalized ``embedding`` vectors as matrix columns."""

    def compute_moments(record_batches):
        for batch in record_batches:
            points = _l2_normalize(as_matrix(batch["embedding"], dim))
            augmented = np.column_stack([points, np.ones(len(points))])
            yield augmented.T @ augmented

    sums = batches.sum_over_partitions(
        vectors_df.select("embedding"), compute_moments, (dim + 1) ** 2
    )
    sums = sums.reshape(dim + 1, -1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def find_candidate_block_pairs(
    ordered_df: DataFrame, num_blocks: int, axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (``label``, ``left``, ``right``) with bounding boxes within epsilon."""

    def build_bbox_aggs(low_col: str, high_col: str) -> list[Column]:
        return [
            array([F.min(col(low_col)[axis]) for axis in range(axes)]).alias("low"),
            array([F.max(col(high_col)[axis]) for axis in range(axes)]).alias("high"),
        ]

    parent_span = expr(f"span div {FAN_OUT}")
    spans_df = ordered_df.groupBy("label", col("block").alias("span")).agg(
        *build_bbox_aggs("place", "place")
    )
    levels = [materialize(spans_df)]
    while FAN_OUT ** len(levels) < num_blocks:
        parents_df = (
            levels[-1]
            .groupBy("label", parent_span.alias("span"))
            .agg(*build_bbox_aggs("low", "high"))
        )
        levels.append(materialize(parents_df))

    def compute_axis_gap(axis: int) -> Column:
        gap_above = col("left_low")[axis] - col("right_high")[axis]
        gap_below = col("right_low")[axis] - col("left_high")[axis]
        return greatest(gap_above, gap_below, lit(0.0))

    within_epsilon = (
        sum(compute_axis_gap(axis) ** 2 for axis in range(axes)) <= epsilon**2
    )
    pairs_df = (
        levels[-1]
        .select("label", parent_span.alias("left"), parent_span.alias("right"))
        .distinct()
    )
    for level_df in reversed(levels):
        for side in ("left", "right"):
            children_df = level_df.select("label", parent_span, "span", "low", "high")
            children_df = children_df.toDF(
                "label", side, "part", f"{side}_low", f"{side}_high"
            )
            pairs_df = (
                pairs_df.join(children_df, ["label", side])
                .drop(side)
                .withColumnRenamed("part", side)
            )
        pairs_df = pairs_df.filter((col("left") <= col("right")) & within_epsilon)
        pairs_df = pairs_df.select("label", "left", "right")
    return pairs_df


def iter_candidate_tiles(
    projections: np.ndarray, left: Interval, right: Interval, epsilon: float
) -> Iterator[tuple[Interval, Interval]]:
    """Recursively bisect two equal or disjoint intervals into tile pairs that may contain links."""

    @cache
    def get_bbox(interval: Interval) -> tuple[np.ndarray, np.ndarray]:
        points = projections[slice(*interval)]
        return points.min(axis=0), points.max(axis=0)

    def join_intervals(
        left: Interval, right: Interval
    ) -> Iterator[tuple[Interval, Interval]]:
        (left_low, left_high), (right_low, right_high) = get_bbox(left), get_bbox(right)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if gaps @ gaps > epsilon**2:
            return
        shorter, (start, end) = sorted(
            [left, right], key=lambda span: span[1] - span[0]
        )
        if end - start <= TILE_ROWS:
            yield left, right
            return
        lower = (start, (start + end) // 2)
        upper = ((start + end) // 2, end)
        if left == right:
            child_pairs = [(lower, lower), (lower, upper), (upper, upper)]
        else:
            child_pairs = [(lower, shorter), (upper, shorter)]
        for pair in child_pairs:
            yield from join_intervals(*pair)

    return join_intervals(left, right)


def _with_grid_order(
    vectors_df: DataFrame, basis: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projection (``place``) and its row number in grid order (``node``)."""

    def project(embeddings: pa.Array) -> pa.Array:
        projections = _l2_normalize(as_matrix(embeddings, len(basis))) @ basis
        return batches.unflatten_lists(
            projections.ravel(), np.arange(len(projections) + 1) * basis.shape[1]
        )

    projection = batches.map_slices(project, col("embedding"), "array<double>")
    cells = [floor(col("place")[axis] / epsilon) for axis in range(basis.shape[1])]
    return number_rows(
        vectors_df.withColumn("place", projection),
        ["label", *cells, "place"],
        "node",
        0,
    )


def _join_blocks(
    ordered_df: DataFrame, pairs_df: DataFrame, min_cosine: float, epsilon: float
) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node`` per block pair."""
    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    vectors_df = ordered_df.select(
        "label", "block", "node", "copies", "place", "embedding"
    )
    group_keys = "label", "left", "right"
    return (
        vectors_df.join(pair_blocks_df, ["label", "block"])
        # An explicit count stops Spark from coalescing these small but compute-heavy partitions.
        .repartition(shuffle_tasks(ordered_df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(
            lambda table: _link_similar_vectors(table, min_cosine, epsilon),
            "node long, links long, root long",
        )
    )


def _link_similar_vectors(
    table: pa.Table, min_cosine: float, epsilon: float
) -> pa.Table:
    table = table.sort_by("node")
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    points = _l2_normalize(
        as_matrix(table["embedding"], max_vector_length(table["embedding"]))
    )
    projections = as_matrix(table["place"], max_vector_length(table["place"]))
    first_block = (0, int(np.searchsorted(blocks, blocks[0], side="right")))
    last_block = (int(np.searchsorted(blocks, blocks[-1])), len(blocks))

    # Most tiles have no links, so prefilter in faster float32, allowing for its worst-case error.
    points_f32 = points.astype(np.float32)
    prefilter_threshold = min_cosine - (points.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_tile, right_tile in iter_candidate_tiles(
        projections, first_block, last_block, epsilon
    ):
        left = slice(*left_tile)
        right = slice(*right_tile)
        if (points_f32[left] @ points_f32[right].T).max() < prefilter_threshold:
            continue
        is_similar = points[left] @ points[right].T >= min_cosine
        if left_tile == right_tile:
            is_similar = np.triu(is_similar, 1)
        link_counts[left] += is_similar @ copies[right]
        link_counts[right] += copies[left] @ is_similar
        # Only union across components: in a dense cluster, most linked nodes are already connected.
        cross_links = np.flatnonzero(is_similar & (roots[left, None] != roots[right]))
        row_idx, col_idx = np.unravel_index(cross_links, is_similar.shape)
        roots = union_components(roots, left_tile[0] + row_idx, right_tile[0] + col_idx)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
