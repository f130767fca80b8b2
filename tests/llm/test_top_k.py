"""Tests for exact top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallybook.llm import queries
from tallybook.llm.kd_tree import NO_SCORE, KdTree
from tallybook.llm.top_k import top_k_by_inner_product
from tests.comparing import rows_of
from tests.llm.corpus import read_table_rows, with_clashing_columns, write_corpus


def brute_force_top_k(query_vectors, vectors, k):
    results = []
    for query_id, query in query_vectors:
        candidates = [(n, vector) for n, vector in vectors if n != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def search(spark, query_vectors, vectors, k, **kwargs):
    schema = "vec_id long, embedding array<long>"
    dfs = (spark.createDataFrame(rows, schema) for rows in (query_vectors, vectors))
    return rows_of(
        top_k_by_inner_product(*map(with_clashing_columns, dfs), k, **kwargs)
    )


def test_query_excludes_invalid_vectors(spark, small_dir, tmp_path):
    valid_rows = [row[:2] for row in read_table_rows(small_dir, "embeddings")] + [
        (-50, [0.0] * 64)
    ]
    invalid_vectors = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [1.0] * 63 + [math.inf],
        [1e30] * 64,
    ]
    rows = [
        *valid_rows,
        *zip(range(1_000, 2_000, 50), invalid_vectors),
        (None, valid_rows[0][1]),
    ]
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in valid_rows]
    expected = brute_force_top_k(
        [row for row in quantized if row[0] % 50 == 0], quantized, 5
    )
    result = queries.nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows))
    assert rows_of(result) == expected


@pytest.mark.parametrize("shard_rows", [4, 90])
def test_ties_and_duplicates_across_shards_and_blocks(
    spark, like_a_cluster, shard_rows
):
    points = (
        np.random.default_rng(0).integers(-3, 4, (200, 3)).tolist() + [[3, 3, 3]] * 100
    )
    vectors = [
        *enumerate(points),
        (250, [3, 3, 3]),
        (400, []),
        (401, [9]),
        (402, [1, 1, 1, 9]),
    ]
    query_vectors = vectors[::17] + vectors[-3:]
    actual = search(
        spark,
        query_vectors * 2,
        vectors,
        5,
        shard_rows=shard_rows,
        block_rows=8,
        leaf_rows=4,
    )
    assert actual == brute_force_top_k(query_vectors, vectors, 5)


def test_scores_beyond_float64_precision_and_fewer_than_k_candidates(spark):
    vectors = [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**31, 3])]
    assert search(spark, vectors, vectors, 5) == brute_force_top_k(vectors, vectors, 5)
    assert search(spark, vectors[:1], vectors[:1], 5) == []


def test_kd_tree_prunes_by_bounding_box_and_score_lower_bound():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (4_096, 3))
    query_vectors = rng.integers(-9, 9, (20, 3))
    tree = KdTree(np.arange(4_096), points, leaf_rows=16)
    query_ids = -1 - np.arange(20)
    _, _, scores = tree.search(query_ids, query_vectors, np.full(20, NO_SCORE), 3)
    top_scores = -np.sort(-query_vectors @ points.T, axis=1)[:, :3]
    assert (scores.reshape(20, 3) == top_scores).all()
    baseline_leaves_scanned, tree.leaves_scanned = tree.leaves_scanned, 0
    assert baseline_leaves_scanned < 20 * 256 / 20

    assert len(tree.search(query_ids, query_vectors, top_scores[:, 0] + 1, 3)[0]) == 0
    assert tree.leaves_scanned < baseline_leaves_scanned


@pytest.mark.parametrize("size", [2, 3_000, 2**22, 2**30])
@pytest.mark.parametrize("k", [1, 4, 70])
def test_kd_tree_is_exact_for_every_dtype(size, k):
    rng = np.random.default_rng(size)
    # Components of similar magnitude give scores that differ only in their least significant digits.
    points = size * rng.integers(-1, 2, (61, 4)) + rng.integers(-1, 2, (61, 4))
    ids = rng.integers(-20, 20, 61)
    _, query_indices = np.unique(ids, return_index=True)
    lower_bounds = np.full(len(query_indices), NO_SCORE)
    actual = KdTree(ids, points, leaf_rows=5).search(
        ids[query_indices], points[query_indices], lower_bounds, k
    )
    vectors = list(zip(ids.tolist(), points.tolist()))
    expected = brute_force_top_k([vectors[n] for n in query_indices], vectors, k)
    assert list(zip(*actual)) == [
        (query_id, n, score) for query_id, _, n, score in expected
    ]


def test_kd_tree_prunes_duplicate_vectors_that_can_only_tie():
    ids = np.random.default_rng(2).permutation(4_096)
    duplicates = np.full((4_096, 3), 7)
    tree = KdTree(ids, duplicates, leaf_rows=16)
    _, neighbour_ids, _ = tree.search(
        np.array([1]), duplicates[:1], np.array([NO_SCORE]), 3
    )
    assert neighbour_ids.tolist() == [0, 2, 3]
    assert tree.leaves_scanned < 256 / 8
