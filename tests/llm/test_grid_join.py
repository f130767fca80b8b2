"""Tests for the grid order join against a brute-force reference."""

import math

import numpy as np
import pytest

from tallybook.llm import grid_join, queries
from tests.comparing import rows_of, sort_rows
from tests.llm.corpus import (
    make_dataframe,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.linking import min_reachable_ids


def brute_force(rows, min_cosine):
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.zeros((len(rows), max(len(vector or []) for vector in vectors)))
    for unit_vector, vector, label in zip(unit_vectors, vectors, labels):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vector[: len(values)] = values / np.linalg.norm(values)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    nodes = zip(ids, adjacency.sum(axis=1).tolist(), min_reachable_ids(ids, adjacency))
    return sort_rows(
        (n, degree, min_id, n is not None and n == min_id)
        for n, degree, min_id in nodes
    )


def test_query_handles_near_duplicates_and_malformed_rows(spark, small_dir, tmp_path):
    rng, rows = np.random.default_rng(0), read_table_rows(small_dir, "embeddings")
    for n in range(300):
        _, vector, label = rows[n % 7]
        rows.append((1_000 + n, (vector + rng.normal(0, 0.04, 64)).tolist(), label))
    base_vector = rows[0][1]
    malformed = [
        None,
        [],
        [0.0] * 64,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        base_vector[:62],
    ] * 2
    rows += [(2_000 + n, vector, rows[0][2]) for n, vector in enumerate(malformed)]
    rows += [
        (-2, base_vector, None),
        (-3, base_vector, None),
        (-4, base_vector, 77),
        (None, *rows[1][1:]),
        rows[9],
    ]
    result = queries.embedding_duplicates(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert rows_of(result) == brute_force(rows, 0.93)


@pytest.mark.parametrize(("block_rows", "min_cosine"), [(16, 0.995), (700, 0.93)])
def test_transitive_links_and_skewed_cluster_across_blocks(
    spark, like_a_cluster, block_rows, min_cosine
):
    vectors = (
        np.random.default_rng(1).normal(size=(900, 3)).tolist()
        + [[1.0, 2.0, 3.0]] * 450
    )
    rows = [(n, vector, int(n % 9 == 0)) for n, vector in enumerate(vectors)]
    embeddings = with_clashing_columns(make_dataframe(spark, "embeddings", rows))
    result = grid_join.cluster_embeddings(embeddings, min_cosine, block_rows=block_rows)
    assert rows_of(result) == brute_force(rows, min_cosine)


def test_prunes_distant_blocks_and_tiles(spark):
    points_df = spark.range(100).selectExpr(
        "0 AS label", "id AS block", "array(double(id)) AS place"
    )
    pairs = rows_of(
        grid_join.find_candidate_block_pairs(points_df, 100, axes=1, epsilon=1.5),
        "left",
        "right",
    )
    assert pairs == [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]

    coords = np.arange(4_096.0)[:, None]
    full_range = (0, 4_096)
    assert (
        len(list(grid_join.iter_candidate_tiles(coords, full_range, full_range, 1.5)))
        == 16 + 15
    )


def test_resolves_cosines_within_float32_error_of_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for label in range(40):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.93 + (1e-11 if label % 2 else -1e-11)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result = grid_join.cluster_embeddings(embeddings, 0.93, block_rows=1)
    assert rows_of(result, "vec_id", "n_links") == [
        (n, label % 2) for n, _, label in rows
    ]
