"""Tests for SimHash fingerprints and the pigeonhole search against a brute-force reference."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallybook.llm import pigeonhole, queries
from tallybook.llm.simhash import drop_near_duplicates
from tests.comparing import rows_of, sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.linking import min_reachable_ids


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def clustered_fingerprints():
    """Generate random pairs of close fingerprints and a dense cluster around one fingerprint."""
    rng = np.random.default_rng(0)
    random_values = rng.integers(0, 2**64, 300, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (500, 3), dtype=np.uint64)
    cluster = random_values[0] ^ np.bitwise_xor.accumulate(bit_flips, axis=1).ravel()
    return np.unique(
        np.concatenate([random_values, random_values ^ np.uint64(2**63 + 1), cluster])
    )


def brute_force_pairs(values, max_distance):
    signed = values.view(np.int64)
    is_match = (np.bitwise_count(values[:, None] ^ values) <= max_distance) & (
        signed[:, None] > signed
    )
    return {(signed[a], signed[b]) for a, b in zip(*np.nonzero(is_match))}


def brute_force_hot_bucket_members(values, layout, least):
    """Count members of buckets of size >= ``least``, by value, partition and Hamming distance 0-2."""
    hot_counts = []
    for bits in layout:
        keys = values & np.uint64(sum(1 << bit for bit in bits))
        buckets, bucket_indices, sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        distances = np.bitwise_count(buckets[:, None] ^ buckets[sizes >= least])
        hot_counts.append(
            [
                ((distances == distance) @ sizes[sizes >= least])[bucket_indices]
                for distance in range(3)
            ]
        )
    return np.transpose(hot_counts, (2, 0, 1))


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values.view(np.int64).tolist()], "f long"
    )


def test_duplicate_clusters_match_brute_force(
    spark, like_a_cluster, medium_dir, tmp_path
):
    long_text = prose(0, words=70_000)
    rows = [row[:2] for row in read_table_rows(medium_dir, "documents")]
    rows += enumerate(
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} more", "TWO words"], start=5_000
    )
    rows += [
        rows[3],
        (7, "another text under a used id"),
        (None, "one"),
        (None, "all alone"),
    ]
    ids = [row[0] for row in rows]
    values = np.array([simhash(row[1]) for row in rows], np.uint64)
    components = min_reachable_ids(ids, np.bitwise_count(values[:, None] ^ values) <= 2)
    result = queries.simhash_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert rows_of(result) == sort_rows(
        zip(ids, (f"{v:016x}" for v in values), components)
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_pairs_in_dense_cluster(spark, like_a_cluster, distance):
    values = clustered_fingerprints()
    pairs_df = pigeonhole.find_near_duplicate_pairs(
        make_fingerprint_df(spark, values), distance
    )
    assert set(rows_of(pairs_df)) == brute_force_pairs(values, distance)


def test_hot_bucket_counts_are_exact_with_many_hot_buckets(spark):
    # About half of the 1,024 buckets are hot: their members outnumber the 56 keys within distance 2.
    layout = [tuple(range(10)), tuple(range(54, 64))]
    values = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 57 * 1_024, dtype=np.uint64)
    )
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": values.view(np.int64)})
    )
    result = pigeonhole.with_hot_bucket_counts(fingerprints, layout, 2).toArrow()
    order = result["fingerprint"].to_numpy().view(np.uint64).argsort()
    hot_counts = (
        result["crowds"].combine_chunks().flatten().to_numpy().reshape(-1, 2, 3)
    )
    assert np.array_equal(
        hot_counts[order], brute_force_hot_bucket_members(values, layout, least=57)
    )


def test_hot_buckets_change_thresholds_without_losing_pairs(spark):
    values = clustered_fingerprints()
    partitions = pigeonhole.profile_partitions(
        make_fingerprint_df(spark, values).toDF("fingerprint"), 2
    )
    hot_counts = brute_force_hot_bucket_members(
        values, [partition.bits for partition in partitions], least=255
    )
    masks = [
        *(sum(1 << bit for bit in partition.bits) for partition in partitions),
        2**64 - 1,
    ]
    candidate_pairs, probe_counts = set(), set()
    for batch in pigeonhole.generate_probes(values, 10_000 * hot_counts, partitions, 2):
        partition_ids, keys, query_values = (
            column.to_numpy() for column in batch.columns
        )
        probe_counts.add(len(keys) // len(set(query_values)))
        buckets = (values & np.uint64(masks[partition_ids[0]])).view(np.int64)
        hit = np.isin(keys, buckets)
        for key, query_value in zip(keys[hit], query_values[hit]):
            candidate_pairs.update(
                (query_value, candidate)
                for candidate in values.view(np.int64)[buckets == key]
            )
    assert brute_force_pairs(values, 2) <= candidate_pairs
    # Some fingerprints probe single buckets; others enumerate all 2,081 values within distance 2.
    assert {1, 2_081} <= probe_counts


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((4, 50, 5)).cumsum(axis=2)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all()
    allocations = [
        alloc for alloc in itertools.product(range(5), repeat=4) if sum(alloc) == 4
    ]
    for row, row_thresholds in enumerate(thresholds.T):
        min_cost = min(costs[range(4), row, alloc].sum() for alloc in allocations)
        assert costs[range(4), row, row_thresholds + 1].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition_and_keys_widen_with_corpus_size():
    parity = np.arange(64) % 2
    groups = pigeonhole.group_bits((parity[:, None] == parity).astype(float), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]
    assert [
        pigeonhole.choose_partition_count(count, 2) for count in (10**6, 10**10)
    ] == [3, 2]


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    long_text = prose(1, words=5_000)
    rows = [
        (9, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (2, None),
        (3, " "),
        (5, "alone"),
    ]
    rows += [(6, prose(2))] * 3 + [(None, prose(3))] * 2 + [(9, "shares only its id")]
    docs = with_clashing_columns(make_dataframe(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[1], rows[3], rows[5], rows[6], rows[9], rows[11]]
    assert rows_of(deduplicated_df, "doc_id", "text") == sort_rows(expected)
