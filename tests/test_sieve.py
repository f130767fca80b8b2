"""Tests for pre-filtering rows by a key set that is too large to broadcast."""

import pytest

from tallybook.operators import sieve
from tallybook.operators.hot_keys import HotKeys
from tallybook.operators.keyed import upsert
from tests.comparing import rows_of, sort_rows


def test_large_upsert_avoids_shuffling_unmatched_rows(
    spark, like_a_cluster, monkeypatch
):
    shuffled_counts, original_join = [], HotKeys.join

    def count_and_join(hot_keys, df, *args):
        shuffled_counts.append(df.count())
        return original_join(hot_keys, df, *args)

    monkeypatch.setattr(HotKeys, "join", count_and_join)
    merged = upsert(spark.range(20_000), spark.range(0, 21_000, 20), ["id"])
    action_counts = rows_of(merged.groupBy("merge_action").count())
    assert action_counts == [("inserted", 50), ("kept", 19_000), ("replaced", 1_000)]
    assert 1_000 <= sum(shuffled_counts) < 1_200


@pytest.mark.parametrize("most_blocks", [1, sieve.MOST_BLOCKS])
def test_split_preserves_rows_with_nulls_narrower_key_type_or_saturated_filter(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "MOST_BLOCKS", most_blocks)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 1) AS key")
    keys = spark.range(0, 1_000, 5).selectExpr("int(id) AS key")
    candidates, unmatched = map(rows_of, sieve.split_by_candidate_keys(df, keys))
    assert sort_rows(candidates + unmatched) == rows_of(df)
    assert unmatched and set(unmatched).isdisjoint(rows_of(keys))
