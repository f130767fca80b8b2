"""Tests for source mixing: Pfair schedule guarantees, document selection and ordering."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixed_corpus,
    schedule_pfair_period,
    build_tempered_mix_config,
)
from tests.comparing import rows_of
from tests.llm.corpus import make_dataframe, with_clashing_columns


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_dataframe(
        spark, "documents", [(n, None, None, name) for n, name in enumerate(sources)]
    )


def largest_deviation(sequence, weights):
    total = sum(weights.values())
    counts = Counter()
    max_lag = 0
    for length, source in enumerate(sequence, start=1):
        counts[source] += 1
        lags = [
            counts[name] - Fraction(weight * length, total)
            for name, weight in weights.items()
        ]
        max_lag = max(max_lag, *map(abs, lags))
    return max_lag


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_blocks_are_scheduled_between_release_and_deadline(quotas):
    schedule = list(schedule_pfair_period(quotas))
    assert all(block.release <= block.slot < block.deadline for block in schedule)
    assert Counter(block.lane for block in schedule) == dict(enumerate(quotas))
    assert (
        largest_deviation([block.lane for block in schedule], dict(enumerate(quotas)))
        < 1
    )


def test_every_prefix_is_within_one_block_of_target_weights(spark, like_a_cluster):
    docs = make_corpus(spark, {"hot": 400, "b": 100, None: 41, "unwanted": 9})
    config = MixConfig({"hot": 0.5, "b": 0.3, None: 0.2, "absent": 1}, block_docs=3)
    mixed_df = mix_sources(docs, config)
    rows = rows_of(mixed_df, "in_mix", "position", "source")
    selected = [(position, source) for in_mix, position, source in rows if in_mix]
    positions, sources = zip(*selected)

    assert len(rows) == 550 and rows[:9] == [(False, None, "unwanted")] * 9
    assert positions == tuple(range(len(selected)))
    assert sources.count(None) == 41
    assert largest_deviation(sources, {"hot": 5, "b": 3, None: 2}) < 3
    assert rows_of(mix_sources(docs.repartition(7), config)) == rows_of(mixed_df)


def test_tempering_downweights_hot_source_and_tiny_source_does_not_truncate_mix(spark):
    docs = make_corpus(spark, {"hot": 900, "a": 100, "b": 100, "c": 100, "tiny": 1})
    weights = {"hot": 300, "a": 100, "b": 100, "c": 100, "tiny": 1}
    assert build_tempered_mix_config(docs) == MixConfig(weights, length=601)
    # With so few parts, the tiny source is allocated far more slots than it can fill.
    counts = Counter(
        rows_of(
            build_mixed_corpus(docs, build_tempered_mix_config(docs, parts=61)),
            "source",
        )
    )
    assert (
        counts["tiny",] == 1
        and 94 <= counts["a",] <= 100
        and 290 <= counts["hot",] <= 304
    )


def test_mixed_corpus_preserves_columns_and_follows_mix_order(spark, like_a_cluster):
    docs = make_corpus(spark, {"a": 30, "b": 30})
    config = MixConfig({"a": 2, "b": 1}, block_docs=2)
    expected_order = rows_of(
        mix_sources(docs, config).filter("in_mix"), "position", "doc_id"
    )
    mixed_df = build_mixed_corpus(with_clashing_columns(docs), config)
    assert mixed_df.columns == with_clashing_columns(docs).columns
    assert [(row.doc_id, row.position) for row in mixed_df.collect()] == [
        (doc_id, "theirs") for _, doc_id in expected_order
    ]


def test_duplicate_and_null_ids_get_distinct_positions(spark):
    docs = make_dataframe(
        spark, "documents", [(7, "x", None, "a")] * 3 + [(None, None, None, "a")] * 2
    )
    assert rows_of(mix_sources(docs, MixConfig({"a": 1})), "position") == [
        (n,) for n in range(5)
    ]


@pytest.mark.parametrize("weights", [{"a": -1, "b": 1}, {"a": 1, "b": 10**9}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark, {"a": 1, "b": 1}), MixConfig(weights))
