"""Tests for the generic operators against native window functions and brute-force results."""

import itertools
import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    udf,
)

from tallybook.operators import groups, hot_keys, keyed, links, ordered, race
from tallybook.operators.components import connected_components
from tallybook.operators.fixed_point import NotConverged, solve_fixed_point
from tallybook.operators.groups import join_lookup, with_group_totals
from tallybook.operators.links import hold_links
from tallybook.operators.quantiles import (
    with_cumulative_counts,
    clamp,
    median,
    median_bounds,
    percentile,
)
from tallybook.operators.ranking import top_n_with_ties, rank_in_order, rank_with_ties
from tallybook.session import temporary_settings
from tests.comparing import rows_of, sort_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return skewed rows: 2/3 share a hot key, 1/6 have a null key, the rest form small groups."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 100) END AS key",
        "id * 7919 % 3000 AS step",
        "hash(id) % 20 AS value",
        "nullif(id % 4, 0) AS note",
    )


def largest_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("over", [ordered.over_groups, ordered.over_small_groups])
def test_measures_match_native_windows(skewed, over, keys):
    result = over(
        skewed,
        keys,
        ["step"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        record=ordered.preceding_max("value"),
        before=ordered.lag("note"),
        after=ordered.lead("note"),
    )
    window = Window.partitionBy(*keys).orderBy("step")
    expected = skewed.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("note").over(window),
        lead("note").over(window),
    )
    assert rows_of(result) == rows_of(expected)


def test_hot_key_is_spread_across_partitions(skewed):
    numbered = ordered.over_groups(
        skewed, ["key"], ["step"], number=ordered.row_number()
    )
    assert largest_task_share(numbered) < 0.4
    assert (
        largest_task_share(with_group_totals(skewed, ["key"], total=F.sum("value")))
        < 0.45
    )


def test_group_totals_match_native_window(skewed):
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert rows_of(with_group_totals(skewed, ["key"], total=F.sum("value"))) == rows_of(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_join_lookup_matches_native_join(spark, skewed, monkeypatch, limit, how):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", limit)
    entries = [("hot", 1), ("hot", 2), ("6", 3), (None, 4), ("unused", 5)]
    lookup = spark.createDataFrame(entries, "key string, entry int")
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert rows_of(joined) == rows_of(skewed.join(lookup, "key", how))
    assert how == "left_anti" or largest_task_share(joined) < 0.5


def test_hot_key_joins_across_int_and_bigint_columns(spark):
    df = spark.range(3000).select(lit(7).alias("id"))
    assert join_lookup(df, spark.range(10), ["id"]).count() == 3000


def test_broadcast_threshold_uses_bytes_not_row_count(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 1000)
    for text, is_broadcast in (("short", True), ("long" * 500, False)):
        lookup = spark.createDataFrame([("hot", text)], "key string, text string")
        join_lookup(skewed, lookup, ["key"]).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_task_retries_do_not_change_results(spark, skewed):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("executor lost")

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    lookup = spark.createDataFrame([("hot", 1)], "key string, entry int")
    for operator in (
        lambda df: ordered.number_rows(df, ["step"], "no"),
        lambda df: ordered.over_groups(df, ["key"], ["step"], no=ordered.row_number()),
        lambda df: join_lookup(df, lookup, ["key"], "left"),
    ):
        assert rows_of(operator(flaky_df)) == rows_of(operator(skewed))


def test_wide_rows_are_computed_once_and_evenly_range_partitioned(spark, skewed):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def expensive_udf(step):
        udf_calls.add(1)
        return str(step)

    repartitioned = ordered.repartition_wide(
        skewed.withColumn("text", expensive_udf("step")), ["step"]
    )
    partitions = [
        sorted(row.step for row in partition)
        for partition in repartitioned.rdd.glom().collect()
    ]
    assert sum(partitions, []) == list(range(3000))
    assert max(map(len, partitions)) < 1200
    assert udf_calls.value == 3000
    assert ordered.repartition_wide(skewed.filter("step < 0"), ["step"]).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_row_numbers_are_consecutive_and_follow_sort_order(skewed, wide):
    numbered = ordered.number_rows(skewed, ["value"], "no", first=42, wide=wide)
    row_numbers, values = zip(*rows_of(numbered, "no", "value"))
    assert row_numbers == tuple(range(42, 3042))
    assert list(values) == sorted(values)


@pytest.mark.parametrize("wide", [False, True])
def test_identical_rows_are_numbered_in_parallel(spark, wide):
    duplicates = spark.range(0, 4000, 1, 16).select(lit("same").alias("text"))
    numbered = ordered.number_rows(duplicates, ["text"], "no", wide=wide)
    assert rows_of(numbered, "no") == [(number,) for number in range(1, 4001)]
    assert largest_task_share(numbered) < 0.4


def test_ranks_match_native_windows(skewed):
    window = Window.partitionBy("key")
    ranked_desc = skewed.withColumn("pos", rank().over(window.orderBy(desc("value"))))
    ranked_asc = skewed.withColumn("pos", rank().over(window.orderBy("value")))
    order_by = [-col("value"), "step"]
    numbered = skewed.withColumn("pos", row_number().over(window.orderBy(order_by)))

    assert rows_of(rank_with_ties(skewed, ["key"], "value")) == rows_of(ranked_desc)
    assert rows_of(rank_with_ties(skewed, ["key"], "value", ascending=True)) == rows_of(
        ranked_asc
    )
    assert rows_of(rank_in_order(skewed, ["key"], order_by)) == rows_of(numbered)
    assert rows_of(top_n_with_ties(skewed, ["key"], "value", 3)) == rows_of(
        ranked_desc.filter("pos <= 3")
    )


def test_top_n_ties_are_spread_across_partitions(spark):
    tied_df = spark.range(0, 3000, 1, 8).selectExpr("id", "2008 AS year", "1 AS sixes")
    top_df = top_n_with_ties(tied_df, ["year"], "sixes", places=1)
    assert rows_of(top_df, "pos") == [(1,)] * 3000
    assert largest_task_share(top_df) < 0.4


@pytest.mark.parametrize("overshoot", [None, 2])
@pytest.mark.parametrize(
    "tasks", [1, 60, 1000], ids=["none hot", "some hot", "all hot"]
)
def test_threshold_crossings_match_sequential_scan(
    spark, monkeypatch, overshoot, tasks
):
    monkeypatch.setattr(hot_keys, "shuffle_tasks", lambda session: tasks)
    rng = random.Random(3)
    events = [
        (rng.randrange(60), rng.randrange(4), rng.choice([-4, -1, 0, 1, 3, 7]))
        for _ in range(2500)
    ]
    expected = []
    for key, key_events in itertools.groupby(
        sorted(events), key=lambda event: event[0]
    ):
        _, ticks, values = zip(*key_events)
        totals = list(itertools.accumulate(values))
        for threshold in (10, 40):
            upper_bound = float("inf") if overshoot is None else threshold + overshoot
            crossings = [
                index
                for index, total in enumerate(totals)
                if threshold <= total <= upper_bound
            ]
            expected += [
                (key, threshold, i + 1, totals[i], ticks[i], totals[-1])
                for i in crossings[:1]
            ]

    events_df = spark.createDataFrame(events, "racer int, tick int, value int")
    result = race.find_threshold_crossings(
        events_df, ["racer"], ["tick"], "value", [10, 40], overshoot
    )
    assert rows_of(result) == expected


def test_quantiles_are_exact(skewed):
    values_by_key = {}
    for key, value in rows_of(skewed, "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, statistics.median(values), values[-(-95 * len(values) // 100) - 1])
        for key, values in values_by_key.items()
    ]
    histogram = with_cumulative_counts(
        skewed.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    result = histogram.groupBy("key").agg(median("value"), percentile("value", 95))
    assert rows_of(result) == sort_rows(expected)


@pytest.mark.parametrize("count", [1, 2, 5, 300_000])
def test_clamping_preserves_median_and_limits_cardinality(spark, count):
    values = spark.range(0, count, 1, 7).select(
        F.hash("id").cast("double").alias("value")
    )
    [bounds] = values.agg(median_bounds("value")).first()
    clamped = values.withColumn("middle", lit(bounds)).select(
        clamp("value", "middle").alias("x")
    )
    histogram = with_cumulative_counts(clamped.groupBy("x").count(), [], "x", "count")
    assert rows_of(histogram.agg(median("x"))) == rows_of(values.agg(F.median("value")))
    assert histogram.count() <= 2 + count / 400


def test_upsert_replaces_every_row_of_a_key_and_is_idempotent(spark):
    base = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (2, "c")], "id int, text string"
    )
    changes = [(1, "x", 1), (1, None, 2), (3, "y", 1)]
    changes = spark.createDataFrame(changes, "id int, text string, turn int")
    updates = keyed.latest_per_key(changes, ["id"], ["turn"])

    merged = keyed.upsert(base, updates, ["id"])
    assert rows_of(merged, "id", "text", "merge_action") == [
        (1, None, "replaced"),
        (2, "c", "kept"),
        (2, "c", "kept"),
        (3, "y", "inserted"),
    ]
    merged_twice = keyed.upsert(merged.select("id", "text"), updates, ["id"])
    assert rows_of(merged_twice, "id", "text") == rows_of(merged, "id", "text")


@pytest.mark.parametrize("wanted", [0, 3, 250])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, monkeypatch, wanted):
    monkeypatch.setattr(keyed, "PUSHED_VALUES", 100)
    keys = spark.range(0, 3 * wanted, 3)
    assert rows_of(keyed.filter_by_keys(spark.range(1000), keys)) == rows_of(keys)


@pytest.mark.parametrize("wanted", [3, 400])
def test_filter_by_keys_handles_timestamp_ntz_in_any_timezone(
    spark, monkeypatch, wanted
):
    monkeypatch.setattr(keyed, "PUSHED_VALUES", 100)
    timestamps = spark.range(1000).selectExpr(
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2023-09-03') AS at"
    )
    keys = timestamps.orderBy("at").limit(wanted)
    assert rows_of(keyed.filter_by_keys(timestamps, keys)) == rows_of(keys)


def test_connected_components_of_chain_star_and_cycle(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 5000), 1010)
    chain = nodes[:600]
    star = nodes[600:1000]
    cycle = nodes[1000:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(cycle + cycle[:1]),
        (9999, 9999),
    ]
    edges += [(star[0], node) for node in star] * 2
    rng.shuffle(edges)

    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert rows_of(result) == sorted(pair for pair in expected if pair[0] != pair[1])


def test_hold_links_spreads_hot_key_and_restores_session_state(spark, skewed):
    edges = skewed.dropna(subset=["key"])
    values = spark.createDataFrame(
        [("hot", 1.0), ("6", 2.0)], "key string, rating double"
    )
    expected = rows_of(edges.join(values, "key"))
    original_conf = spark.conf.getAll
    with hold_links(edges, "key") as [by_key]:
        assert spark.conf.getAll == original_conf
        assert rows_of(by_key.join(values)) == expected
        assert largest_task_share(by_key.join(values)) < 0.5
    assert spark.conf.getAll == original_conf
    assert not by_key.rows.storageLevel.useMemory


def test_fixed_point_converges_for_slow_contraction(spark):
    initial_df = spark.range(3).withColumn("value", lit(0.0))
    result = solve_fixed_point(
        initial_df,
        lambda df: df.selectExpr("id", "0.999d * value + id AS value"),
        max_steps=8,
    )
    assert [value for _, value in rows_of(result)] == pytest.approx(
        [0, 1000, 2000], rel=1e-6
    )


def test_fixed_point_raises_when_not_converged(spark):
    initial_df = spark.range(2).withColumn("value", lit(0.0))
    with pytest.raises(NotConverged):
        solve_fixed_point(
            initial_df,
            lambda df: df.selectExpr("id", "value + 1 AS value"),
            max_steps=3,
        )


def test_only_hot_keys_use_sliced_windows(skewed):
    keys_by_window_fn = {}

    def add_row_numbers(df, window_fn):
        keys_by_window_fn[window_fn] = {key for (key,) in rows_of(df, "key")}
        return window_fn(df, ["key"], ["step"], number=ordered.row_number())

    result = ordered.apply_skew_aware_windows(skewed, ["key"], add_row_numbers)
    assert (
        "hot" in keys_by_window_fn[ordered.over_groups]
        and "0" in keys_by_window_fn[ordered.over_small_groups]
    )
    assert rows_of(result) == rows_of(
        add_row_numbers(skewed, ordered.over_small_groups)
    )
    assert largest_task_share(result) < 0.4


def test_hold_links_uses_one_partition_per_core_unless_over_size_limit(
    spark, monkeypatch
):
    edges = spark.range(10_000).selectExpr("id div 10 AS source", "id % 10 AS target")

    def count_partial_sums() -> int:
        with hold_links(edges, "source") as [by_source]:
            return (
                by_source.rows.select(spark_partition_id(), "target").distinct().count()
            )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert count_partial_sums() == 10 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(links, "MOST_LINKS_PER_TASK", 1_000)
        assert count_partial_sums() == 10 * 10
