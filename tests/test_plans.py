"""Tests that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallybook.operators import groups, ranking
from tallybook.operators.keyed import filter_by_keys, upsert
from tallybook.operators.links import hold_links
from tallybook.plans.cricket import models, queries, ratings, scorecard
from tallybook.plans.ledger.posting import apply_posting_rules
from tallybook.plans.ledger.statements import account_statement
from tallybook.session import temporary_settings
from tallybook.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_leaderboard_prunes_unused_columns(spark, small_dir, plan_of, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        ranking, "materialize", lambda df: materialized.append(df) or df
    )
    queries.most_sixes_by_season(spark, small_dir)
    [plan] = map(plan_of, materialized)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "match_id:bigint,batter:string,batter_runs:int",
        "match_id:bigint,match_date:date",
    ]


def test_tables_bucketed_by_match_need_no_shuffle(
    spark, like_a_cluster, small_dir, tmp_path, plan_of
):
    table_names = ("deliveries", "cricket_matches")
    for name in table_names:
        writer = read_table(spark, small_dir, name).write.bucketBy(4, "match_id")
        writer.saveAsTable(name, path=str(tmp_path / name))
    assert "Exchange" not in plan_of(
        scorecard.innings_summary(*map(spark.table, table_names))
    )


def test_posting_rules_are_broadcast_and_sales_are_not_shuffled(
    spark, small_dir, plan_of
):
    tables = read_tables(spark, small_dir, "source_txn", "posting_rules", "accounts")
    stream_side, broadcast_side = plan_of(apply_posting_rules(*tables)).split(
        "Exchange"
    )
    assert "trn_ref_id" in stream_side
    assert "rule_no" in broadcast_side and "trn_ref_id" not in broadcast_side


def test_small_upsert_shuffles_only_replaced_keys(spark, small_dir, plan_of):
    ledger = read_table(spark, small_dir, "ledger_txn")
    plan = plan_of(upsert(ledger, ledger.filter("txn_amt < 0"), ["txn_id"]))
    unchanged_rows_plan = plan.rpartition("\n   +- ")[2]
    assert (
        "kept" in unchanged_rows_plan and "hashpartitioning" not in unchanged_rows_plan
    )


def test_key_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    ledger = read_table(spark, small_dir, "ledger_txn")
    plan = plan_of(filter_by_keys(ledger, spark.range(100, 2000).toDF("txn_id")))
    assert "GreaterThanOrEqual(txn_id,100), LessThanOrEqual(txn_id,1999)" in plan


def test_cached_edges_are_not_shuffled_or_sorted_again(spark, plan_of):
    values = spark.range(10).selectExpr("string(id) AS source", "1.0 AS value")
    edges = spark.range(100).selectExpr("string(id % 10) AS source", "id AS target")
    with hold_links(edges, "source") as [by_source]:
        plan_above_cache = plan_of(by_source.join(values)).partition(
            "InMemoryTableScan"
        )[0]
    assert "SortMergeJoin" in plan_above_cache
    assert not re.search(r"Exchange|Sort \[", plan_above_cache)


def test_season_sketches_are_built_without_shuffling_by_match(
    spark, small_dir, plan_of
):
    plan = plan_of(queries.approx_season_players(spark, small_dir))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["season_year"]


def test_team_rating_iteration_shuffles_only_partial_sums(
    spark, small_dir, plan_of, monkeypatch
):
    plans = []

    def run_one_iteration(initial_df, step_fn, **kwargs):
        plans.append(plan_of(step_fn(initial_df)))
        return initial_df

    monkeypatch.setattr(ratings, "solve_fixed_point", run_one_iteration)
    queries.team_strength_ratings(spark, small_dir)
    plan_above_cache = plans[0].partition("InMemoryTableScan")[0]
    [shuffle_input] = re.findall(r"Exchange.*\n(.*)", plan_above_cache)
    assert "partial_sum" in shuffle_input


def test_running_balance_shuffles_rows_once(
    spark, like_a_cluster, small_dir, plan_of, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(account_statement(read_table(spark, small_dir, "ledger_txn"))))
    shuffle_inputs = re.findall(r"- Exchange.*\n(.*)", "".join(plans))
    assert sum("Aggregate" not in node for node in shuffle_inputs) == 1


def test_deliveries_are_deduplicated_in_bounded_partitions(spark, plan_of, monkeypatch):
    monkeypatch.setattr(groups, "MOST_ROWS_PER_TASK", 2_000)
    deliveries = spark.range(40_000).selectExpr(
        *(
            "id div 50 AS match_id",
            "1 AS innings",
            "0 AS over_no",
            "id % 50 AS ball_no",
        ),
        *("1 AS batter_runs", "0 AS extra_runs", "'NA' AS player_out"),
    )
    deduplicated = models._deduplicate_balls(
        deliveries.union(deliveries.filter("ball_no = 0"))
    )
    assert "Aggregate" not in plan_of(deduplicated).partition("Exchange")[2]
    partition_sizes = deduplicated.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 4_000
