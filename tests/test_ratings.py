"""Tests for the iterative ratings against dense-matrix solutions of the same equations."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tallybook.operators.fixed_point import solve_fixed_point
from tallybook.plans.cricket import queries, ratings
from tallybook.session import temporary_settings
from tests.building import make_delivery, write_tables

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


def write_matches(output_dir, matches: list[tuple[str, str, int]]) -> str:
    """Write one delivery per innings for each (first team, second team, first team's margin)."""
    deliveries = [
        make_delivery(
            match_id=match_id, innings=innings, batting_team=team, batter_runs=runs
        )
        for match_id, (first_team, second_team, margin) in enumerate(matches)
        for innings, team, runs in ((1, first_team, 1 + margin), (2, second_team, 1))
    ]
    return write_tables(output_dir, deliveries=deliveries)


@pytest.fixture
def lopsided_dir(tmp_path):
    """Write matches where each team always beats the next, plus an isolated pair that always tie."""
    one_sided_matches = [
        (f"T{rank}", f"T{rank + 1}", 1) for rank in range(5) for _ in range(200)
    ]
    return write_matches(tmp_path, [*one_sided_matches, ("X", "Y", 0)])


def read_deliveries(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/deliveries.parquet")


def exact_strengths(deliveries: pd.DataFrame) -> pd.DataFrame:
    innings = (
        deliveries.assign(runs=deliveries.batter_runs + deliveries.extra_runs.fillna(0))
        .groupby(["innings", "match_id"])
        .agg(team=("batting_team", "min"), runs=("runs", "sum"))
    )
    matches = (
        innings.loc[1]
        .join(innings.loc[2], how="inner", rsuffix="2")
        .query("team != team2")
    )
    teams = pd.Index(sorted({*matches.team, *matches.team2}))
    first_idx = teams.get_indexer(matches.team)
    second_idx = teams.get_indexer(matches.team2)
    outcomes = (np.sign(matches.runs - matches.runs2).to_numpy() + 1) / 2
    wins = np.zeros((len(teams), len(teams)))
    np.add.at(wins, (first_idx, second_idx), outcomes)
    np.add.at(wins, (second_idx, first_idx), 1 - outcomes)
    match_counts = wins + wins.T

    log_strength = np.zeros(len(teams))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(log_strength - log_strength[:, None]))
        win_prob_vs_avg = 1 / (1 + np.exp(-log_strength))
        gradient = (
            (wins - match_counts * win_prob).sum(axis=1) + 1 - 2 * win_prob_vs_avg
        )
        variance = match_counts * win_prob * (1 - win_prob)
        information_diag = variance.sum(axis=1) + 2 * win_prob_vs_avg * (
            1 - win_prob_vs_avg
        )
        log_strength += 0.5 * np.linalg.solve(
            np.diag(information_diag) - variance, gradient
        )
    metrics = {
        "games": match_counts.sum(axis=1),
        "wins": wins.sum(axis=1),
        "strength": np.exp(log_strength),
    }
    return pd.DataFrame(metrics, index=teams)


def assert_close(result, keys: list[str], expected: pd.DataFrame) -> None:
    actual = result.toPandas().set_index(keys)
    assert len(actual) == len(expected)
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, rtol=1e-6
    )


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir", "lopsided_dir"], indirect=True
)
def test_team_strengths_solve_the_likelihood_equations(spark, data_dir):
    expected = exact_strengths(read_deliveries(data_dir))
    assert_close(queries.team_strength_ratings(spark, data_dir), ["team"], expected)


def test_isolated_team_pairs_converge_quickly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        ratings, "solve_fixed_point", partial(solve_fixed_point, max_steps=25)
    )
    matches = [
        (
            f"North {pair_id}",
            f"South {pair_id}",
            1 if match_no % (2 + pair_id % 7) else -1,
        )
        for pair_id in range(30)
        for match_no in range(200 + 60 * pair_id)
    ]
    data_dir = write_matches(tmp_path, matches)
    expected = exact_strengths(read_deliveries(data_dir))
    assert_close(queries.team_strength_ratings(spark, data_dir), ["team"], expected)


@parametrize_data_dirs
def test_adjusted_rates_solve_the_ridge_regression(spark, data_dir):
    deliveries = read_deliveries(data_dir).query(
        "extra_type not in ('wides', 'penalty')"
    )
    mean_runs = deliveries.batter_runs.mean()
    runs_by_role = {
        role: deliveries.groupby(role).batter_runs for role in ("batter", "bowler")
    }
    totals = pd.concat(
        {role: runs.agg(["size", "sum"]) for role, runs in runs_by_role.items()}
    )
    pair_counts = pd.crosstab(deliveries.batter, deliveries.bowler).to_numpy()
    normal_matrix = np.diag(totals["size"] + 100.0)
    (
        normal_matrix[: len(pair_counts), len(pair_counts) :],
        normal_matrix[len(pair_counts) :, : len(pair_counts)],
    ) = (pair_counts, pair_counts.T)
    effects = np.linalg.solve(normal_matrix, totals["sum"] - mean_runs * totals["size"])

    expected = pd.DataFrame(
        {
            "balls": totals["size"],
            "raw_rate": 100 * totals["sum"] / totals["size"],
            "adjusted_rate": 100 * (mean_runs + effects),
        }
    )
    result = queries.player_adjusted_ratings(spark, data_dir)
    assert_close(result, ["player_role", "player"], expected)


@parametrize_data_dirs
def test_duel_scores_match_exact_pagerank(spark, data_dir):
    deliveries = read_deliveries(data_dir)
    players = pd.Index(sorted({*deliveries.batter, *deliveries.bowler}))
    batter_idx = players.get_indexer(deliveries.batter)
    bowler_idx = players.get_indexer(deliveries.bowler)
    num_players = len(players)
    duels = np.zeros((num_players, num_players))
    np.add.at(
        duels, (bowler_idx, batter_idx), deliveries.batter_runs.isin([4, 6]).to_numpy()
    )
    np.add.at(duels, (batter_idx, bowler_idx), deliveries.bowler_wicket.to_numpy())
    transition_matrix = np.where(duels.any(axis=1, keepdims=True), duels, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix.T,
        np.full(num_players, 0.15 / num_players),
    )

    metrics = {
        "duels_won": duels.sum(axis=0),
        "duels_lost": duels.sum(axis=1),
        "score": scores,
    }
    result = queries.player_duel_rank(spark, data_dir)
    assert_close(result, ["player"], pd.DataFrame(metrics, players))


def test_pagerank_iteration_uses_one_partition_per_core(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    partition_counts = []

    def run_one_iteration(initial_df, step_fn, **kwargs):
        partition_counts.append(step_fn(initial_df).rdd.getNumPartitions())
        return initial_df

    monkeypatch.setattr(ratings, "solve_fixed_point", run_one_iteration)
    fours = [
        make_delivery(batter=f"A{n // 10}", bowler=f"B{n % 10}", batter_runs=4)
        for n in range(100)
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        queries.player_duel_rank(spark, write_tables(tmp_path, deliveries=fours))
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_only_decided_duels_are_materialized_once_with_numeric_ids(
    spark, tmp_path, monkeypatch
):
    written_tables = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path):
        original_write(writer, path)
        written_tables.append(spark.read.parquet(path).toPandas())

    deliveries = [
        make_delivery(
            batter=f"A{n // 20}", bowler=f"B{n % 20}", batter_runs=4 * (n % 2)
        )
        for n in range(400)
    ]
    data_dir = write_tables(tmp_path, deliveries=deliveries)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    num_players = queries.player_duel_rank(spark, data_dir).count()

    edge_tables = [table for table in written_tables if len(table) > num_players]
    assert [len(table) for table in edge_tables] == [200 + num_players]
    assert all(map(pd.api.types.is_numeric_dtype, edge_tables[0].dtypes))


def test_pagerank_counts_self_loops_and_null_opponents(spark, like_a_cluster):
    deliveries = spark.createDataFrame(
        [("A", "A", 6, True), ("B", None, 4, None), ("C", "B", None, False)],
        "batter string, bowler string, batter_runs int, bowler_wicket boolean",
    )
    scores = np.array([1, 0.15, 0.15]) / 1.3
    metrics = {"duels_won": [2, 1, 0], "duels_lost": [2, 0, 0], "score": scores}
    assert_close(
        ratings.compute_duel_pagerank(deliveries),
        ["player"],
        pd.DataFrame(metrics, ["A", "B", "C"]),
    )
