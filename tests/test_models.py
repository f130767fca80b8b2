"""Tests that the models beat naive baselines on held-out data without target leakage."""

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, when

from tallybook.plans.cricket import models as cricket_models
from tallybook.plans.cricket import queries as cricket
from tallybook.plans.ledger import models as ledger_models
from tallybook.plans.ledger import queries as ledger
from tallybook.sources.tables import read_tables
from tests.building import (
    make_delivery,
    parse_date,
    make_dataframe,
    make_batter_deliveries,
    make_ledger_line,
    match,
)
from tests.comparing import rows_of, run_sql

INCOME_ACCOUNT = [{"acc_no": 1, "acc_type": "income"}]


def test_chase_model_beats_constant_baseline(spark, medium_dir):
    predictions = cricket.chase_win_probability(spark, medium_dir).toPandas()
    mse = ((predictions.win_probability - predictions.chase_won) ** 2).mean()
    assert mse < 0.7 * predictions.chase_won.var()


def test_chase_model_is_robust_to_duplicate_deliveries(spark, medium_dir):
    deliveries, matches = read_tables(
        spark, medium_dir, "deliveries", "cricket_matches"
    )
    with_duplicates = deliveries.union(deliveries.sample(0.05, seed=1))
    predictions = cricket_models.chase_win_probability(
        with_duplicates, matches
    ).toPandas()
    mse = ((predictions.win_probability - predictions.chase_won) ** 2).mean()
    assert mse < 0.75 * predictions.chase_won.var()


def test_duplicate_detection_is_independent_of_ball_numbering(spark, medium_dir):
    deliveries, matches = read_tables(
        spark, medium_dir, "deliveries", "cricket_matches"
    )
    baseline, renumbered = (
        [row[-1] for row in rows_of(cricket_models.chase_win_probability(df, matches))]
        for df in (deliveries, deliveries.withColumn("ball_no", col("ball_no") * 100))
    )
    assert renumbered == pytest.approx(baseline)


def test_chase_model_handles_match_spanning_partitions(spark, like_a_cluster):
    deliveries = make_batter_deliveries(
        "A Opener", [1] * 1_200
    ) + make_batter_deliveries("D Chaser", [2] * 606, innings=2)
    deliveries += make_batter_deliveries(
        "A Opener", [4], match_id=2
    ) + make_batter_deliveries("D Chaser", [4], match_id=2, innings=2)
    matches = make_dataframe(
        spark, "cricket_matches", [match(n, "2021-04-01") for n in (1, 2)]
    )
    predictions = cricket_models.chase_win_probability(
        make_dataframe(spark, "deliveries", deliveries), matches
    )
    assert rows_of(predictions, "match_id", "over_no", "runs_needed", "chase_won") == [
        *((1, over, 1_201 - 12 * (over + 1), True) for over in range(101)),
        (2, 0, 1, False),
    ]


def test_total_forecast_is_robust_to_heavily_duplicated_delivery(spark, medium_dir):
    deliveries, matches = read_tables(
        spark, medium_dir, "deliveries", "cricket_matches"
    )
    train_df = deliveries.join(
        matches.where("year(match_date) < 2020"), "match_id", "left_semi"
    )
    single_delivery = train_df.where(
        "innings = 1 AND over_no = 15 AND batter_runs = 4"
    ).limit(1)
    duplicates = single_delivery.withColumn(
        "copy", expr("explode(sequence(1, 50000))")
    ).drop("copy")
    baseline, with_duplicates = (
        [
            row[-1]
            for row in rows_of(cricket_models.forecast_innings_totals(df, matches))
        ]
        for df in (deliveries, deliveries.union(duplicates))
    )
    assert with_duplicates == pytest.approx(baseline, abs=2)


def test_total_forecast_beats_constant_baseline(spark, medium_dir):
    predictions = cricket.innings_total_forecast(spark, medium_dir).toPandas()
    mae = (predictions.predicted_total - predictions.final_total).abs().mean()
    assert (
        mae
        < 0.85
        * (predictions.final_total - predictions.final_total.median()).abs().mean()
    )


def test_features_match_sql_and_predictions_are_bounded_on_edge_cases(
    spark, awkward_dir
):
    holdout_cte = """
        WITH balls AS (
            SELECT *, batter_runs + coalesce(extra_runs, 0) AS runs,
                coalesce(player_out <> 'NA', false)::INT AS fell
            FROM deliveries JOIN cricket_matches USING (match_id) WHERE year(match_date) >= 2020
        )
    """
    chase_sql = """
        SELECT match_id, over_no, (set + 1 - sum(sum(runs)) OVER so_far)::BIGINT,
            (sum(sum(fell)) OVER so_far)::BIGINT, sum(sum(runs)) OVER (PARTITION BY match_id) > set
        FROM balls
        JOIN (SELECT match_id, sum(runs) AS set FROM balls WHERE innings = 1 GROUP BY ALL)
            USING (match_id)
        WHERE innings = 2 GROUP BY match_id, over_no, set
        WINDOW so_far AS (PARTITION BY match_id ORDER BY over_no)
    """
    totals_sql = """
        SELECT match_id, (sum(runs) FILTER (over_no < 10))::BIGINT,
            (sum(fell) FILTER (over_no < 10))::BIGINT, sum(runs)::BIGINT
        FROM balls WHERE innings = 1 GROUP BY ALL HAVING min(over_no) < 10 AND max(over_no) >= 10
    """
    chases = rows_of(cricket.chase_win_probability(spark, awkward_dir))
    assert [row[:-1] for row in chases] == rows_of(
        run_sql(holdout_cte + chase_sql, awkward_dir)
    )
    assert chases and all(0 <= row[-1] <= 1 for row in chases)

    totals = rows_of(cricket.innings_total_forecast(spark, awkward_dir))
    assert [row[:-1] for row in totals] == rows_of(
        run_sql(holdout_cte + totals_sql, awkward_dir)
    )
    assert totals and all(row[1] <= row[-1] < np.inf for row in totals)


def test_future_deliveries_do_not_leak_into_predictions(spark, medium_dir):
    deliveries, matches = read_tables(
        spark, medium_dir, "deliveries", "cricket_matches"
    )

    def with_late_sixes(innings: int):
        is_late_over = expr(
            f"year(match_date) >= 2020 AND innings = {innings} AND over_no >= 10"
        )
        runs = when(is_late_over, 6).otherwise(col("batter_runs"))
        modified_df = deliveries.join(matches, "match_id").withColumn(
            "batter_runs", runs
        )
        return modified_df.select(deliveries.columns)

    def predict_win_probabilities(df):
        early_overs = cricket_models.chase_win_probability(df, matches).where(
            "over_no < 10"
        )
        return [row[-1] for row in rows_of(early_overs)]

    def predict_totals(df):
        return [
            row[-1]
            for row in rows_of(cricket_models.forecast_innings_totals(df, matches))
        ]

    assert predict_win_probabilities(with_late_sixes(2)) == pytest.approx(
        predict_win_probabilities(deliveries)
    )
    assert predict_totals(with_late_sixes(1)) == pytest.approx(
        predict_totals(deliveries)
    )


@pytest.mark.parametrize("first_played", ["2019-01-01", "2020-01-01"])
def test_models_predict_with_zero_or_one_training_match(spark, first_played):
    deliveries = [
        make_delivery(
            match_id=match_id, innings=innings, over_no=over_no, batter_runs=3 - innings
        )
        for match_id in (1, 2)
        for innings, over_no in ((1, 0), (1, 12), (2, 0))
    ]
    matches = [match(1, first_played), match(2, "2021-01-01")]
    tables = make_dataframe(spark, "deliveries", deliveries), make_dataframe(
        spark, "cricket_matches", matches
    )
    assert 0 <= rows_of(cricket_models.chase_win_probability(*tables))[-1][-1] <= 1
    assert rows_of(cricket_models.forecast_innings_totals(*tables))[-1][
        -1
    ] == pytest.approx(4)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_style_clusters_converge_and_explain_variance(
    spark, request, monkeypatch, tables
):
    # Too few iterations to converge, which forces the initial attempts to be discarded.
    monkeypatch.setattr(cricket_models, "FIRST_CLUSTERING_STEPS", 2)
    batters = cricket.batter_style_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = batters[list(cricket_models.STYLE_SHARES)]
    centroids = features.groupby(batters.style_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(batters)), batters.style_no]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    deliveries = (
        make_batter_deliveries("Blocker", [0] * 30)
        + make_batter_deliveries("Twin", [0] * 40)
        + make_batter_deliveries("Hitter", [6] * 30)
    )
    deliveries += make_batter_deliveries("New", [4] * 29)
    styles = cricket_models.cluster_batter_styles(
        make_dataframe(spark, "deliveries", deliveries)
    )
    assert rows_of(styles, "batter", "style_no") == [
        ("Blocker", 0),
        ("Hitter", 1),
        ("Twin", 0),
    ]


def test_income_forecast_beats_daily_mean_baseline(spark, large_dir):
    sql = """
        SELECT source_system_id, sum(txn_amt)::DOUBLE / (DATE '2023-12-04' - min(txn_date))
        FROM ledger_txn JOIN accounts USING (acc_no)
        WHERE txn_type = 'C' AND acc_type = 'income' AND txn_date < DATE '2023-12-04'
        GROUP BY ALL
    """
    forecast = ledger.daily_income_forecast(spark, large_dir).toPandas()
    daily_mean = forecast.source_system_id.map(dict(rows_of(run_sql(sql, large_dir))))
    actual = forecast.actual_income.astype(float)
    assert (forecast.predicted_income - actual).abs().sum() < 0.75 * (
        daily_mean - actual
    ).abs().sum()


def test_income_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    saturdays = [
        parse_date("2023-12-02") - datetime.timedelta(weeks=n) for n in range(52)
    ]
    lines = [
        make_ledger_line(n, txn_date=date, txn_amt=Decimal(700))
        for n, date in enumerate(saturdays)
    ] + [
        make_ledger_line(
            100, txn_date=parse_date("2023-11-25"), txn_amt=Decimal(10**9)
        ),
        make_ledger_line(101, txn_date=parse_date("2023-12-09"), txn_amt=Decimal(5)),
        make_ledger_line(102, txn_date=parse_date("2023-12-09"), txn_type="D"),
        make_ledger_line(103, txn_date=parse_date("2023-12-04"), source_system_id=3),
        make_ledger_line(104, txn_amt=Decimal(-9), source_system_id=4),
    ]
    tables = make_dataframe(spark, "ledger_txn", lines), make_dataframe(
        spark, "accounts", INCOME_ACCOUNT
    )
    forecast = {
        row[:2]: row[2:] for row in rows_of(ledger_models.forecast_income(*tables))
    }
    assert len(forecast) == 2 * 28
    assert forecast[2, parse_date("2023-12-09")] == (5, pytest.approx(700, rel=0.02))
    assert forecast[2, parse_date("2023-12-31")] == (0, pytest.approx(0, abs=2))
    assert forecast[4, parse_date("2023-12-04")] == (0, 0)


def test_income_forecast_reflects_weekly_seasonality_of_prior_years(spark):
    saturdays = [
        parse_date("2023-12-02") - datetime.timedelta(weeks=n) for n in range(30)
    ]
    old_mondays = [
        parse_date("2021-12-06") - datetime.timedelta(weeks=n) for n in range(30)
    ]
    lines = [
        make_ledger_line(n, txn_date=date)
        for n, date in enumerate(saturdays + old_mondays)
    ]
    tables = make_dataframe(spark, "ledger_txn", lines), make_dataframe(
        spark, "accounts", INCOME_ACCOUNT
    )
    first_week = rows_of(ledger_models.forecast_income(*tables))[:6]
    monday, tuesday, *_, saturday = (row[-1] for row in first_week)
    assert 10 * tuesday < monday < saturday / 3


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_lines = [
        make_ledger_line(n, txn_amt=Decimal(80 + n % 60)) for n in range(500)
    ]
    anomalies = {
        "amount": make_ledger_line(900, txn_amt=Decimal(90_000)),
        "day": make_ledger_line(
            901, txn_amt=Decimal(100), txn_date=parse_date("2022-06-05")
        ),
        "account": make_ledger_line(902, txn_amt=Decimal(100), acc_no=77),
        "system": make_ledger_line(903, txn_amt=Decimal(100), source_system_id=None),
    }
    scores = ledger_models.score_anomalies(
        make_dataframe(spark, "ledger_txn", [*normal_lines, *anomalies.values()]),
        make_dataframe(spark, "accounts", INCOME_ACCOUNT),
        make_dataframe(spark, "source_systems", [{"system_id": 2}]),
    )
    top_scores = scores.orderBy(desc("anomaly_score")).limit(len(anomalies))
    assert dict(rows_of(top_scores, "main_reason", "txn_id")) == {
        reason: line["txn_id"] for reason, line in anomalies.items()
    }


def test_every_line_gets_one_finite_anomaly_score(spark, like_a_cluster, awkward_dir):
    scores = rows_of(
        ledger.ledger_anomaly_scores(spark, awkward_dir), "txn_id", "anomaly_score"
    )
    expected_ids = rows_of(run_sql("SELECT txn_id FROM ledger_txn", awkward_dir))
    assert [row[:1] for row in scores] == expected_ids
    assert all(0 <= score < np.inf for _, score in scores)
