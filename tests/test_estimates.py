"""Tests that sketch-based approximations stay within their error bounds of the exact results."""

import pytest

from tallybook.plans.cricket.queries import approx_season_players
from tallybook.plans.intake.queries import approx_frequent_txn_values
from tallybook.plans.ledger.queries import approx_amount_quantiles, approx_distinct_txns
from tests.comparing import rows_of, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, num_exact_cols: int) -> None:
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert actual_row[:num_exact_cols] == expected_row[:num_exact_cols]
        assert actual_row[num_exact_cols:] == pytest.approx(
            expected_row[num_exact_cols:], rel=0.03
        )


def test_approx_distinct_references_and_vouchers_within_tolerance(spark, data_dir):
    sql = """
        SELECT source_system_id, label, count(*),
            count(DISTINCT source_system_txn_id), count(DISTINCT voucher_code)
        FROM (SELECT *, unnest([strftime(txn_date, '%Y-%m'), 'all']) AS label FROM ledger_txn)
        WHERE source_system_id IS NOT NULL AND txn_date IS NOT NULL
        GROUP BY ALL
    """
    assert_estimates(approx_distinct_txns(spark, data_dir), run_sql(sql, data_dir), 3)


def test_approx_season_and_cumulative_player_and_pair_counts_within_tolerance(
    spark, data_dir
):
    sql = """
        WITH named AS (
            SELECT year(match_date) AS played, (batter, bowler) AS pair, count(*) AS balls,
                unnest([batter, bowler, non_striker]) AS player
            FROM deliveries JOIN cricket_matches USING (match_id)
            GROUP BY played, batter, bowler, non_striker
        )
        SELECT season, (sum(balls) FILTER (played = season) // 3)::BIGINT,
            count(DISTINCT player) FILTER (played = season),
            count(DISTINCT pair) FILTER (played = season),
            count(DISTINCT player), count(DISTINCT pair)
        FROM (SELECT DISTINCT played AS season FROM named) JOIN named ON played <= season
        GROUP BY ALL
    """
    assert_estimates(approx_season_players(spark, data_dir), run_sql(sql, data_dir), 2)


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sql = "SELECT acc_no, list(txn_amt) FROM ledger_txn WHERE txn_amt IS NOT NULL GROUP BY ALL"
    amounts_by_account = dict(rows_of(run_sql(sql, data_dir)))
    result = rows_of(approx_amount_quantiles(spark, data_dir))
    assert [row[0] for row in result] == list(amounts_by_account)
    for acc_no, count, min_amount, max_amount, *estimates in result:
        amounts = amounts_by_account[acc_no]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count - 1
            )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    sql = """
        SELECT name, value, count(*), (SELECT count(*) FROM source_txn)
        FROM (UNPIVOT source_txn ON code, tdate, file_key) GROUP BY ALL
    """
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_frequent_txn_values(spark, data_dir))
    }
    for name, value, count, total in rows_of(run_sql(sql, data_dir)):
        if (name, value) in estimates:
            assert count >= 0.005 * total
            assert estimates.pop((name, value)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not estimates
