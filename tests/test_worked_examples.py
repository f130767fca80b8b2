"""Edge-case tests for each report, using small inputs and hand-calculated expected results."""

from decimal import Decimal

import pytest

from tallybook.plans.cricket import queries as cricket
from tallybook.plans.intake import queries as intake
from tallybook.plans.ledger import queries as ledger
from tallybook.sources.schemas import TABLES
from tests.building import (
    make_delivery,
    parse_date,
    make_event,
    make_batter_deliveries,
    make_ledger_line,
    match,
    put,
    sale,
    write_tables,
)
from tests.comparing import rows_of

ACCOUNTS = [
    {"acc_no": 1, "acc_name": "furniture_sale_amt", "acc_type": "income"},
    {"acc_no": 2, "acc_name": "gst", "acc_type": "expense"},
    {"acc_no": 3, "acc_name": "gst", "acc_type": "expense"},
]
JUNE = parse_date("2022-06-01")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        defaults = {name: [] for name in TABLES} | {
            "cricket_matches": [match()],
            "accounts": ACCOUNTS,
        }
        return rows_of(query(spark, write_tables(tmp_path, **defaults | tables)))

    return run_query


def make_line_with_amount(txn_id, amount, **overrides):
    return make_ledger_line(txn_id, txn_amt=Decimal(amount), **overrides)


@pytest.mark.parametrize(
    ("query", "runs"),
    [(cricket.most_sixes_by_season, 6), (cricket.most_fours_by_season, 4)],
)
def test_leaderboard_includes_all_ties_at_rank_twenty(run, query, runs):
    boundary_counts = {f"P{n:02}": 3 for n in range(19)} | {
        "Tied A": 2,
        "Tied B": 2,
        "Next": 1,
        "None": 0,
    }
    deliveries = [
        delivery
        for batter, count in boundary_counts.items()
        for delivery in make_batter_deliveries(batter, [runs] * count + [1])
    ]
    leaderboard = run(query, deliveries=deliveries)
    assert [row[1] for row in leaderboard] == [1] * 19 + [20, 20]
    assert leaderboard[-1] == (2008, 20, "Tied B", 2, 1, 2 * runs + 1, 2)


def test_best_bowling_breaks_wicket_ties_by_fewest_runs_conceded(run):
    deliveries = [
        make_delivery(bowler_wicket=True),
        make_delivery(batter_runs=4),
        make_delivery(match_id=2, bowler_wicket=True, extra_type="byes", extra_runs=4),
        make_delivery(match_id=2, extra_type="noballs", extra_runs=1),
        make_delivery(bowler="Wayward", extra_type="wides", extra_runs=2),
    ]
    matches = [match(1), match(2)]
    assert run(
        cricket.most_wickets_by_season, deliveries=deliveries, cricket_matches=matches
    ) == [
        (2008, 1, "C Seamer", 2, 2, 3, 5, 10.0, 2.5, 1, 1),
        (2008, 2, "Wayward", 0, 1, 0, 2, None, None, 0, 2),
    ]


def test_career_totals_accumulate_across_missed_seasons(run):
    deliveries = make_batter_deliveries("A", [4] * 25) + make_batter_deliveries(
        "A", [6], match_id=2, player_out="A"
    )
    matches = [match(1), match(2, "2011-05-01")]
    assert run(
        cricket.career_batting_summary, deliveries=deliveries, cricket_matches=matches
    ) == [
        ("A", 2008, 1, 100, 1, 100, 100, 1, None, None),
        ("A", 2011, 1, 6, 2, 106, 100, 1, 106.0, -94),
    ]


def test_milestone_uses_inclusive_threshold_and_date_order_and_excludes_wides(run):
    deliveries = (
        make_batter_deliveries("A", [5] * 30, match_id=2)
        + make_batter_deliveries("A", [5] * 21)
        + make_batter_deliveries("B", [5] * 50)
    )
    deliveries += make_batter_deliveries("C", [6] * 41) + make_batter_deliveries(
        "C", [6], extra_type="wides"
    )
    matches = [match(1, "2009-01-01"), match(2, "2008-01-01")]
    assert run(
        cricket.career_milestone_race, deliveries=deliveries, cricket_matches=matches
    ) == [
        ("A", 250, 1, 50, 2, 1, parse_date("2009-01-01")),
        ("B", 250, 1, 50, 1, 1, parse_date("2009-01-01")),
    ]


def test_season_leader_carries_forward_and_ties_break_alphabetically(run):
    scores = {"2008-03-01": ("B", 4), "2008-03-02": ("A", 1), "2008-03-03": ("A", 3)}
    scores["2009-03-01"] = ("A", 0)
    deliveries = [
        make_delivery(match_id=n, batter=batter, batter_runs=runs)
        for n, (batter, runs) in enumerate(scores.values())
    ]
    matches = [match(n, match_date) for n, match_date in enumerate(scores)]
    timeline = run(
        cricket.season_leader_timeline, deliveries=deliveries, cricket_matches=matches
    )
    expected = [("B", 4, True), ("B", 4, False), ("A", 4, True), ("A", 0, True)]
    assert [row[2:] for row in timeline] == expected


def test_standings_exclude_super_overs_and_incomplete_matches(run):
    deliveries = [
        make_delivery(
            match_id=match_id,
            innings=innings,
            batter_runs=runs,
            batting_team="_HOH"[innings],
        )
        for match_id, totals in {1: (6, 2), 2: (4, 4, 6), 3: (6,)}.items()
        for innings, runs in enumerate(totals, start=1)
    ]
    matches = [match(1), match(2), match(3)]
    assert run(
        cricket.season_standings, deliveries=deliveries, cricket_matches=matches
    ) == [
        (2008, "H", 1, 2, 1, 0, 1, 3, 12.0),
        (2008, "O", 2, 2, 0, 1, 1, 1, -12.0),
    ]


def test_partnerships_group_by_unordered_batter_pair(run):
    deliveries = [
        make_delivery(batter="B", non_striker="A", batter_runs=4),
        make_delivery(batter="A", non_striker="B", extra_type="wides", extra_runs=1),
        make_delivery(batter="A", non_striker="A", batter_runs=6),
        make_delivery(batter="A", non_striker=None, batter_runs=6),
    ]
    expected = [(1, 1, "A", "B", 2008, 1, 5, 0, 4, 1)]
    assert run(cricket.batting_partnerships, deliveries=deliveries) == expected


def test_feed_audit_distinguishes_duplicates_from_conflicts(run):
    deliveries = [
        make_delivery(),
        make_delivery(),
        make_delivery(batter_runs=1),
        make_delivery(over_no=3, batting_team="Stray"),
    ]
    tables = {
        "deliveries": [*deliveries, make_delivery(match_id=9)],
        "cricket_matches": [match(1), match(2)],
    }
    assert run(cricket.delivery_feed_audit, **tables) == [
        (1, True, 4, 1, 1, 1, 2),
        (2, True, 0, 0, 0, 0, 0),
        (9, False, 1, 0, 0, None, 0),
    ]


def test_venues_are_compared_within_each_phase(run):
    deliveries = [
        make_delivery(over_no=5, batter_runs=6),
        make_delivery(match_id=2, batter_runs=2, player_out="X"),
    ]
    deliveries += [
        make_delivery(over_no=6),
        make_delivery(over_no=14),
        make_delivery(over_no=15, extra_runs=1),
        make_delivery(innings=3),
    ]
    matches = [match(1), match(2, venue=None)]
    assert run(
        cricket.venue_scoring_profile, deliveries=deliveries, cricket_matches=matches
    ) == [
        (None, "opening", 1, 1, 2, 0, 1, 0.5),
        ("Mill Lane", "closing", 1, 1, 1, 0, 0, 1.0),
        ("Mill Lane", "middle", 1, 2, 0, 0, 0, None),
        ("Mill Lane", "opening", 1, 1, 6, 1, 0, 1.5),
    ]


def test_trial_balance_includes_unused_and_unknown_accounts(run):
    lines = [
        make_ledger_line(1),
        make_line_with_amount(2, 3, txn_type="D"),
        make_ledger_line(3, txn_type="c"),
        make_ledger_line(4, acc_no=None),
    ]
    assert run(ledger.trial_balance, ledger_txn=lines, accounts=ACCOUNTS[:2]) == [
        ("account", "expense", 2, "gst", 0, 0, 0, 0),
        ("account", "income", 1, "furniture_sale_amt", 3, 10, 3, 7),
        ("account", "unknown", None, None, 1, 10, 0, 10),
        ("total", None, None, None, 4, 20, 3, 17),
        ("type", "expense", None, None, 0, 0, 0, 0),
        ("type", "income", None, None, 3, 10, 3, 7),
        ("type", "unknown", None, None, 1, 10, 0, 10),
    ]


def test_balances_carry_forward_through_months_without_transactions(run):
    lines = [
        make_ledger_line(1),
        make_ledger_line(2, acc_no=2, txn_type="D", txn_date=parse_date("2022-08-31")),
    ]
    assert run(
        ledger.account_month_end_balances,
        ledger_txn=[*lines, make_ledger_line(3, txn_date=None)],
    ) == [
        (1, JUNE, 1, 0, 10, 10),
        (1, parse_date("2022-07-01"), 0, 10, 0, 10),
        (1, parse_date("2022-08-01"), 0, 10, 0, 10),
        (2, parse_date("2022-08-01"), 1, 0, -10, -10),
    ]


def test_tax_is_summed_across_accounts_with_same_name(run):
    lines = [
        make_ledger_line(1),
        make_line_with_amount(2, 1, acc_no=2),
        make_line_with_amount(3, 4, acc_no=3),
        make_ledger_line(4, acc_no=99),
    ]
    lines.append(make_ledger_line(5, acc_no=2, source_system_id=None, txn_date=None))
    systems = [{"system_id": 2, "system_name": "Shop"}]
    assert run(
        ledger.monthly_tax_summary, ledger_txn=lines, source_systems=systems
    ) == [
        (None, None, None, 1, 0, 10, 0, 0, 0, None),
        (2, JUNE, "Shop", 4, 10, 5, 0, 0, 0, 0.5),
    ]


def test_reassigning_line_restates_old_and_new_accounts(run):
    upserts = [put(1, "2024-01-01", 1, acc_no=8), put(2, "2024-01-01", 1, acc_no=2)]
    upserts += [put(3, "2024-01-01", 2, acc_no=3), put(4, "2024-01-01", None)]
    lines = [make_ledger_line(1), make_ledger_line(2, acc_no=3)]
    assert run(ledger.ledger_restatement, ledger_txn=lines, ledger_puts=upserts) == [
        (1, JUNE, 1, 0, 10, 0, -10),
        (2, JUNE, 0, 1, 0, 10, 10),
    ]


def test_point_in_time_balances_use_write_date(run):
    upserts = [
        put(1, "2024-01-01 10:00", 1, txn_amt=Decimal(4)),
        put(2, "2024-01-03", 1, acc_no=2),
    ]
    assert run(
        ledger.account_balances_as_written,
        ledger_txn=[make_ledger_line(1)],
        ledger_puts=upserts,
    ) == [
        (1, None, 1, 10, 10),
        (1, parse_date("2024-01-01"), 1, -6, 4),
        (1, parse_date("2024-01-03"), 0, -4, 0),
        (2, parse_date("2024-01-03"), 1, 10, 10),
    ]


def test_contiguous_id_ranges_span_zero_and_multiples_of_64(run):
    lines = [make_ledger_line(txn_id) for txn_id in (-1, 0, 62, 63, 64, 65, 67)]
    expected = [(-1, 0, 2, 61, 68), (62, 65, 4, 1, 68), (67, 67, 1, None, 68)]
    assert run(ledger.ledger_id_ranges, ledger_txn=lines) == expected


def test_audit_sample_selects_line_ending_exactly_on_sampling_point(run):
    lines = [
        make_line_with_amount(1, "9999.99"),
        make_line_with_amount(2, "-0.01"),
        make_ledger_line(3, txn_amt=None),
        make_line_with_amount(4, "0.01"),
    ]
    assert run(
        ledger.ledger_audit_sample,
        ledger_txn=[*lines, make_line_with_amount(5, "24999.99")],
    ) == [
        (2, 1, Decimal("-0.01"), 10_000, 1),
        (5, 1, Decimal("24999.99"), 35_000, 2),
    ]


def test_reconciliation_assigns_each_status(run):
    sales = [*map(sale, "ABCD"), sale("A", file_key="again.parquet")]
    postings = [*zip("AAABBB", [100, 12, 2, 100, 12, 1]), ("C", 114), ("E", 5)]
    lines = [
        make_line_with_amount(n, amount, source_system_txn_id=ref)
        for n, (ref, amount) in enumerate(postings)
    ]
    lines.append(make_ledger_line(99, source_system_txn_id="D", source_system_id=3))
    assert run(
        ledger.source_ledger_reconciliation, source_txn=sales, ledger_txn=lines
    ) == [
        ("A", 1, 3, 114, 114, 0, "matched"),
        ("B", 1, 3, 114, 113, 1, "amount_differs"),
        ("C", 1, 1, 114, 114, 0, "line_count_differs"),
        ("D", 1, 0, 114, 0, 114, "not_posted"),
        ("E", 0, 1, 0, 5, -5, "no_source"),
    ]


def test_adjustments_use_latest_arriving_file(run):
    sales = [sale("A", file_key="a", trn_amount=Decimal(90), vat=Decimal(13))]
    sales += [
        sale("A", file_key="b"),
        sale("A", file_key="unannounced"),
        sale("never posted"),
    ]
    events = [
        make_event(1, "b"),
        make_event(2, "a", landed="2023-02-01"),
        make_event(3, "b", landed="2023-03-01"),
    ]
    posted_amounts = {1: 100, 2: 5, 3: 7}
    lines = [
        make_line_with_amount(n, amount, acc_no=n, source_system_txn_id="A")
        for n, amount in posted_amounts.items()
    ]
    tables = {"source_txn": sales, "arrival_events": events, "ledger_txn": lines}
    assert run(ledger.ledger_adjustment_postings, **tables) == [
        (4, "A", None, "D", JUNE, 1, 10, 2, 90, 100),
        (5, "A", None, "C", JUNE, 3, 1, 2, 13, 12),
    ]


def test_posting_runs_allocate_ids_in_arrival_order_and_skip_avro(run):
    file_key = "inbox/till.parquet"
    events = [
        make_event(1, file_key, landed="2023-02-01"),
        make_event(2, file_key),
        make_event(2, file_key),
        make_event(3, "a.avro"),
    ]
    sales = [
        sale("A"),
        sale("X", tdate=None),
        sale("X", tdate=None),
        sale("B", file_key="a.avro"),
    ]
    tables = {
        "arrival_events": events,
        "source_txn": sales,
        "ledger_txn": [make_ledger_line(7)],
    }
    assert run(intake.arrival_posting_runs, **tables) == [
        (1, file_key, "parquet", 3, 1, 3, 11, 13),
        (2, file_key, "parquet", 3, 1, 3, 8, 10),
        (3, "a.avro", "avro", 0, 0, 0, None, None),
    ]


def test_landing_file_audit_assigns_each_status(run):
    posted_once, posted_twice, missed, empty, unannounced = (
        f"{name}.parquet" for name in "abcde"
    )
    file_keys_per_event = [
        (posted_once, missed),
        (posted_twice,),
        (posted_twice, posted_once),
        (empty,),
        ("f.csv",),
    ]
    events = [
        make_event(event_id, *keys) for event_id, keys in enumerate(file_keys_per_event)
    ]
    sales = [
        sale("R", file_key=key)
        for key in (posted_once, posted_twice, missed, unannounced)
    ]
    assert run(
        intake.landing_file_audit, arrival_events=events * 2, source_txn=sales
    ) == [
        (posted_once, "parquet", 2, 1, 1, "posted_once"),
        (posted_twice, "parquet", 2, 2, 1, "posted_again"),
        (missed, "parquet", 1, 0, 1, "missed"),
        (empty, "parquet", 1, 1, 0, "empty"),
        (unannounced, "parquet", 0, 0, 1, "unannounced"),
        ("f.csv", "other", 1, 1, 0, "not_read"),
    ]


def test_arrival_lag_uses_earliest_event_and_lower_median(run):
    sales = [
        sale("R", tdate=date_str)
        for date_str in ("07-Jan-23", "05-Jan-23", "01-Jan-23", "31-Dec-22")
    ]
    events = [
        make_event(1, "inbox/till.parquet", landed="2023-03-01"),
        make_event(2, "inbox/till.parquet"),
    ]
    lags = run(intake.txn_arrival_lag, arrival_events=events, source_txn=sales)
    assert lags == [(parse_date("2023-01-01"), 4, 1, 6, 6, 1, 1, 100)]


def test_median_vat_rate_averages_middle_values_for_even_count(run):
    sales = [sale(f"R{vat}", vat=Decimal(vat)) for vat in (10, 12, 14, 50)]
    [outlier] = run(intake.txn_vat_outliers, source_txn=sales)
    assert outlier[0] == "R50" and outlier[-3:] == pytest.approx((0.5, 0.13, 0.02))
