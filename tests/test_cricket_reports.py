"""Tests for cricket report scoring rules, using matches small enough to verify by hand."""

from pathlib import Path

import pytest

from tallybook.plans.cricket import (
    careers,
    centuries,
    csv_jobs,
    leaderboards,
    players,
    queries,
    results,
    scorecard,
    season_reports,
)
from tallybook.sources.csv_files import write_csv
from tallybook.sources.versioned import read_published
from tests.building import (
    make_delivery,
    make_dataframe,
    make_batter_deliveries,
    match,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture
def scorecards(spark):
    def build_dataframes(balls, matches=(match(),)):
        return make_dataframe(spark, "deliveries", balls), make_dataframe(
            spark, "cricket_matches", list(matches)
        )

    return build_dataframes


@pytest.fixture
def both_century_reports(spark, scorecards):
    team_codes_df = make_dataframe(
        spark, "team_codes", [{"team_name": "Otters", "team_code": "OTT"}]
    )

    def run_reports(balls):
        classic_df = centuries.classic_century_report(
            *scorecards(balls), team_codes_df, 2008
        )
        modern_df = centuries.fastest_centuries(*scorecards(balls), team_codes_df)
        return (
            rows_of(classic_df, "player", "balls_faced"),
            rows_of(modern_df, "player", "balls_to_century"),
        )

    return run_reports


def test_only_classic_report_cross_joins_centuries_in_same_match(both_century_reports):
    classic, modern = both_century_reports(
        make_batter_deliveries("A", [6] * 17)
        + make_batter_deliveries("B", [4] * 26, 17)
    )
    assert classic == [("A", 17), ("A", 25), ("B", 17), ("B", 25)]
    assert modern == [("A", 17), ("B", 25)]


@pytest.mark.parametrize(
    ("balls", "classic", "modern"),
    [
        pytest.param(
            make_batter_deliveries("A", [4] * 25 + [0, 0]),
            [],
            [25],
            id="exactly a hundred",
        ),
        pytest.param(
            make_batter_deliveries("A", [3] * 33 + [6, 0]),
            [34],
            [34],
            id="from 99 to 105",
        ),
        pytest.param(
            make_batter_deliveries("A", [3] * 33 + [7]), [], [34], id="from 99 to 106"
        ),
        pytest.param(
            make_batter_deliveries("A", [6] * 17, extra_type=None),
            [],
            [17],
            id="no extra type",
        ),
        pytest.param(
            make_batter_deliveries("A", [6]) * 20,
            [17],
            [17],
            id="one ball sent twenty times",
        ),
        pytest.param(
            make_batter_deliveries("A", [0], extra_type="penalty")
            + make_batter_deliveries("A", [6] * 17, 1),
            [18],
            [17],
            id="penalty",
        ),
    ],
)
def test_century_detection_edge_cases(both_century_reports, balls, classic, modern):
    expected = tuple(
        [("A", count) for count in ball_counts] for ball_counts in (classic, modern)
    )
    assert both_century_reports(balls) == expected


def test_opponent_code_falls_back_to_team_name(spark, scorecards):
    balls = make_batter_deliveries("A", [6] * 17) + make_batter_deliveries(
        "B", [6] * 17, innings=2, batting_team="Otters"
    )
    team_codes_df = make_dataframe(
        spark, "team_codes", [{"team_name": "Otters", "team_code": "OTT"}]
    )
    report_df = centuries.fastest_centuries(*scorecards(balls), team_codes_df)
    assert rows_of(report_df, "pos", "player", "against", "match_date") == [
        (1, "A", "OTT", "07-Mar-08"),
        (2, "B", "Herons", "07-Mar-08"),
    ]


def test_batting_leaderboards_return_null_on_division_by_zero(scorecards):
    tables = scorecards(
        [
            make_delivery(batter="Out", batter_runs=4, player_out="Out"),
            make_delivery(batter="Stays", batter_runs=4, extra_type=None),
        ]
    )
    standard_df = leaderboards.batting_leaderboard(*tables)
    assert rows_of(standard_df, "pos", "player", "average", "strike_rate") == [
        (1, "Out", 4.0, 400.0),
        (2, "Stays", None, 400.0),
    ]
    classic_df = leaderboards.classic_batting_leaderboard(*tables, "2007/08")
    assert rows_of(classic_df, "pos", "player", "runs_per_not_out", "strike_rate") == [
        (1, "Out", None, 400.0),
        (2, "Stays", 4.0, None),
    ]


def test_maiden_requires_complete_over_with_no_runs_conceded(scorecards):
    maiden_over = make_batter_deliveries("A", [0] * 5) + [
        make_delivery(ball_no=6, extra_type="byes", extra_runs=4)
    ]
    over_with_wide = make_batter_deliveries("A", [0] * 6, 6) + [
        make_delivery(over_no=1, ball_no=7, extra_type="wides", extra_runs=1)
    ]
    partial_over = make_batter_deliveries("A", [0] * 3, 12)
    bowling_df = scorecard.bowling_scorecard(
        *scorecards(maiden_over + over_with_wide + partial_over)
    )
    assert rows_of(
        bowling_df, "legal_balls", "runs_conceded", "maidens", "economy"
    ) == [(15, 1, 1, 0.4)]


def test_duplicate_deliveries_do_not_count_toward_maiden(scorecards):
    sparse_balls = [make_delivery(over_no=1, ball_no=1 + 64 * n) for n in range(6)]
    bowling_df = scorecard.bowling_scorecard(
        *scorecards(make_batter_deliveries("A", [0] * 3) * 2 + sparse_balls)
    )
    assert rows_of(bowling_df, "legal_balls", "maidens") == [(12, 1)]


def test_top_bowler_is_null_for_season_without_wickets(scorecards):
    summary_df = season_reports.season_summary(
        *scorecards(
            make_batter_deliveries("B", [4]) + make_batter_deliveries("A", [2, 2], 1)
        )
    )
    assert rows_of(summary_df, "players", "runs", "top_batter", "top_bowler") == [
        (3, 8, "A", None)
    ]


@pytest.mark.parametrize("knocks_per_block", [1, 3, 100])
def test_rolling_totals_and_streaks_span_block_boundaries(scorecards, knocks_per_block):
    scores = [50, 10, 60, 70, 80, 50, 50, 50, 50, 90, 0]
    balls = [
        make_delivery(match_id=match_id, batter_runs=runs)
        for match_id, runs in enumerate(scores)
    ]
    tables = scorecards(balls, map(match, range(len(scores))))
    form_df = careers.form_and_streaks(*tables, knocks_per_block)
    _, rolling_runs, streaks = zip(
        *rows_of(form_df, "knock_no", "last5_runs", "fifty_streak")
    )
    assert rolling_runs == (50, 60, 120, 190, 270, 270, 310, 300, 280, 290, 240)
    assert streaks == (1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 0)


def test_match_results_classifies_every_outcome(scorecards):
    totals = {
        1: (6, 4),
        2: (4, 6),
        3: (4, 4, 1, 2),
        4: (4, 4, 1, 1),
        5: (4, 4, 1),
        6: (4,),
        7: (),
    }
    balls = [
        make_delivery(
            match_id=match_id,
            innings=innings,
            batter_runs=runs,
            batting_team=f"Side {innings}",
        )
        for match_id, scores in totals.items()
        for innings, runs in enumerate(scores, start=1)
    ]
    outcomes_df = results.match_results(*scorecards(balls, map(match, totals)))
    assert rows_of(outcomes_df, "match_id", "outcome", "winner") == [
        (1, "defended", "Side 1"),
        (2, "chased", "Side 2"),
        (3, "decider", "Side 4"),
        (4, "tie", None),
        (5, "tie", None),
        (6, "no_result", None),
        (7, "no_result", None),
    ]


def test_name_resolution_merges_variants_and_transfers_but_splits_namesakes(scorecards):
    name_variants = [
        "AB van Dam",
        "AB van Dam",
        "ab van dam",
        " AB  van Dam ",
        "van Dam, AB",
    ]
    balls = [make_delivery(batter=name, batter_runs=1) for name in name_variants] + [
        make_delivery(
            match_id=2, batter="AB van Dam", batter_runs=1, batting_team="Herons CC"
        ),
        make_delivery(batter="A.B. van Dam"),
        make_delivery(match_id=1, batter="M Mover", batter_runs=2),
        make_delivery(
            match_id=3, batter="M Mover", batter_runs=2, batting_team="Otters"
        ),
        make_delivery(match_id=1, batter="J Twin", batter_runs=3),
        make_delivery(
            match_id=2, batter="J Twin", batter_runs=4, batting_team="Otters"
        ),
        make_delivery(match_id=3, batter="J Twin", batter_runs=6),
    ]
    matches = [match(1, "2008-03-01"), match(2, "2008-04-01"), match(3, "2008-05-01")]
    careers_df = players.resolved_career_totals(*scorecards(balls, matches))
    assert rows_of(careers_df, "player", "told_apart_by", "innings", "runs") == [
        ("AB van Dam", None, 2, 6),
        ("J Twin", "Herons", 2, 9),
        ("J Twin", "Otters", 1, 4),
        ("M Mover", None, 2, 4),
    ]


def test_name_resolution_does_not_split_on_rejoined_team_or_team_not_in_match(
    scorecards,
):
    teams = {2008: "Herons", 2012: "Otters", 2016: "Herons"}
    balls = [
        make_delivery(match_id=year, batter="R Back", batting_team=teams[year])
        for year in teams
    ]
    balls.append(
        make_delivery(
            match_id=2008, batter="R Back", batting_team="Potters Bar Wanderers"
        )
    )
    matches = [match(year, f"{year}-04-01", season=str(year)) for year in teams]
    resolved_df = players.resolve_names(*scorecards(balls, matches)).where(
        "player = 'R Back'"
    )
    assert rows_of(resolved_df, "team") == [
        ("Herons",),
        ("Otters",),
        ("Potters Bar Wanderers",),
    ]
    assert len(set(rows_of(resolved_df, "player_id"))) == 1


def test_name_resolution_preserves_total_runs(spark, like_a_cluster, awkward_dir):
    careers_pdf = queries.resolved_career_totals(spark, awkward_dir).toPandas()
    matchups_pdf = queries.batter_bowler_matchups(spark, awkward_dir).toPandas()
    assert careers_pdf.runs.sum() == matchups_pdf.runs.sum()
    assert careers_pdf.player_id.is_unique


@pytest.fixture
def corrected_dir(tmp_path):
    # The second line is deliberately malformed.
    csv_lines = [
        "2,1,0,1,A,B,C,6,0,NA,Herons,NA,false",
        "2,1,0,1,A,B,C,four,0,NA,Herons,NA,false",
    ]
    return write_tables(
        tmp_path / "data",
        deliveries=[
            make_delivery(match_id=match_id, batter="A", batter_runs=1)
            for match_id in (1, 2, 2)
        ],
        cricket_matches=[match(1, "2008-03-07"), match(2, "2009-03-07")],
        ball_csv_lines=[
            {"line_id": line_id, "file_name": "fix.csv", "csv_text": text}
            for line_id, text in enumerate(csv_lines)
        ],
    )


def test_merge_quarantines_malformed_lines(spark, corrected_dir, tmp_path):
    merged_df = queries.delivery_corrections_merge(spark, corrected_dir, str(tmp_path))
    assert rows_of(merged_df, "match_id", "batter_runs", "merge_action") == [
        (1, 1, "kept"),
        (2, 6, "replaced"),
    ]
    [quarantined_row] = read_published(spark, f"{tmp_path}/quarantine").collect()
    assert (quarantined_row.file_name, quarantined_row.status) == (
        "fix.csv",
        "bad_value",
    )
    assert "four" in quarantined_row.csv_text


def test_refresh_overwrites_only_corrected_season_partition(
    spark, corrected_dir, tmp_path
):
    def get_file_mtimes(year: int) -> dict[Path, int]:
        paths = tmp_path.glob(f"batting_totals/season_year={year}/*.csv")
        return {path: path.stat().st_mtime_ns for path in paths}

    queries.season_report_refresh(spark, corrected_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(2008)
    reports_df = queries.season_report_refresh(spark, corrected_dir, str(tmp_path))
    assert len(mtimes_before) == 1
    assert get_file_mtimes(2008) == mtimes_before
    assert rows_of(reports_df) == [
        (2008, "A", 1, 0, 0, False),
        (2009, "A", 6, 0, 1, True),
    ]


@pytest.fixture
def exports(scorecards, tmp_path):
    """Write CSV exports of three matches across two years and return their paths."""
    balls = make_batter_deliveries("A", [6] * 17) + make_batter_deliveries(
        "B", [4] * 26, match_id=2
    )
    balls += make_batter_deliveries(
        "A", [4, 6], match_id=3, bowler_wicket=True, player_out="A"
    )
    matches = [match(1), match(2, "2008-04-01"), match(3, "2009-04-01", season="2009")]
    paths = [str(tmp_path / name) for name in ("balls", "matches")]
    for df, path in zip(scorecards(balls, matches), paths):
        write_csv(df, path)
    return paths


def test_classic_csv_reports_filter_by_season(spark, exports):
    centuries_df = csv_jobs.report_centuries(spark, *exports, 2008)
    assert rows_of(centuries_df, "pos", "player", "balls_faced") == [
        (1, "A", 17),
        (2, "B", 25),
    ]
    batting_df = csv_jobs.report_season_batting(spark, *exports, "2007/08")
    assert rows_of(batting_df, "pos", "player", "runs") == [
        (1, "B", 104),
        (2, "A", 102),
    ]


def test_repeated_export_writes_all_four_reports_without_duplicates(
    spark, exports, tmp_path
):
    for _ in range(2):
        csv_jobs.export_season_reports(spark, *exports, f"{tmp_path}/reports")
    reports_df = spark.read.csv(f"{tmp_path}/reports", header=True, inferSchema=True)
    assert rows_of(reports_df, "season_year", "report", "pos", "player", "figure") == [
        (2008, "fastest_centuries", 1, "A", 17),
        (2008, "fastest_centuries", 2, "B", 25),
        (2008, "most_fours", 1, "B", 26),
        (2008, "most_sixes", 1, "A", 17),
        (2009, "most_fours", 1, "A", 1),
        (2009, "most_sixes", 1, "A", 1),
        (2009, "most_wickets", 1, "C Seamer", 2),
    ]


def test_export_raises_when_wicket_columns_are_missing(spark, exports, tmp_path):
    write_csv(
        make_dataframe(spark, "deliveries", [make_delivery()]).drop("bowler_wicket"),
        f"{tmp_path}/bare",
    )
    with pytest.raises(ValueError, match="bowler_wicket or kind"):
        csv_jobs.export_season_reports(
            spark, f"{tmp_path}/bare", exports[1], f"{tmp_path}/reports"
        )
