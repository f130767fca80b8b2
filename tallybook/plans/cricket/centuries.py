"""Balls taken to reach a century or another run milestone within a match."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallybook.functions import scoring
from tallybook.functions.dates import format_short_date
from tallybook.functions.scoring import BALL_ORDER, CENTURY
from tallybook.operators.race import (
    find_threshold_crossings,
    race_aggregates,
    resolve_races,
)
from tallybook.operators.ranking import rank_in_order
from tallybook.plans.cricket.scorecard import (
    BATTER_INNINGS_KEY,
    filter_deliveries_by_matches,
    batting_aggregates,
    aggregate_batter_innings,
    sum_columns,
    join_matches,
    with_team_code,
)
from tallybook.sources.scratch import materialize

INNINGS_MILESTONES = (50, 100, 150)
# A six on 99 gives 105, the highest score that the classic report counts as reaching 100.
CLASSIC_OVERSHOOT = 5
_CLASSIC_COLUMNS = ("batter_runs", "extra_type", "batting_team", "player_out")


def milestone_race(
    deliveries: DataFrame, milestones: Sequence[int] = INNINGS_MILESTONES
) -> DataFrame:
    """Return balls faced to reach each milestone per batter innings, including unlisted matches."""
    faced_deliveries = deliveries.filter(scoring.is_faced())
    crossings = find_threshold_crossings(
        faced_deliveries, BATTER_INNINGS_KEY, BALL_ORDER, "batter_runs", milestones
    )
    return crossings.drop("final_total").withColumnsRenamed(
        {
            "target": "milestone",
            "events_taken": "balls_taken",
            "total_then": "runs_then",
        }
    )


def fastest_centuries(
    deliveries: DataFrame, matches: DataFrame, team_codes: DataFrame
) -> DataFrame:
    """Rank each season's centuries by balls taken, with the final score, opponent and venue."""
    faced_runs = when(scoring.is_faced(), col("batter_runs"))
    candidates = (
        deliveries.groupBy(*BATTER_INNINGS_KEY, "batting_team")
        .agg(*batting_aggregates(), *race_aggregates(faced_runs))
        .groupBy(BATTER_INNINGS_KEY)
        .agg(
            *sum_columns("runs", "fours", "sixes", "events", "gains"),
            F.min("batting_team").alias("batting_team"),
            lit(CENTURY).alias("target"),
        )
    )
    faced_deliveries = deliveries.filter(scoring.is_faced())
    centuries = join_matches(
        resolve_races(
            faced_deliveries, candidates, BATTER_INNINGS_KEY, BALL_ORDER, "batter_runs"
        ),
        matches,
    )
    with_opponent = with_team_code(centuries, team_codes, scoring.opponent(), "against")
    return rank_in_order(
        with_opponent, ["season_year"], ["events_taken", "batter", "match_id"]
    ).select(
        "season_year",
        "pos",
        "match_id",
        col("batter").alias("player"),
        "runs",
        col("events_taken").alias("balls_to_century"),
        "fours",
        "sixes",
        "against",
        "venue",
        format_short_date("match_date").alias("match_date"),
    )


def classic_century_report(
    deliveries: DataFrame, matches: DataFrame, team_codes: DataFrame, year: int
) -> DataFrame:
    """Rank a year's fastest centuries by the classic rules, for comparison with published reports.

    The rules differ from :func:`fastest_centuries` in four ways. The running total excludes wides
    and deliveries with a null ``extra_type``, and is ordered by over before innings. A century is
    only detected at a score from 100 to 105. Only final scores above 100 are listed. Scores are
    joined to threshold crossings on ``match_id`` alone, so two centuries in a match give four rows.
    """
    in_year = col("match_date").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
    matches = matches.filter(in_year)
    projected = deliveries.select(*BATTER_INNINGS_KEY, *BALL_ORDER, *_CLASSIC_COLUMNS)
    # These rows are read three times; materialize them to scan the full export (often CSV) once.
    year_deliveries = materialize(filter_deliveries_by_matches(projected, matches))
    crossings = find_threshold_crossings(
        year_deliveries.filter(col("extra_type") != "wides"),
        BATTER_INNINGS_KEY,
        ["over_no", "ball_no", "innings"],
        "batter_runs",
        [CENTURY],
        overshoot=CLASSIC_OVERSHOOT,
    )
    scores = aggregate_batter_innings(year_deliveries, also_by=["batting_team"]).filter(
        col("runs") > CENTURY
    )
    centuries = join_matches(
        scores.join(crossings.select("match_id", "events_taken"), "match_id"), matches
    )
    with_opponent = with_team_code(centuries, team_codes, scoring.opponent(), "against")
    return rank_in_order(
        with_opponent, [], ["events_taken", *BATTER_INNINGS_KEY, "batting_team"]
    ).select(
        "pos",
        col("batter").alias("player"),
        "runs",
        col("events_taken").alias("balls_faced"),
        "fours",
        "sixes",
        "against",
        "venue",
        format_short_date("match_date").alias("match_date"),
    )
