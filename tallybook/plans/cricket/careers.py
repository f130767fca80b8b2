"""Batting statistics accumulated across matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    struct,
    when,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import ratio
from tallybook.functions.scoring import BALL_ORDER, CENTURY, FIFTY
from tallybook.operators.ordered import (
    preceding_max,
    over_groups,
    row_number,
    running_sum,
)
from tallybook.operators.race import race_aggregates, resolve_races
from tallybook.operators.ranking import rank_with_ties
from tallybook.plans.cricket.scorecard import (
    BATTER_INNINGS_KEY,
    aggregate_batter_innings,
    sum_columns,
    join_matches,
)
from tallybook.sources.scratch import materialize

CAREER_MILESTONES = (250, 500, 1000, 2000, 5000)
FORM_INNINGS = 5
INNINGS_PER_BLOCK = 10_000
_MATCH_ORDER = ["match_date", "match_id"]


def career_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each batter's season totals, career-to-date stats and season-over-season run change."""
    season_stats = (
        join_matches(aggregate_batter_innings(deliveries), matches)
        .groupBy(col("batter").alias("player"), "season_year")
        .agg(
            count("*").alias("innings"),
            F.max("runs").alias("high_score"),
            count_if(col("runs") >= CENTURY).alias("hundreds"),
            *sum_columns("runs", "dismissals"),
        )
    )
    # Window partitions stay small: one row per year, regardless of the number of innings.
    career_window = Window.partitionBy("player").orderBy("season_year")
    career_runs = F.sum("runs").over(career_window)
    return season_stats.select(
        "player",
        "season_year",
        "innings",
        "runs",
        F.sum("innings").over(career_window).alias("career_innings"),
        career_runs.alias("career_runs"),
        F.max("high_score").over(career_window).alias("career_high_score"),
        F.sum("hundreds").over(career_window).alias("career_hundreds"),
        ratio(career_runs, F.sum("dismissals").over(career_window)).alias(
            "career_average"
        ),
        (col("runs") - lag("runs").over(career_window)).alias("runs_change"),
    )


def career_milestone_race(
    deliveries: DataFrame,
    matches: DataFrame,
    milestones: Sequence[int] = CAREER_MILESTONES,
) -> DataFrame:
    """Rank players by balls faced to reach each career run milestone; ties share a rank.

    Running totals are computed per match. Only the few innings in which a milestone could have
    been reached are then scanned ball by ball.
    """
    faced_deliveries = deliveries.filter(scoring.is_faced())
    per_match = faced_deliveries.groupBy(BATTER_INNINGS_KEY).agg(
        *race_aggregates("batter_runs"), F.sum("batter_runs").alias("runs")
    )
    career_totals = over_groups(
        join_matches(per_match, matches).select(*per_match.columns, "match_date"),
        ["batter"],
        _MATCH_ORDER,
        matches_taken=row_number(),
        career_balls=running_sum("events"),
        career_runs=running_sum("runs"),
    )
    candidates = career_totals.withColumn(
        "milestone", explode(lit(sorted(set(milestones))))
    )
    candidates = candidates.withColumn(
        "target", col("milestone") - col("career_runs") + col("runs")
    )
    balls_taken = col("career_balls") - col("events") + col("events_taken")
    crossing = struct(
        balls_taken.alias("balls_taken"), "matches_taken", "match_id", "match_date"
    )
    # Deducted runs can drop a total back below a milestone, so keep only the earliest crossing.
    first_crossings = (
        resolve_races(
            faced_deliveries, candidates, BATTER_INNINGS_KEY, BALL_ORDER, "batter_runs"
        )
        .groupBy(col("batter").alias("player"), "milestone")
        .agg(F.min(crossing).alias("earliest"))
        .select("player", "milestone", "earliest.*")
    )
    return rank_with_ties(
        first_crossings, ["milestone"], "balls_taken", ascending=True
    ).select(
        "player",
        "milestone",
        "pos",
        "balls_taken",
        "matches_taken",
        "match_id",
        "match_date",
    )


def form_and_streaks(
    deliveries: DataFrame,
    matches: DataFrame,
    innings_per_block: int = INNINGS_PER_BLOCK,
) -> DataFrame:
    """Return rolling five-innings stats, the streak of fifties and a personal-best flag per innings.

    Each batter's innings are numbered and split into blocks, each padded with a copy of the four
    preceding innings. This limits a window partition to one block, regardless of career length.
    """
    batter_innings = join_matches(aggregate_batter_innings(deliveries), matches)
    numbered_innings = over_groups(
        batter_innings.select("batter", *_MATCH_ORDER, "runs", "balls_faced"),
        ["batter"],
        _MATCH_ORDER,
        knock_no=row_number(),
        earlier_best=preceding_max("runs"),
    )
    innings_no = col("knock_no")
    primary_block = floor(innings_no / innings_per_block)
    last_block = floor((innings_no + FORM_INNINGS - 1) / innings_per_block)
    blocks = materialize(numbered_innings).withColumn(
        "block", explode(sequence(primary_block, last_block))
    )

    rolling_window = _block_window().rowsBetween(1 - FORM_INNINGS, 0)
    rolling_runs = F.sum("runs").over(rolling_window)
    rolling_balls = F.sum("balls_faced").over(rolling_window)
    metrics = {
        "last5_runs": rolling_runs,
        "last5_balls": rolling_balls,
        "last5_strike_rate": scoring.strike_rate(rolling_runs, rolling_balls),
        "fifty_streak": innings_no - col("last_failure"),
        "personal_best": coalesce(col("runs") > col("earlier_best"), lit(True)),
    }
    return (
        _with_last_below_fifty(blocks)
        .withColumns(metrics)
        .filter(col("block") == primary_block)
        .select("batter", "match_id", "knock_no", "runs", *metrics)
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("batter", "block").orderBy("knock_no")


def _with_last_below_fifty(blocks: DataFrame) -> DataFrame:
    """Add the number of the batter's most recent innings below fifty, or 0 if there is none yet."""
    last_below_fifty = F.max(when(col("runs") < FIFTY, col("knock_no")))
    career_window = Window.partitionBy("batter").orderBy("block")
    preceding_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    block_carryover = (
        blocks.groupBy("batter", "block")
        .agg(last_below_fifty.alias("carried"))
        .withColumn("carried", F.max("carried").over(preceding_window))
    )
    last_failure = coalesce(last_below_fifty.over(_block_window()), "carried", lit(0))
    return blocks.join(block_carryover, ["batter", "block"]).withColumn(
        "last_failure", last_failure
    )


def season_leader_timeline(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the season's leading run scorer after each match day, breaking ties by name.

    A batter's running total is valid from one of their match days until the next. Only the highest
    total per interval can lead, so the calendar alone bounds the number of rows to explode.
    """
    daily_runs = (
        join_matches(aggregate_batter_innings(deliveries), matches)
        .groupBy("season_year", "batter", "match_date")
        .agg(*sum_columns("runs"))
    )
    # Partitions of both windows hold at most one row per day of the year.
    batter_window = Window.partitionBy("season_year", "batter").orderBy("match_date")
    season_window = Window.partitionBy("season_year").orderBy("day")

    year_end = make_date("season_year", lit(12), lit(31))
    running_totals = daily_runs.select(
        "season_year",
        "match_date",
        coalesce(date_sub(lead("match_date").over(batter_window), 1), year_end).alias(
            "until"
        ),
        struct((-F.sum("runs").over(batter_window)).alias("deficit"), "batter").alias(
            "best"
        ),
    )
    intervals = running_totals.groupBy("season_year", "match_date", "until").agg(
        F.min("best").alias("best")
    )
    daily_leaders = (
        intervals.withColumn("day", explode(sequence("match_date", "until")))
        .groupBy("season_year", "day")
        .agg(F.min("best").alias("best"), F.max("match_date").alias("last_played"))
        .filter(col("day") == col("last_played"))
    )
    leader = col("best.batter")
    return daily_leaders.select(
        "season_year",
        col("day").alias("match_date"),
        leader.alias("leader"),
        (-col("best.deficit")).alias("leader_runs"),
        (~leader.eqNullSafe(lag(leader).over(season_window))).alias("lead_changed"),
    )
