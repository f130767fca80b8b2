"""Batting and bowling leaderboards by season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tallybook.functions import scoring
from tallybook.functions.numbers import ratio, two_decimal_ratio
from tallybook.functions.scoring import CENTURY, FIFTY
from tallybook.operators.ranking import top_n_with_ties, rank_in_order, rank_with_ties
from tallybook.plans.cricket.scorecard import (
    BATTER_INNINGS_KEY,
    batting_aggregates,
    aggregate_bowler_innings,
    aggregate_batter_innings,
    sum_columns,
    join_matches,
)

DEFAULT_TOP_N = 20
_BATTING_FIGURES = (
    "balls_faced",
    "strike_rate",
    "hundreds",
    "fifties",
    "fours",
    "sixes",
)


def _rank_batters(batter_innings: DataFrame) -> DataFrame:
    runs = col("runs")
    season_stats = batter_innings.groupBy(
        "season_year", col("batter").alias("player")
    ).agg(
        count("*").alias("innings"),
        F.max(runs).alias("high_score"),
        count_if(runs >= CENTURY).alias("hundreds"),
        count_if((runs >= FIFTY) & (runs < CENTURY)).alias("fifties"),
        *sum_columns("runs", "balls_faced", "fours", "sixes", "dismissals"),
    )
    return rank_in_order(season_stats, ["season_year"], [-runs, "player"]).withColumns(
        {
            "not_outs": col("innings") - col("dismissals"),
            "strike_rate": two_decimal_ratio(100 * runs, "balls_faced"),
        }
    )


def batting_leaderboard(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank each season's batters by runs, then name. ``average`` is runs per dismissal."""
    return _rank_batters(
        join_matches(aggregate_batter_innings(deliveries), matches)
    ).select(
        "season_year",
        "pos",
        "player",
        "innings",
        "dismissals",
        "not_outs",
        "runs",
        "high_score",
        two_decimal_ratio("runs", "dismissals").alias("average"),
        *_BATTING_FIGURES,
    )


def classic_batting_leaderboard(
    deliveries: DataFrame, matches: DataFrame, season: str
) -> DataFrame:
    """Rank batters by the classic rules for a ``season`` label such as ``2007/08``.

    The rules keep results comparable with published leaderboards: runs are divided by not-outs
    rather than dismissals, and a delivery with a null ``extra_type`` does not count as faced. A
    season that spans two calendar years is ranked separately for each year.
    """
    season_matches = matches.filter(col("season") == season)
    is_faced = col("extra_type").isNotNull() & scoring.is_faced()
    batter_innings = deliveries.groupBy(BATTER_INNINGS_KEY).agg(
        *batting_aggregates(is_faced)
    )
    # Spark pushes this semi-join below the aggregate whenever it can broadcast season_matches.
    batter_innings = batter_innings.join(season_matches, "match_id", "left_semi")
    return _rank_batters(join_matches(batter_innings, season_matches)).select(
        "season_year",
        "pos",
        "player",
        col("innings").alias("matches_played"),
        "innings",
        "not_outs",
        "runs",
        "high_score",
        two_decimal_ratio("runs", "not_outs").alias("runs_per_not_out"),
        *_BATTING_FIGURES,
    )


def boundary_leaders(
    deliveries: DataFrame,
    matches: DataFrame,
    boundary_col: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each season's top batters by ``boundary_col`` (``fours`` or ``sixes``); ties share a rank."""
    season_stats = (
        join_matches(aggregate_batter_innings(deliveries), matches)
        .groupBy("season_year", col("batter").alias("player"))
        .agg(
            *sum_columns(boundary_col, "runs"),
            count("*").alias("matches_played"),
            F.max(boundary_col).alias("most_in_match"),
        )
        .filter(col(boundary_col) > 0)
    )
    return top_n_with_ties(season_stats, ["season_year"], boundary_col, top_n).select(
        "season_year",
        "pos",
        "player",
        boundary_col,
        "matches_played",
        "runs",
        "most_in_match",
    )


def bowling_leaderboard(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank each season's bowlers by wickets. Best figures are by most wickets, then fewest runs."""
    figures_sort_key = struct("wickets", (-col("runs_conceded")).alias("thrift"))
    season_stats = (
        join_matches(aggregate_bowler_innings(deliveries), matches)
        .groupBy("season_year", "bowler")
        .agg(
            *sum_columns("wickets", "legal_balls", "runs_conceded"),
            count("*").alias("matches_played"),
            F.max(figures_sort_key).alias("best"),
        )
    )
    return rank_with_ties(season_stats, ["season_year"], "wickets").select(
        "season_year",
        "pos",
        "bowler",
        "wickets",
        "matches_played",
        "legal_balls",
        "runs_conceded",
        scoring.run_rate(col("runs_conceded"), col("legal_balls")).alias("economy"),
        ratio("runs_conceded", "wickets").alias("average"),
        col("best.wickets").alias("best_wickets"),
        (-col("best.thrift")).alias("best_runs"),
    )
