"""Batting statistics by opponent, bowler and batting partner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from tallybook.functions import scoring
from tallybook.functions.scoring import CENTURY
from tallybook.operators.groups import with_group_totals
from tallybook.operators.ranking import rank_with_ties
from tallybook.plans.cricket.scorecard import (
    aggregate_batter_innings,
    sum_columns,
    join_matches,
    with_team_code,
)
from tallybook.sources.scratch import materialize


def batter_vs_opponent(
    deliveries: DataFrame, matches: DataFrame, team_codes: DataFrame
) -> DataFrame:
    """Aggregate each batter's stats by opponent. Teams that share a short code are not merged."""
    per_match = (
        join_matches(
            aggregate_batter_innings(deliveries, also_by=["batting_team"]), matches
        )
        .groupBy("match_id", "batter", scoring.opponent().alias("opponent"))
        .agg(*sum_columns("runs", "dismissals", "balls_faced"))
    )
    per_opponent = per_match.groupBy("batter", "opponent").agg(
        count("*").alias("matches_played"),
        F.max("runs").alias("high_score"),
        count_if(col("runs") >= CENTURY).alias("hundreds"),
        *sum_columns("runs", "dismissals", "balls_faced"),
    )
    return with_team_code(per_opponent, team_codes, col("opponent"), "against").select(
        "batter",
        "opponent",
        "against",
        "matches_played",
        "runs",
        "high_score",
        "hundreds",
        "dismissals",
        "balls_faced",
        scoring.strike_rate(col("runs"), col("balls_faced")).alias("strike_rate"),
    )


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate batter-bowler stats over all matches, with the strike rate against other bowlers."""
    per_match = deliveries.groupBy("batter", "bowler", "match_id").agg(
        F.sum("batter_runs").alias("runs"),
        count_if(scoring.is_faced()).alias("balls_faced"),
        count_if(scoring.is_faced() & scoring.scored(0)).alias("dot_balls"),
        count_if(scoring.is_boundary()).alias("boundaries"),
        count_if(col("bowler_wicket") & scoring.is_striker_out()).alias("dismissals"),
    )
    matchups = per_match.groupBy("batter", "bowler").agg(
        count("*").alias("matches_met"),
        *sum_columns("runs", "balls_faced", "dot_balls", "boundaries", "dismissals"),
    )
    runs, balls = col("runs"), col("balls_faced")
    with_batter_totals = with_group_totals(
        materialize(matchups), ["batter"], all_runs=F.sum(runs), all_balls=F.sum(balls)
    )
    strike_rate_vs_others = scoring.strike_rate(
        col("all_runs") - runs, col("all_balls") - balls
    )
    return with_batter_totals.select(
        *matchups.columns,
        scoring.strike_rate(runs, balls).alias("strike_rate"),
        strike_rate_vs_others.alias("strike_rate_elsewhere"),
    )


def partnerships(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate partnerships per innings and rank them within each season by runs, including extras."""
    is_player_a_on_strike = col("batter") < col("non_striker")
    partnership_totals = (
        deliveries.filter(col("non_striker") != col("batter"))
        .groupBy(
            "match_id",
            "innings",
            least("batter", "non_striker").alias("player_a"),
            greatest("batter", "non_striker").alias("player_b"),
        )
        .agg(
            F.sum(scoring.team_runs()).alias("runs"),
            F.sum(when(is_player_a_on_strike, col("batter_runs")).otherwise(0)).alias(
                "runs_a"
            ),
            F.sum(when(~is_player_a_on_strike, col("batter_runs")).otherwise(0)).alias(
                "runs_b"
            ),
            count_if(scoring.is_faced()).alias("balls_faced"),
        )
    )
    with_season = join_matches(partnership_totals, matches).select(
        *partnership_totals.columns, "season_year"
    )
    return rank_with_ties(with_season, ["season_year"], "runs").select(
        "match_id",
        "innings",
        "player_a",
        "player_b",
        "season_year",
        "pos",
        "runs",
        "runs_a",
        "runs_b",
        "balls_faced",
    )
