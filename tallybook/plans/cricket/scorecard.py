"""Per-match aggregates shared by the other reports.

Deliveries are pre-aggregated per match before joining the match table. The join then shuffles a
small fraction of the rows, and heavily duplicated matches in the feed cannot skew it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    shiftright,
    when,
    year,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import bitset_agg
from tallybook.operators.groups import join_lookup

BATTER_INNINGS_KEY = ["match_id", "batter"]


def join_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``matches`` on ``match_id`` and add ``season_year``."""
    return df.join(matches.withColumn("season_year", year("match_date")), "match_id")


def filter_deliveries_by_matches(
    deliveries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep only the deliveries that belong to the given matches."""
    return join_lookup(
        deliveries, matches.select("match_id"), ["match_id"], "left_semi"
    )


def with_team_code(
    df: DataFrame, team_codes: DataFrame, team: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the team's short code, falling back to its full name."""
    joined = df.join(team_codes, team == col("team_name"), "left")
    return joined.withColumn(output_col, coalesce("team_code", team)).drop(
        *team_codes.columns
    )


def batting_aggregates(is_faced: Column | None = None) -> list[Column]:
    """Return batting aggregate expressions. ``is_faced`` overrides the balls-faced predicate."""
    return [
        F.sum("batter_runs").alias("runs"),
        count_if(scoring.is_faced() if is_faced is None else is_faced).alias(
            "balls_faced"
        ),
        count_if(scoring.scored(4)).alias("fours"),
        count_if(scoring.scored(6)).alias("sixes"),
        count_if(scoring.is_striker_out()).alias("dismissals"),
    ]


def aggregate_batter_innings(
    deliveries: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate batting statistics by match, batter and any ``also_by`` columns."""
    return deliveries.groupBy(*BATTER_INNINGS_KEY, *also_by).agg(*batting_aggregates())


def bowling_aggregates() -> list[Column]:
    """Return bowling aggregate expressions."""
    return [
        count_if("bowler_wicket").alias("wickets"),
        count_if(scoring.is_legal()).alias("legal_balls"),
        F.sum(scoring.runs_conceded()).alias("runs_conceded"),
    ]


def aggregate_bowler_innings(deliveries: DataFrame) -> DataFrame:
    """Aggregate bowling statistics by match and bowler."""
    return deliveries.groupBy("match_id", "bowler").agg(*bowling_aggregates())


def aggregate_player_matches(deliveries: DataFrame) -> DataFrame:
    """Union per-match batting and bowling rows by ``player``, zero-filling the other role's stats."""
    batting = aggregate_batter_innings(deliveries).withColumnRenamed("batter", "player")
    bowling = aggregate_bowler_innings(deliveries).withColumnRenamed("bowler", "player")
    return batting.unionByName(bowling, allowMissingColumns=True).fillna(0)


def aggregate_innings_totals(deliveries: DataFrame) -> DataFrame:
    """Return one row per match and innings, with its ``team``, ``total`` and ``legal_balls``.

    If an innings has conflicting batting teams, the name that sorts first is used.
    """
    # Grouping by team first keeps the delivery-level pass a hash aggregate; a string min would sort.
    by_team = deliveries.groupBy("match_id", "innings", "batting_team").agg(
        F.sum(scoring.team_runs()).alias("total"),
        count_if(scoring.is_legal()).alias("legal_balls"),
    )
    return by_team.groupBy("match_id", "innings").agg(
        F.min("batting_team").alias("team"), *sum_columns("total", "legal_balls")
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def innings_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the batting scorecard. ``dismissals`` excludes non-striker run-outs."""
    return join_matches(aggregate_batter_innings(deliveries), matches).select(
        "match_id",
        "batter",
        "match_date",
        "season",
        "season_year",
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        "dismissals",
    )


def bowling_scorecard(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return bowling statistics per bowler and match.

    A maiden is an over with no runs conceded and six distinct legal balls; duplicates count once.
    """
    aggs = sum_columns("legal_balls", "runs_conceded", "wickets")
    # Count distinct ball numbers with 64-bit bitsets to avoid shuffling individual deliveries.
    ball_bitset = bitset_agg(when(scoring.is_legal(), col("ball_no"))).alias("bits")
    overs = (
        deliveries.groupBy(
            "match_id", "bowler", "innings", "over_no", shiftright("ball_no", 6)
        )
        .agg(*bowling_aggregates(), ball_bitset)
        .groupBy("match_id", "bowler", "innings", "over_no")
        .agg(*aggs, F.sum(bit_count("bits")).alias("bowled"))
    )
    is_maiden = (col("bowled") >= scoring.BALLS_PER_OVER) & (col("runs_conceded") == 0)
    maidens = count_if(is_maiden).alias("maidens")
    bowler_stats = overs.groupBy("match_id", "bowler").agg(*aggs, maidens)
    economy = scoring.run_rate(col("runs_conceded"), col("legal_balls"))
    return join_matches(bowler_stats, matches).select(
        *bowler_stats.columns, economy.alias("economy"), "match_date", "season_year"
    )
