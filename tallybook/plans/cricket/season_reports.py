"""Per-season reports, with an incremental refresh for seasons affected by corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    year,
)

from tallybook.functions import scoring
from tallybook.functions.scoring import BALL_POSITION, CENTURY
from tallybook.operators.ranking import rank_in_order
from tallybook.plans.cricket.centuries import milestone_race
from tallybook.plans.cricket.feed import apply_corrections
from tallybook.plans.cricket.scorecard import (
    filter_deliveries_by_matches,
    aggregate_batter_innings,
    aggregate_player_matches,
    sum_columns,
    join_matches,
)
from tallybook.sources.schemas import INT, LONG, STRING, build_schema
from tallybook.sources.season_store import SeasonStore

FASTEST_CENTURIES = "fastest_centuries"
HONOURS_INPUT_COLUMNS = (
    *BALL_POSITION,
    "batter",
    "batter_runs",
    "extra_type",
    "bowler",
    "bowler_wicket",
)
HONOURS_SCHEMA = build_schema(
    season_year=INT, report=STRING, pos=LONG, player=STRING, match_id=LONG, figure=LONG
)
BATTING_TOTALS_SCHEMA = build_schema(
    season_year=INT, player=STRING, runs=LONG, fours=LONG, sixes=LONG
)


def season_honours(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build four full rankings per season: most sixes, fours and wickets, and fastest centuries.

    ``figure`` is the count, or the balls taken to reach a century. Ties are broken by player,
    then match.
    """
    player_by_report = {
        "most_sixes": when(scoring.scored(6), col("batter")),
        "most_fours": when(scoring.scored(4), col("batter")),
        "most_wickets": when(col("bowler_wicket"), col("bowler")),
    }
    per_match = (
        deliveries.withColumns(player_by_report)
        .unpivot("match_id", list(player_by_report), "report", "player")
        .filter(col("player").isNotNull())
        .groupBy("match_id", "report", "player")
        .agg(count("*").alias("figure"))
    )
    grouped = join_matches(per_match, matches).groupBy(
        "season_year", "report", "player"
    )
    centuries = join_matches(milestone_race(deliveries, [CENTURY]), matches).select(
        "season_year",
        lit(FASTEST_CENTURIES).alias("report"),
        col("batter").alias("player"),
        "match_id",
        col("balls_taken").alias("figure"),
    )
    metric = col("figure")
    entries = centuries.unionByName(
        grouped.agg(*sum_columns("figure")), allowMissingColumns=True
    )
    sort_key = when(col("report") == FASTEST_CENTURIES, metric).otherwise(-metric)
    ranked = rank_in_order(
        entries, ["season_year", "report"], [sort_key, "player", "match_id"]
    )
    return ranked.select(HONOURS_SCHEMA.names)


def season_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per season with its totals, top run scorer and top wicket taker.

    Ties go to the name that sorts first. The leader is null if no player's total is above zero.
    """

    def top_player_by(metric: str) -> Column:
        sort_key = when(col(metric) > 0, struct(-col(metric), "player"))
        return min_by("player", sort_key)

    metrics = ("runs", "fours", "sixes", "wickets")
    return (
        join_matches(aggregate_player_matches(deliveries), matches)
        .groupBy("season_year", "player")
        .agg(*sum_columns(*metrics), count_if(col("runs") >= CENTURY).alias("hundreds"))
        .groupBy("season_year")
        .agg(
            count("*").alias("players"),
            *sum_columns(*metrics, "hundreds"),
            top_player_by("runs").alias("top_batter"),
            F.max("runs").alias("top_runs"),
            top_player_by("wickets").alias("top_bowler"),
            F.max("wickets").alias("top_wickets"),
        )
    )


def batting_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum runs, fours and sixes per season and batter."""
    return (
        join_matches(aggregate_batter_innings(deliveries), matches)
        .groupBy("season_year", col("batter").alias("player"))
        .agg(*sum_columns("runs", "fours", "sixes"))
    )


def refresh_batting_totals(
    store: SeasonStore,
    deliveries: DataFrame,
    matches: DataFrame,
    corrections: DataFrame,
) -> list[int]:
    """Rebuild the stored totals of seasons affected by ``corrections`` and return their years."""
    affected_matches = join_matches(corrections.select("match_id").distinct(), matches)
    years = affected_matches.agg(sort_array(collect_set("season_year"))).first()[0]
    if years:
        matches = matches.filter(year("match_date").isin(years))
        corrected = apply_corrections(
            filter_deliveries_by_matches(deliveries, matches), corrections
        )
        store.replace_seasons(batting_totals(corrected, matches))
    return years
