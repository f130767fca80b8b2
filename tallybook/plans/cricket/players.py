"""Entity resolution for players identified only by the free-text names that scorers enter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    length,
    levenshtein,
    lit,
    lower,
    md5,
    regexp_replace,
    stack,
    struct,
    translate,
    trim,
    when,
    year,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import ratio
from tallybook.functions.sketches import hll_sketch
from tallybook.operators.groups import join_groups, join_lookup
from tallybook.operators.ordered import preceding_max, over_groups
from tallybook.plans.cricket.scorecard import aggregate_batter_innings, sum_columns
from tallybook.sources.scratch import materialize

IGNORED_PUNCTUATION = ".'’"
# Maximum normalized edit distance for treating one team name as a misspelling of another.
MAX_EDIT_DISTANCE_RATIO = 1 / 3


def _normalize_name(raw_name: Column | str) -> Column:
    """Trim and collapse whitespace, and convert ``Surname, AB`` to ``AB Surname``."""
    trimmed = trim(regexp_replace(raw_name, r"(?U)\s+", " "))
    return regexp_replace(trimmed, r"\A([^,]+?) ?, ?([^,]+)\z", "$2 $1")


def _with_corrected_team(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join ``matches`` and correct ``batting_team`` by fuzzy matching against the two teams."""
    team = col("batting_team")

    def score_candidate(team_col: str) -> Column:
        edit_distance = levenshtein(
            lower(_normalize_name(team)), lower(_normalize_name(team_col))
        )
        distance_ratio = ratio(edit_distance, greatest(length(team), length(team_col)))
        return struct(distance_ratio.alias("edited"), col(team_col).alias("side"))

    nearest = least(score_candidate("team1"), score_candidate("team2"))
    is_misspelt = ~_is_match_team() & (nearest["edited"] <= MAX_EDIT_DISTANCE_RATIO)
    corrected_team = when(is_misspelt, nearest["side"]).otherwise(team)
    return df.join(matches, "match_id", "left").withColumn(
        "batting_team", corrected_team
    )


def _is_match_team() -> Column:
    return col("batting_team").isin(col("team1"), col("team2"))


def _name_variants_by_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per name variant, team and season, across all player roles.

    The season is null where the team is not known to have played the match.
    """
    roles = stack(
        lit(3), lit(False), "batter", lit(False), "non_striker", lit(True), "bowler"
    )
    appearances = (
        deliveries.select(
            "match_id", "batting_team", roles.alias("fielding", "spelling")
        )
        .filter(col("spelling").isNotNull())
        .groupBy("match_id", "batting_team", "fielding", "spelling")
        .agg(count("*").alias("mentions"))
    )
    team = when(~col("fielding"), col("batting_team")).when(
        _is_match_team(), scoring.opponent()
    )
    season = when(_is_match_team(), col("season"))
    return (
        _with_corrected_team(appearances, matches)
        .groupBy("spelling", team.alias("team"), season.alias("season"))
        .agg(
            *sum_columns("mentions"),
            F.min("match_date").alias("first_match"),
            F.max("match_date").alias("last_match"),
        )
        .withColumn(
            "name_key",
            lower(translate(_normalize_name("spelling"), IGNORED_PUNCTUATION, "")),
        )
    )


def resolve_names(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each (name variant, team) pair to a ``player_id`` and a display name.

    Variants that differ only in case, whitespace, dots, apostrophes or surname-first order are
    treated as one name. A name that appears for successive teams, or returns in a later season,
    resolves to a single player. If its date ranges for two teams overlap within a season, it is
    flagged as a ``shared_name`` and resolves to a separate player per team. A bowler's team is null
    if the match is missing from ``matches`` or the batting team is neither of the match's teams.
    """
    season_variants = materialize(_name_variants_by_season(deliveries, matches))
    date_aggs = F.min("first_match").alias("first_match"), F.max("last_match").alias(
        "last_match"
    )
    team_intervals = (
        season_variants.dropna(subset=["season"])
        .groupBy("name_key", "season", "team")
        .agg(*date_aggs)
    )
    team_intervals = over_groups(
        team_intervals,
        ["name_key", "season"],
        ["first_match", "team"],
        busy=preceding_max("last_match"),
    )
    overlapping = team_intervals.filter(col("first_match") <= col("busy"))
    shared_names = overlapping.select(
        "name_key", lit(True).alias("shared_name")
    ).distinct()
    variants = season_variants.groupBy("name_key", "spelling", "team").agg(
        *sum_columns("mentions"), *date_aggs
    )
    most_frequent_variant = F.max(struct("mentions", "spelling"))["spelling"]
    canonical_names = (
        variants.groupBy("name_key")
        .agg(
            _normalize_name(most_frequent_variant).alias("player"),
            count("*").alias("spellings"),
        )
        .join(shared_names, "name_key", "left")
        .fillna({"shared_name": False})
    )
    disambiguating_team = when(col("shared_name"), col("team"))
    return join_groups(variants, canonical_names, ["name_key"], "spellings").select(
        "spelling",
        "team",
        md5(concat_ws("\n", "name_key", disambiguating_team)).alias("player_id"),
        "player",
        "shared_name",
        "mentions",
        "first_match",
        "last_match",
    )


def resolved_career_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate career batting stats over all matches by resolved player rather than raw name."""
    player_lookup = resolve_names(deliveries, matches).select(
        col("spelling").alias("batter"),
        col("team").alias("batting_team"),
        "player_id",
        "player",
        when(col("shared_name"), col("team")).alias("told_apart_by"),
    )
    batter_innings = _with_corrected_team(
        aggregate_batter_innings(deliveries, also_by=["batting_team"]), matches
    )
    player_keys = ["player_id", "player", "told_apart_by"]
    per_match = (
        join_lookup(batter_innings, player_lookup, ["batter", "batting_team"])
        .groupBy(*player_keys, "match_id")
        .agg(*sum_columns("runs", "balls_faced", "dismissals"))
    )
    return per_match.groupBy(player_keys).agg(
        count("*").alias("innings"),
        *sum_columns("runs", "balls_faced"),
        F.max("runs").alias("high_score"),
        ratio(F.sum("runs"), F.sum("dismissals")).alias("average"),
    )


def estimate_season_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct player names and batter-bowler pairings, per season and cumulatively."""
    pairing = struct("batter", "bowler")
    name_sketches = [
        hll_sketch(col(role)) for role in ("batter", "non_striker", "bowler")
    ]
    match_years = matches.select("match_id", year("match_date").alias("season_year"))
    # Keeping sketches only per year lets each task aggregate in memory without sorting deliveries.
    balls = deliveries.select("match_id", "batter", "non_striker", "bowler")
    season_sketches = (
        join_lookup(balls, match_years, ["match_id"])
        .groupBy("season_year")
        .agg(
            count("*").alias("ball_rows"),
            hll_union(
                hll_union(name_sketches[0], name_sketches[1]), name_sketches[2]
            ).alias("players"),
            hll_sketch(pairing).alias("pairings"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_window = Window.orderBy("season_year")
    estimate = hll_sketch_estimate
    return season_sketches.select(
        "season_year",
        "ball_rows",
        estimate("players").alias("approx_players"),
        estimate("pairings").alias("approx_pairings"),
        estimate(hll_union_agg("players").over(cumulative_window)).alias(
            "approx_players_to_date"
        ),
        estimate(hll_union_agg("pairings").over(cumulative_window)).alias(
            "approx_pairings_to_date"
        ),
    )
