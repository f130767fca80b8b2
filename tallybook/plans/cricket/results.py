"""Innings progress, match results, season standings and venue scoring profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    struct,
    when,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import ratio
from tallybook.operators.ordered import Windowing, apply_skew_aware_windows, running_sum
from tallybook.operators.ranking import rank_with_ties
from tallybook.plans.cricket.scorecard import (
    aggregate_innings_totals,
    sum_columns,
    join_matches,
)
from tallybook.sources.scratch import materialize

POINTS_FOR_WIN = 2
POINTS_FOR_TIE = 1
FIRST_MIDDLE_OVER = 6
FIRST_DEATH_OVER = 15


def over_by_over_progress(deliveries: DataFrame) -> DataFrame:
    """Return the score after each over of every match, with runs needed in the second innings."""
    return apply_skew_aware_windows(deliveries, ["match_id"], running_scores)


def running_scores(deliveries: DataFrame, windowing: Windowing) -> DataFrame:
    """Compute :func:`over_by_over_progress` with a ``windowing`` strategy suited to match size."""
    overs = deliveries.groupBy("match_id", "innings", "over_no").agg(
        F.sum(scoring.team_runs()).alias("over_runs"),
        count_if(scoring.is_wicket()).alias("wickets"),
        count_if(scoring.is_legal()).alias("balls"),
    )
    is_first_innings = (col("innings") == 1).cast("int")
    with_first_innings = windowing(
        overs,
        ["match_id"],
        ["innings", "over_no"],
        first_overs=running_sum(is_first_innings),
        first_runs=running_sum(is_first_innings * col("over_runs")),
    )
    running_totals = windowing(
        with_first_innings,
        ["match_id", "innings"],
        ["over_no"],
        total_runs=running_sum("over_runs"),
        total_wickets=running_sum("wickets"),
        legal_balls=running_sum("balls"),
    )
    is_chase = (col("innings") == 2) & (col("first_overs") > 0)
    return running_totals.select(
        "match_id",
        "innings",
        "over_no",
        "over_runs",
        "total_runs",
        "total_wickets",
        "legal_balls",
        scoring.run_rate(col("total_runs"), col("legal_balls")).alias("run_rate"),
        when(is_chase, col("first_runs") + 1 - col("total_runs")).alias("runs_needed"),
    )


def _pivot_innings(deliveries: DataFrame, **innings_numbers: int) -> DataFrame:
    """Pivot to one row per match, with a struct per named innings (null if it has no deliveries)."""
    filtered = deliveries.filter(col("innings").isin(*innings_numbers.values()))
    innings_stats = struct("total", "team", "legal_balls")
    columns = [
        F.max(when(col("innings") == number, innings_stats)).alias(name)
        for name, number in innings_numbers.items()
    ]
    return aggregate_innings_totals(filtered).groupBy("match_id").agg(*columns)


def _higher_scorer(left: Column, right: Column) -> Column:
    return when(left.total > right.total, left.team).when(
        left.total < right.total, right.team
    )


def match_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return totals, outcome and winner for each row of ``matches``. Innings 3 and 4 break ties."""
    innings = _pivot_innings(deliveries, first=1, second=2, third=3, fourth=4)
    first, second = col("first"), col("second")
    margin = first.total - second.total
    tiebreak_winner = _higher_scorer(col("third"), col("fourth"))
    outcome = (
        when(margin.isNull(), "no_result")
        .when(margin > 0, "defended")
        .when(margin < 0, "chased")
        .when(tiebreak_winner.isNotNull(), "decider")
        .otherwise("tie")
    )
    winner = when(margin == 0, tiebreak_winner).otherwise(_higher_scorer(first, second))
    return matches.join(innings, "match_id", "left").select(
        "match_id",
        first.team.alias("first_team"),
        first.total.alias("first_total"),
        second.team.alias("second_team"),
        second.total.alias("second_total"),
        outcome.alias("outcome"),
        winner.alias("winner"),
    )


def build_team_games(deliveries: DataFrame) -> DataFrame:
    """Return an ``own``/``other`` innings row per team for each match with both main innings."""
    first, second = col("first"), col("second")
    innings_pairs = array(
        struct(first.alias("own"), second.alias("other")),
        struct(second.alias("own"), first.alias("other")),
    )
    return (
        _pivot_innings(deliveries, first=1, second=2)
        .filter(first.isNotNull() & second.isNotNull())
        .select("match_id", inline(innings_pairs))
    )


def season_standings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Rank each season's teams by points and report net run rate. Tiebreak innings are ignored."""

    def season_run_rate(side: str) -> Column:
        return scoring.run_rate(F.sum(f"{side}.total"), F.sum(f"{side}.legal_balls"))

    margin = col("own.total") - col("other.total")
    standings = (
        join_matches(build_team_games(deliveries), matches)
        .groupBy("season_year", col("own.team").alias("team"))
        .agg(
            count("*").alias("played"),
            count_if(margin > 0).alias("won"),
            count_if(margin < 0).alias("lost"),
            count_if(margin == 0).alias("tied"),
            (season_run_rate("own") - season_run_rate("other")).alias("net_run_rate"),
        )
        .withColumn(
            "points", POINTS_FOR_WIN * col("won") + POINTS_FOR_TIE * col("tied")
        )
    )
    return rank_with_ties(standings, ["season_year"], "points").select(
        "season_year",
        "team",
        "pos",
        "played",
        "won",
        "lost",
        "tied",
        "points",
        "net_run_rate",
    )


def venue_scoring_profile(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate main-innings scoring by venue and phase; an index of 1 is the phase average."""
    phase = (
        when(col("over_no") < FIRST_MIDDLE_OVER, "opening")
        .when(col("over_no") < FIRST_DEATH_OVER, "middle")
        .otherwise("closing")
    )
    per_match = (
        deliveries.filter(col("innings").isin(1, 2))
        .groupBy("match_id", phase.alias("phase"))
        .agg(
            count("*").alias("ball_rows"),
            F.sum(scoring.team_runs()).alias("runs"),
            count_if(scoring.is_boundary()).alias("boundaries"),
            count_if(scoring.is_wicket()).alias("wickets"),
        )
    )
    venues = materialize(
        join_matches(per_match, matches)
        .groupBy("venue", "phase")
        .agg(
            count("*").alias("match_count"),
            *sum_columns("ball_rows", "runs", "boundaries", "wickets"),
        )
    )
    phase_averages = venues.groupBy("phase").agg(
        ratio(F.sum("runs"), F.sum("ball_rows")).alias("usual_rate")
    )
    return venues.join(broadcast(phase_averages), "phase").select(
        *venues.columns,
        ratio(ratio("runs", "ball_rows"), "usual_rate").alias("scoring_index"),
    )
