"""Opponent-adjusted team and player ratings, computed by fixed-point iteration.

Deliveries are aggregated once into a materialized table with one row per matchup, including
matches missing from the match table. Each iteration then joins the current ratings to the
matchups and aggregates per team or player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    signum,
    stack,
    try_divide,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import or_zero, ratio
from tallybook.operators.fixed_point import solve_fixed_point
from tallybook.operators.groups import fits_broadcast, join_groups
from tallybook.operators.hot_keys import HotKeys
from tallybook.operators.links import hold_links
from tallybook.plans.cricket.results import build_team_games
from tallybook.plans.cricket.scorecard import sum_columns
from tallybook.sources.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import bind_to_session

# Shrink each player's effect toward zero with a prior of this many average deliveries.
PRIOR_BALLS = 100
# The team prior is one win and one loss against an average team.
PRIOR_GAMES = 2
# Damp the updates: with a full step, two teams that mostly play each other would oscillate.
TEAM_STEP_SIZE = 0.9
DAMPING = 0.85
# Target error against the exact solution, and the smallest change detectable in double precision.
TARGET_ACCURACY = 1e-6
ROUNDING_EPSILON = 1e-12


def fit_team_strengths(deliveries: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths, where team i beats j with probability ``s_i / (s_i + s_j)``.

    A tie counts as half a win. A prior of one win and one loss against a team of strength 1
    fixes the scale and keeps the strength of unbeaten teams finite.
    """
    matchups = materialize(
        build_team_games(deliveries)
        .filter(col("own.team") != col("other.team"))
        .groupBy(col("own.team").alias("team"), col("other.team").alias("rival"))
        .agg(
            count("*").alias("games"),
            F.sum((signum(col("own.total") - col("other.total")) + 1) / 2).alias(
                "wins"
            ),
        )
    )
    teams = matchups.groupBy("team").agg(*sum_columns("games", "wins"))
    new_rating = _updated_log_strength().alias("value")
    initial = teams.select("team", lit(0.0).alias("value"))
    # Matchups join to both teams' ratings, but can be partitioned by only one of the join keys.
    hot_keys = None if fits_broadcast(initial) else HotKeys.estimate(matchups, ["team"])
    tolerance = _convergence_tolerance(matchups, "team", "games", PRIOR_GAMES)

    with hold_links(matchups, "rival") as [by_rival]:

        def update(ratings: DataFrame) -> DataFrame:
            rivals = by_rival.join(ratings.toDF("rival", "rival_value"))
            if hot_keys:
                return hot_keys.join(rivals, ratings).groupBy("team").agg(new_rating)
            return (
                rivals.join(broadcast(ratings), "team").groupBy("team").agg(new_rating)
            )

        solution = solve_fixed_point(initial, update, tolerance=tolerance)
    return teams.join(solution, "team").select(
        *teams.columns, exp("value").alias("strength")
    )


def _updated_log_strength() -> Column:
    """Update a team's log strength by the damped difference of observed and expected log odds."""
    log_strength = F.max("value")
    games = col("games")
    rating_diff = col("value") - col("rival_value")
    wins = F.sum("wins") + PRIOR_GAMES / 2
    observed_odds = wins / (F.sum(games) + PRIOR_GAMES - wins)
    expected_odds = try_divide(
        F.sum(games * _win_probability(rating_diff))
        + PRIOR_GAMES * _win_probability(log_strength),
        F.sum(games * _win_probability(-rating_diff))
        + PRIOR_GAMES * _win_probability(-log_strength),
    )
    return log_strength + TEAM_STEP_SIZE * (log(observed_odds) - log(expected_odds))


def _win_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_adjusted_player_rates(deliveries: DataFrame) -> DataFrame:
    """Estimate opponent-adjusted runs per 100 balls faced for batters and bowlers.

    Uses ridge regression, modelling the runs from a delivery as the overall mean plus a batter
    effect and a bowler effect. A player who bats and bowls has a row for each role.
    """
    matchups, metrics = materialize_with_metrics(
        deliveries.filter(scoring.is_faced())
        .groupBy("batter", "bowler")
        .agg(count("*").alias("balls"), F.sum("batter_runs").alias("runs")),
        mean=ratio(F.sum("runs"), F.sum("balls")),
    )
    adjusted_rate = lit(metrics["mean"]).cast("double") + col("value")
    residual = col("runs") - col("balls") * adjusted_rate
    effect = (F.sum(residual) / (F.sum("balls") + PRIOR_BALLS)).alias("value")
    aggs = [effect, *sum_columns("balls", "runs")]
    tolerance = _convergence_tolerance(matchups, "bowler", "balls", PRIOR_BALLS)

    with hold_links(matchups, "batter", "bowler") as [by_batter, by_bowler]:

        def fit_batters(bowlers: DataFrame) -> DataFrame:
            return (
                by_bowler.join(bowlers.select("bowler", "value"))
                .groupBy("batter")
                .agg(*aggs)
            )

        def fit_bowlers(batters: DataFrame) -> DataFrame:
            return (
                by_batter.join(batters.select("batter", "value"))
                .groupBy("bowler")
                .agg(*aggs)
            )

        def update(bowlers: DataFrame) -> DataFrame:
            return fit_bowlers(fit_batters(bowlers))

        initial = matchups.select("bowler", lit(0.0).alias("value")).distinct()
        batters = fit_batters(solve_fixed_point(initial, update, tolerance=tolerance))
        bowlers = fit_bowlers(batters).withColumn("player_role", lit("bowler"))
        players = materialize(
            batters.withColumn("player_role", lit("batter")).union(bowlers)
        )

    return bind_to_session(deliveries.sparkSession, players).select(
        col("batter").alias("player"),
        "player_role",
        "balls",
        scoring.strike_rate(col("runs"), col("balls")).alias("raw_rate"),
        (100 * adjusted_rate).alias("adjusted_rate"),
    )


def compute_duel_pagerank(deliveries: DataFrame) -> DataFrame:
    """Run PageRank over duels: a boundary is an edge to the batter, a wicket one to the bowler.

    Dangling nodes (players who never lost a duel) distribute their score uniformly. That only
    scales the result, so the iterations skip it and the final scores are normalized to sum to 1.

    Edges and iterations use numeric player IDs, since names compress poorly at high cardinality.
    """
    both_directions = stack(
        lit(2),
        *("batter", "bowler", scoring.is_boundary(), "bowler_wicket"),
        *("bowler", "batter", "bowler_wicket", scoring.is_boundary()),
    )
    duels = deliveries.select(both_directions.alias("player", "rival", "won", "lost"))
    players = materialize(
        duels.filter(col("player").isNotNull())
        .groupBy("player")
        .agg(count_if("won").alias("duels_won"), count_if("lost").alias("duels_lost"))
        .withColumn("player_id", monotonically_increasing_id())
    )
    edges = materialize(_compute_edge_weights(duels, players))
    score = (1 - DAMPING + DAMPING * F.sum(col("share") * col("value"))).alias("value")

    with hold_links(edges, "rival_id") as [by_rival]:

        def update(scores: DataFrame) -> DataFrame:
            return (
                by_rival.join(scores.toDF("rival_id", "value"))
                .groupBy("player_id")
                .agg(score)
            )

        initial = players.select("player_id", lit(1.0).alias("value"))
        solution = solve_fixed_point(initial, update, sweeps_per_step=4)

    total = solution.agg(or_zero(F.sum("value"))).first()[0]
    return players.join(solution, "player_id").select(
        "player", "duels_won", "duels_lost", ratio("value", lit(total)).alias("score")
    )


def _compute_edge_weights(duels: DataFrame, players: DataFrame) -> DataFrame:
    """Return the fraction of a rival's lost duels won by each player, keyed by their IDs."""
    winners = players.select("player", "player_id", "duels_won")
    losers = players.select(
        col("player").alias("rival"), col("player_id").alias("rival_id"), "duels_lost"
    )
    edges = (
        duels.filter("won").groupBy("player", "rival").agg(count("*").alias("votes"))
    )
    edges = join_groups(edges, winners, ["player"], "duels_won")
    edges = join_groups(edges, losers, ["rival"], "duels_lost")
    weights = edges.select(
        "player_id", "rival_id", ratio("votes", "duels_lost").alias("share")
    )
    # Zero-weight self-loops keep players without a win in every iteration.
    return weights.union(players.select("player_id", "player_id", lit(0.0)))


def _convergence_tolerance(
    matchups: DataFrame, key: str, count_col: str, prior_count: int
) -> float:
    """Return the change in ratings below which the iteration has converged.

    Ratings of opponents who mostly play each other can drift together, constrained only by the
    ``prior_count`` average games or balls. The more observations they have, the larger the error
    that can remain after a small update.
    """
    totals = matchups.groupBy(key).agg(*sum_columns(count_col))
    max_count = totals.agg(or_zero(F.max(count_col))).first()[0]
    return max(
        TARGET_ACCURACY * prior_count / (prior_count + max_count), ROUNDING_EPSILON
    )
