"""Spark ML forecasting and clustering models trained on features aggregated from deliveries."""

import datetime

from pyspark.ml import Estimator
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    tanh,
    when,
)

from tallybook.functions import scoring
from tallybook.functions.numbers import ratio
from tallybook.operators.groups import merge_duplicates
from tallybook.operators.ordered import (
    Windowing,
    apply_skew_aware_windows,
    group_sum,
    running_sum,
)
from tallybook.plans.cricket.results import running_scores
from tallybook.plans.cricket.scorecard import join_matches
from tallybook.sources.scratch import materialize, materialize_with_metrics

DEFAULT_SPLIT_DATE = datetime.date(2020, 1, 1)
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
HALFWAY_OVER = 10
# In runs per over: a cap that no team sustains, and the approximate variation between overs.
MAX_REQUIRED_RATE = 15
RUNS_SPREAD_PER_OVER = 3
# Minimal regularization to keep the fit well-defined on small or constant training data.
L2_PENALTY = 1e-4

NUM_STYLE_CLUSTERS = 4
MIN_BALLS_FOR_STYLE = 30
STYLE_SHARES = {"dot_share": 0, "four_share": 4, "six_share": 6}
CLUSTERING_ATTEMPTS = 10
FIRST_CLUSTERING_STEPS = 100

_OVER_KEYS = ["match_id", "innings", "over_no"]


def _assemble_features(*values: Column | str) -> Column:
    return array_to_vector(array(*values).cast("array<double>"))


def _train_and_predict(
    samples: DataFrame,
    features: Column,
    estimator: Estimator,
    split_date: datetime.date,
    untrained: Column,
) -> DataFrame:
    """Train on samples before ``split_date`` and return the rest with a ``prediction`` column.

    If the training set is empty, ``untrained`` is used as the fallback prediction.
    """
    is_training = col("match_date") < split_date
    samples, metrics = materialize_with_metrics(samples, past=count_if(is_training))
    samples = samples.withColumn("features", features)
    if not metrics["past"]:
        return samples.withColumn("prediction", untrained)
    return estimator.fit(samples.filter(is_training)).transform(
        samples.filter(~is_training)
    )


def chase_win_probability(
    deliveries: DataFrame,
    matches: DataFrame,
    split_date: datetime.date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Predict a chase's win probability after each over, training on matches before ``split_date``.

    Duplicate deliveries inflate both teams' totals, but play stops at the real target. The logistic
    model therefore has a feature for how much of the runs needed comes from duplicates so far.
    """
    chase_states = apply_skew_aware_windows(
        deliveries, ["match_id"], _build_chase_states
    )
    samples = join_matches(chase_states, matches).select(
        *chase_states.columns,
        "match_date",
        col("chase_won").cast("double").alias("label"),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, tol=1e-3
    )
    predictions = _train_and_predict(
        samples, _chase_features(), estimator, split_date, untrained=lit(0.5)
    )
    win_probability = when(col("runs_needed") <= 0, 1.0).otherwise(col("prediction"))
    return predictions.withColumn("win_probability", win_probability).select(
        "match_id",
        "over_no",
        "runs_needed",
        "wickets_down",
        "chase_won",
        "win_probability",
    )


def _build_chase_states(deliveries: DataFrame, windowing: Windowing) -> DataFrame:
    """Return the state of each chase after every over, labelled with the final outcome."""
    innings_sign = (
        when(col("innings") == 1, 1).when(col("innings") == 2, -1).otherwise(0)
    )
    scores = running_scores(deliveries, windowing).join(
        _duplicate_runs_by_over(deliveries), _OVER_KEYS, "left"
    )
    overs = windowing(
        scores.fillna({"repeats": 0}),
        ["match_id"],
        ["innings", "over_no"],
        inflation=running_sum(innings_sign * col("repeats")),
        margin=group_sum(innings_sign * col("over_runs")),
    )
    return overs.dropna(subset=["runs_needed"]).select(
        "match_id",
        "over_no",
        "runs_needed",
        "run_rate",
        col("total_wickets").alias("wickets_down"),
        "inflation",
        (col("margin") < 0).alias("chase_won"),
    )


def _deduplicate_balls(deliveries: DataFrame) -> DataFrame:
    """Return one row per ball position, with deduplicated values and totals including duplicates."""
    balls = deliveries.select(
        *scoring.BALL_POSITION,
        scoring.team_runs().alias("runs"),
        scoring.is_boundary().alias("boundary"),
        scoring.is_wicket().alias("wicket"),
    )

    def aggregate_by_position(df: DataFrame) -> DataFrame:
        return df.groupBy(*scoring.BALL_POSITION).agg(
            F.max("runs").alias("runs"),
            bool_or("boundary").alias("boundary"),
            F.sum("runs").alias("all_runs"),
            count_if("wicket").alias("all_wickets"),
        )

    return merge_duplicates(balls, ["match_id"], aggregate_by_position)


def _duplicate_runs_by_over(deliveries: DataFrame) -> DataFrame:
    """Sum the runs from duplicate rows as ``repeats`` for each affected over."""
    duplicate_runs = col("all_runs") - col("runs")
    duplicated_balls = _deduplicate_balls(deliveries).filter(duplicate_runs != 0)
    return duplicated_balls.groupBy(_OVER_KEYS).agg(
        F.sum(duplicate_runs).alias("repeats")
    )


def _chase_features() -> Column:
    """Build the chase feature vector. Each feature is bounded to limit the effect of outliers."""
    overs_left = (
        _clamp(OVERS_PER_INNINGS - 1.0 - col("over_no"), OVERS_PER_INNINGS) + 0.5
    )
    # The standard deviation of the remaining runs scales with the square root of the overs left.
    spread = sqrt(overs_left)
    required_rate = _clamp(
        (col("runs_needed") - col("inflation")) / overs_left, MAX_REQUIRED_RATE
    )
    wickets = _clamp(col("wickets_down"), WICKETS_PER_INNINGS)
    return _assemble_features(
        required_rate,
        required_rate * required_rate,
        spread,
        wickets,
        wickets * spread,
        _clamp(col("run_rate"), MAX_REQUIRED_RATE) * spread,
        tanh(col("inflation") / (RUNS_SPREAD_PER_OVER * spread)),
    )


def _clamp(value: Column, upper_bound: int) -> Column:
    return least(greatest(value, lit(0)), lit(upper_bound))


def forecast_innings_totals(
    deliveries: DataFrame,
    matches: DataFrame,
    split_date: datetime.date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Predict first-innings totals from the first ten overs, training on matches before ``split_date``.

    The model uses deduplicated deliveries; the reported totals include duplicate rows.
    """
    is_first_half = col("over_no") < HALFWAY_OVER
    runs = col("runs")
    all_runs = col("all_runs")
    innings = (
        _deduplicate_balls(deliveries.filter(col("innings") == 1))
        .groupBy("match_id")
        .agg(
            F.sum(when(is_first_half, all_runs)).alias("runs_at_ten"),
            F.sum(when(is_first_half, col("all_wickets"))).alias("wickets_at_ten"),
            F.sum(all_runs).alias("final_total"),
            F.sum(when(is_first_half, runs)).alias("early_runs"),
            count_if(is_first_half & (col("all_wickets") > 0)).alias("early_wickets"),
            count_if(is_first_half & col("boundary")).alias("early_boundaries"),
            F.sum(when(~is_first_half, runs)).alias("later_runs"),
        )
        .dropna(subset=["runs_at_ten", "later_runs"])
    )
    runs_at_ten = col("runs_at_ten")
    predictions = _train_and_predict(
        join_matches(innings, matches).select(*innings.columns, "match_date"),
        _assemble_features("early_runs", "early_wickets", "early_boundaries"),
        GeneralizedLinearRegression(labelCol="later_runs", regParam=L2_PENALTY),
        split_date,
        untrained=runs_at_ten,
    )
    return predictions.select(
        "match_id",
        "runs_at_ten",
        "wickets_at_ten",
        "final_total",
        (runs_at_ten + greatest("prediction", lit(0.0))).alias("predicted_total"),
    )


def cluster_batter_styles(deliveries: DataFrame) -> DataFrame:
    """Cluster batters by their shares of dot balls, fours and sixes; style 0 is the most defensive."""
    share_columns = [
        ratio(count_if(scoring.scored(runs)), count("*")).alias(name)
        for name, runs in STYLE_SHARES.items()
    ]
    batters = materialize(
        deliveries.filter(scoring.is_faced())
        .groupBy("batter")
        .agg(count("*").alias("balls_faced"), *share_columns)
        .filter(col("balls_faced") >= MIN_BALLS_FOR_STYLE)
    )
    num_clusters = (
        batters.select(*STYLE_SHARES).distinct().limit(NUM_STYLE_CLUSTERS).count()
    )
    if num_clusters < 2:
        return batters.withColumn("style_no", lit(0))

    samples = batters.withColumn("features", _assemble_features(*STYLE_SHARES))
    model = _fit_clusters(samples, num_clusters)
    boundary_runs = [
        centroid @ list(STYLE_SHARES.values()) for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(boundary_runs)), key=boundary_runs.__getitem__
    )
    style_no = array_position(lit(sorted_cluster_ids), col("prediction")) - 1
    return model.transform(samples).select(
        *batters.columns, style_no.cast("int").alias("style_no")
    )


def _fit_clusters(samples: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more iterations on non-convergence or empty clusters."""
    for attempt in range(CLUSTERING_ATTEMPTS):
        max_iter = FIRST_CLUSTERING_STEPS * 2**attempt
        model = KMeans(k=num_clusters, seed=attempt, tol=1e-3, maxIter=max_iter).fit(
            samples
        )
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if model.summary.numIter < max_iter and num_non_empty == num_clusters:
            return model
    raise RuntimeError(f"k-means did not settle on {num_clusters} clusters")
