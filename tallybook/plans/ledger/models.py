"""Income forecasting and anomaly scoring based on ledger history."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    signum,
    struct,
    weekday,
    when,
)

from tallybook.functions.money import CREDIT, money_sum
from tallybook.functions.numbers import or_zero, ratio
from tallybook.operators.groups import join_groups, join_null_safe
from tallybook.plans.ledger.audit import with_master_checks
from tallybook.plans.ledger.statements import INCOME
from tallybook.sources.scratch import materialize, materialize_with_metrics

FIRST_FORECAST_DAY = datetime.date(2023, 12, 4)
FORECAST_DAYS = 28
# Exponential decay half-lives, in weeks, for the income level and the day-of-week seasonality.
LEVEL_HALF_LIFE = 8
PATTERN_HALF_LIFE = 52

# An account or system missing from the master tables is penalized like a 1-in-1,000 event.
UNKNOWN_MASTER_PENALTY_BITS = 10.0
# Feature name -> (feature columns, column that its probability is conditioned on).
ANOMALY_FEATURES = {
    "account": (["acc_no", "txn_type"], "source_system_id"),
    "amount": (["amount_band"], "acc_no"),
    "day": (["weekday"], "source_system_id"),
}
_SYSTEM_ID_COLUMN = "source_system_id"


def forecast_income(
    ledger: DataFrame,
    accounts: DataFrame,
    start_date: datetime.date = FIRST_FORECAST_DAY,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return predicted and actual daily income per source system, from ``start_date`` onward.

    The forecast distributes median weekly income by historical day-of-week share. It uses all
    earlier weeks, weighted by recency, and is robust to single-day outliers such as a backfill.
    """
    daily_income = materialize(
        ledger.filter(col("txn_type") == CREDIT)
        .dropna(subset=[_SYSTEM_ID_COLUMN, "txn_date", "txn_amt"])
        .groupBy(_SYSTEM_ID_COLUMN, "txn_date", "acc_no")
        .agg(money_sum("txn_amt").alias("income"))
        .join(accounts.filter(col("acc_type") == INCOME), "acc_no", "left_semi")
        .groupBy(_SYSTEM_ID_COLUMN, "txn_date")
        .agg(money_sum("income").alias("income"))
    )
    history = daily_income.filter(col("txn_date") < start_date).select(
        _SYSTEM_ID_COLUMN,
        floor((datediff(lit(start_date), "txn_date") - 1) / 7).alias("weeks_ago"),
        weekday("txn_date").alias("weekday"),
        greatest(col("income").cast("double"), lit(0.0)).alias("takings"),
    )
    forecast_dates = sequence(
        lit(start_date), date_add(lit(start_date), horizon_days - 1)
    )
    # Smooth with a uniform prior of weight 0.5 so weekdays with no past income get a nonzero share.
    smoothed_share = (or_zero("shares") + 0.5 / 7) / (col("busy_weeks") + 0.5)
    return (
        _weighted_median_weeks(history)
        .withColumn("txn_date", explode(forecast_dates))
        .withColumn("weekday", weekday("txn_date"))
        .join(_weekday_shares(history), [_SYSTEM_ID_COLUMN, "weekday"], "left")
        .join(daily_income, [_SYSTEM_ID_COLUMN, "txn_date"], "left")
        .select(
            _SYSTEM_ID_COLUMN,
            "txn_date",
            or_zero("income").alias("actual_income"),
            (col("usual_week") * smoothed_share).alias("predicted_income"),
        )
    )


def _recency_weight(half_life: int) -> Column:
    return F.pow(0.5, col("weeks_ago") / half_life)


def _weighted_median_weeks(history: DataFrame) -> DataFrame:
    """Return each system's weighted median weekly income and total weight of nonzero weeks.

    The median includes weeks with no income.
    """
    income = col("takings")
    weight = _recency_weight(LEVEL_HALF_LIFE)
    all_weeks = explode(sequence(lit(0), F.max("weeks_ago"))).alias("weeks_ago")
    weekly_income = history.groupBy(_SYSTEM_ID_COLUMN, "weeks_ago").agg(
        F.sum(income).alias("takings")
    )
    # Each partition has one row per week, so high-volume systems do not skew the window.
    system_window = Window.partitionBy(_SYSTEM_ID_COLUMN)
    is_upper_half = 2 * F.sum(weight).over(system_window.orderBy(income)) >= F.sum(
        weight
    ).over(system_window)
    return (
        weekly_income.groupBy(_SYSTEM_ID_COLUMN)
        .agg(all_weeks)
        .join(weekly_income, [_SYSTEM_ID_COLUMN, "weeks_ago"], "left")
        .fillna({"takings": 0.0})
        .withColumn("upper_takings", when(is_upper_half, income))
        .groupBy(_SYSTEM_ID_COLUMN)
        .agg(
            F.min("upper_takings").alias("usual_week"),
            or_zero(F.sum(when(income > 0, _recency_weight(PATTERN_HALF_LIFE)))).alias(
                "busy_weeks"
            ),
        )
    )


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Return the recency-weighted sum of weekly income shares per system and weekday."""
    week_window = Window.partitionBy(_SYSTEM_ID_COLUMN, "weeks_ago")
    return (
        history.withColumn(
            "share", ratio("takings", F.sum("takings").over(week_window))
        )
        .groupBy(_SYSTEM_ID_COLUMN, "weekday")
        .agg(F.sum(col("share") * _recency_weight(PATTERN_HALF_LIFE)).alias("shares"))
    )


def score_anomalies(
    ledger: DataFrame, accounts: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Return each line's anomaly score, in bits, and its top contributing feature.

    The score sums the surprisal of the line's system, its account and type given the system, its
    amount bucket given the account, and its weekday given the system. Ten extra bits mean a line is
    about 1,000 times rarer. Probabilities are estimated from the ledger itself.
    """
    lines = ledger.withColumns(
        {"amount_band": _amount_band(), "weekday": weekday("txn_date")}
    )
    profile_cols = [_SYSTEM_ID_COLUMN, "acc_no", "txn_type", "amount_band", "weekday"]
    profile_counts, metrics = materialize_with_metrics(
        lines.groupBy(profile_cols).agg(count("*").alias("lines")),
        lines=or_zero(F.sum("lines")),
    )

    def with_count(profiles: DataFrame, keys: list[str], name: str) -> DataFrame:
        return join_null_safe(
            profiles, profile_counts.groupBy(keys).agg(F.sum("lines").alias(name)), keys
        )

    profiles = with_master_checks(profile_counts, accounts, source_systems)
    for context_col in (_SYSTEM_ID_COLUMN, "acc_no"):
        profiles = with_count(profiles, [context_col], f"{context_col}_lines")
    surprisal = {"system": log2(metrics["lines"] / col(f"{_SYSTEM_ID_COLUMN}_lines"))}
    for feature, (feature_cols, context_col) in ANOMALY_FEATURES.items():
        profiles = with_count(
            profiles, [context_col, *feature_cols], f"{feature}_lines"
        )
        surprisal[feature] = log2(col(f"{context_col}_lines") / col(f"{feature}_lines"))
    for feature in ("system", "account"):
        surprisal[feature] += (
            col(f"unknown_{feature}").cast("int") * UNKNOWN_MASTER_PENALTY_BITS
        )

    contributions = [
        struct(bits.alias("bits"), lit(name).alias("aspect"))
        for name, bits in surprisal.items()
    ]
    score_cols = {
        "anomaly_score": sum(surprisal.values()),
        "main_reason": greatest(*contributions)["aspect"],
        **{f"{feature}_bits": bits for feature, bits in surprisal.items()},
    }
    scored = profiles.withColumns(score_cols).select(
        *profile_cols, "lines", *score_cols
    )
    output_cols = [
        "txn_id",
        _SYSTEM_ID_COLUMN,
        "acc_no",
        "txn_type",
        "txn_date",
        "txn_amt",
    ]
    lines = lines.select(*output_cols, "amount_band", "weekday")
    return join_groups(lines, scored, profile_cols, "lines").select(
        *output_cols, *score_cols
    )


def _amount_band() -> Column:
    """Bucket the amount on a signed log2 scale; zero has its own bucket."""
    amount = col("txn_amt").cast("double")
    return (signum(amount) * ceil(log2(1 + F.abs(amount)))).cast("int")
