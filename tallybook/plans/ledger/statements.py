"""Accounting reports: balances, statements and tax summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from tallybook.functions.dates import month_start
from tallybook.functions.money import CREDIT, DEBIT, money_sum, signed_amount
from tallybook.functions.numbers import or_zero, ratio
from tallybook.operators.ordered import over_groups, row_number, running_sum
from tallybook.sources.schemas import MONEY_TOTAL
from tallybook.sources.scratch import materialize, materialize_with_metrics

INCOME = "income"
LEVIES = ("gst", "vat", "custom_duty", "excise_duty")


def trial_balance(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up credits, debits and balance at the ``account``, ``type`` and ``total`` levels.

    Accounts without postings are included. A missing account type defaults to ``unknown``.
    """
    txn_type = col("txn_type")
    amount = col("txn_amt")
    ledger_totals = ledger.groupBy("acc_no").agg(
        count("*").alias("line_count"),
        F.sum(when(txn_type == CREDIT, amount)).alias("credits"),
        F.sum(when(txn_type == DEBIT, amount)).alias("debits"),
    )
    account_totals = materialize(
        ledger_totals.join(accounts.drop("acc_desc"), "acc_no", "full").fillna(
            {"acc_type": "unknown"}
        )
    )

    def aggregate_level(level: str, *group_keys: str) -> DataFrame:
        totals = account_totals.groupBy(*group_keys).agg(
            or_zero(F.sum("line_count")).alias("line_count"),
            money_sum("credits").alias("credits"),
            money_sum("debits").alias("debits"),
        )
        return totals.select(lit(level).alias("row_level"), "*")

    return (
        aggregate_level("account", "acc_type", "acc_no", "acc_name")
        .unionByName(aggregate_level("type", "acc_type"), allowMissingColumns=True)
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
        .withColumn("balance", (col("credits") - col("debits")).cast(MONEY_TOTAL))
    )


def account_statement(ledger: DataFrame) -> DataFrame:
    """Return lines with a row number and running balance per account, ordered by date and id."""
    lines = ledger.select(
        "txn_id", "acc_no", "txn_date", signed_amount().alias("signed_amt")
    )
    running_balances = over_groups(
        lines,
        ["acc_no"],
        ["txn_date", "txn_id"],
        line_no=row_number(),
        balance=running_sum("signed_amt"),
    )
    return running_balances.select(
        "txn_id",
        "acc_no",
        "txn_date",
        "line_no",
        "signed_amt",
        col("balance").cast(MONEY_TOTAL),
    )


def month_end_balances(ledger: DataFrame) -> DataFrame:
    """Compute the opening balance, movement and closing balance per account and month.

    Covers each account's first month through the ledger's last month. Lines with a null account
    or date are excluded.
    """
    monthly_totals, metrics = materialize_with_metrics(
        ledger.dropna(subset=["acc_no", "txn_date"])
        .groupBy("acc_no", month_start("txn_date").alias("active_month"))
        .agg(count("*").alias("lines"), money_sum(signed_amount()).alias("amount")),
        last_month=F.max("active_month").cast("string"),
    )
    # Each window partition has one row per month, so high-volume accounts cause no skew.
    account_window = Window.partitionBy("acc_no").orderBy("active_month")
    span_end = coalesce(
        add_months(lead("active_month").over(account_window), -1),
        lit(metrics["last_month"]).cast("date"),
    )
    spans = monthly_totals.withColumns(
        {"until": span_end, "closing": F.sum("amount").over(account_window)}
    )
    exploded_months = explode(
        sequence("active_month", "until", expr("INTERVAL 1 MONTH"))
    )
    is_active = col("txn_month") == col("active_month")
    movement = or_zero(when(is_active, col("amount")))
    return spans.withColumn("txn_month", exploded_months).select(
        "acc_no",
        "txn_month",
        or_zero(when(is_active, col("lines"))).alias("line_count"),
        (col("closing") - movement).cast(MONEY_TOTAL).alias("opening"),
        movement.alias("movement"),
        col("closing").cast(MONEY_TOTAL),
    )


def monthly_tax_summary(
    ledger: DataFrame, accounts: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Sum income and each levy by source system and month; amounts exclude unknown accounts."""

    def sum_if(condition: Column) -> Column:
        return money_sum(when(condition, col("amount")))

    account_totals = ledger.groupBy(
        "source_system_id", month_start("txn_date").alias("txn_month"), "acc_no"
    ).agg(count("*").alias("lines"), money_sum(signed_amount()).alias("amount"))
    monthly_totals = (
        account_totals.join(accounts, "acc_no", "left")
        .groupBy("source_system_id", "txn_month")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(col("acc_type") == INCOME).alias("income"),
            *(sum_if(col("acc_name") == levy).alias(levy) for levy in LEVIES),
        )
    )
    systems = source_systems.withColumnRenamed("system_id", "source_system_id")
    return monthly_totals.join(systems, "source_system_id", "left").select(
        "source_system_id",
        "txn_month",
        "system_name",
        "line_count",
        "income",
        *LEVIES,
        ratio(sum(map(col, LEVIES)), "income").alias("levy_ratio"),
    )
