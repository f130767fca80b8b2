"""Transaction validation rules and reject reasons.

Posting requires only a non-null date string and a positive amount; an unparseable date is posted
as null. The quality gate is stricter and also rejects rows with unparseable dates.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, when

from tallybook.functions.dates import format_short_date, parse_short_date, repair_date
from tallybook.operators.groups import join_lookup
from tallybook.sources.versioned import publish

POSTING_REJECT_REASONS = ("missing_date", "missing_amount", "amount_not_positive")
BAD_DATE = "bad_date"

log = logging.getLogger(__name__)


class QualityGateResult(NamedTuple):
    """The published valid and rejected rows, and the reject count per reason."""

    valid: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def is_postable() -> Column:
    """Return whether the transaction has a date string and a positive amount; never null."""
    amount = col("trn_amount")
    return col("tdate").isNotNull() & amount.isNotNull() & (amount > 0)


def posting_reject_reason() -> Column:
    """Return the first reason the transaction cannot be posted, or null if it is postable."""
    amount = col("trn_amount")
    conditions = (col("tdate").isNull(), amount.isNull(), amount <= 0)
    return coalesce(*map(when, conditions, POSTING_REJECT_REASONS))


def filter_postable_sales(transactions: DataFrame) -> DataFrame:
    """Keep postable transactions and add the parsed ``txn_date``."""
    return transactions.filter(is_postable()).withColumn(
        "txn_date", parse_short_date("tdate")
    )


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``txn_date`` and the quality gate's ``reject_reason``, which is null for a valid row."""
    reason = coalesce(posting_reject_reason(), when(col("txn_date").isNull(), BAD_DATE))
    parsed = transactions.withColumn("txn_date", parse_short_date("tdate"))
    return parsed.withColumn("reject_reason", reason)


def run_quality_gate(transactions: DataFrame, output_dir: str) -> QualityGateResult:
    """Publish every input row to either the ``valid`` table or the ``rejects`` CSV table."""
    validated = validate_transactions(transactions)
    reason = col("reject_reason")
    observation = Observation()
    counts = [
        count_if(reason == name).alias(name)
        for name in (*POSTING_REJECT_REASONS, BAD_DATE)
    ]
    valid = publish(validated.filter(reason.isNull()), f"{output_dir}/valid")
    invalid = validated.filter(reason.isNotNull()).observe(observation, *counts)
    rejects = publish(invalid, f"{output_dir}/rejects", "csv")
    if any(observation.get.values()):
        log.warning("Rejected transactions by reason: %s", observation.get)
    return QualityGateResult(valid, rejects, observation.get)


def repair_dates(transactions: DataFrame) -> DataFrame:
    """Return transactions with unparseable dates, reparsed using common fallback formats."""
    is_unparseable = col("tdate").isNotNull() & parse_short_date("tdate").isNull()
    return (
        transactions.filter(is_unparseable)
        .withColumn("repair", repair_date("tdate"))
        .select("trn_ref_id", "file_key", "tdate", "repair.*")
    )


def build_resubmission(transactions: DataFrame, posted_refs: DataFrame) -> DataFrame:
    """Return rows rejected only for their date format, reformatted to pass the quality gate.

    The posting jobs accept these rows with a null date, so sales whose ``trn_ref_id`` is among the
    distinct ``posted_refs`` are excluded to avoid double counting. ``sent_as`` keeps the original
    date string. Dates that cannot be represented with a two-digit year stay rejected.
    """
    bad_date_rows = validate_transactions(transactions).filter(
        col("reject_reason") == BAD_DATE
    )
    bad_date_rows = join_lookup(bad_date_rows, posted_refs, ["trn_ref_id"], "left_anti")
    repaired_date = repair_date("tdate")["repaired_date"]
    return (
        bad_date_rows.withColumns({"sent_as": col("tdate"), "meant": repaired_date})
        .withColumn("tdate", format_short_date("meant"))
        .filter(parse_short_date("tdate") == col("meant"))
        .select(*transactions.columns, "sent_as")
    )
