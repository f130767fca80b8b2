"""Ledger audits: integrity checks, duplicate detection, sampling and source reconciliation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    when,
)

from tallybook.functions.money import CREDIT, DEBIT, money_sum
from tallybook.functions.numbers import or_zero
from tallybook.operators.components import connected_components
from tallybook.operators.groups import join_lookup, with_group_totals
from tallybook.operators.ordered import number_rows, over_groups, running_sum
from tallybook.plans.intake.quality import is_postable
from tallybook.plans.ledger.posting import AMOUNT_COLUMNS, SHOP_SYSTEM_ID
from tallybook.sources.schemas import LEDGER, LINE_ATTRIBUTES, MONEY_TOTAL, TRANSACTIONS
from tallybook.sources.scratch import materialize
from tallybook.sources.versioned import VersionedTable

LINES_PER_SALE = len(AMOUNT_COLUMNS)
SAMPLING_INTERVAL = Decimal("10000.00")
SALE_KEY = ["source_system_id", "source_system_txn_id"]


def with_master_checks(
    df: DataFrame, accounts: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Add the ``unknown_account`` and ``unknown_system`` flags; null keys are always unknown."""
    keys_by_flag = {
        "unknown_account": accounts.select("acc_no"),
        "unknown_system": source_systems.select(
            col("system_id").alias("source_system_id")
        ),
    }
    for flag, keys in keys_by_flag.items():
        flagged = join_lookup(
            df, keys.withColumn(flag, lit(False)), keys.columns, "left"
        )
        df = flagged.fillna({flag: True})
    return df


def find_integrity_violations(
    ledger: DataFrame, accounts: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Return one row per line and violation. A sale's line count must be a multiple of three."""
    checks = {
        "missing_reference": col("source_system_txn_id").isNull(),
        "missing_date": col("txn_date").isNull(),
        "missing_amount": col("txn_amt").isNull(),
        "negative_amount": col("txn_amt") < 0,
        "bad_type": col("txn_type").isNull() | ~col("txn_type").isin(CREDIT, DEBIT),
        "unknown_account": col("unknown_account"),
        "unknown_system": col("unknown_system"),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    line_violations = (
        with_master_checks(ledger, accounts, source_systems)
        .select("txn_id", explode(findings).alias("finding"))
        .filter(col("finding").isNotNull())
    )
    sales = with_group_totals(
        ledger.select("txn_id", *SALE_KEY).dropna(), SALE_KEY, lines=count("*")
    )
    incomplete_sales = sales.filter(col("lines") % LINES_PER_SALE != 0)
    return line_violations.union(
        incomplete_sales.select("txn_id", lit("incomplete_posting"))
    )


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Return credits and debits that duplicate an earlier line, with its ``original_txn_id``.

    Duplicates match on every ledger column but ``txn_id``. Lines with no sale reference are ignored.
    """
    has_valid_type = col("txn_type").isin(CREDIT, DEBIT)
    lines = ledger.filter(
        col("source_system_txn_id").isNotNull() & has_valid_type
    ).select(LEDGER.names)
    candidates = with_group_totals(
        lines, LINE_ATTRIBUTES.names, original_txn_id=F.min("txn_id")
    )
    return candidates.filter(col("txn_id") != col("original_txn_id"))


def reverse_double_postings(ledger: VersionedTable) -> DataFrame:
    """Post and return a reversal for each duplicate line, using the next available IDs.

    Each reversal records the ID of the duplicate it cancels, which makes reruns idempotent.
    """
    existing_lines = ledger.read()
    is_reversal = col("reverses_txn_id").isNotNull()
    reversal_type = when(col("txn_type") == CREDIT, DEBIT).otherwise(CREDIT)
    pending = materialize(
        find_duplicate_lines(existing_lines.filter(~is_reversal))
        .withColumnRenamed("txn_id", "reverses_txn_id")
        .join(existing_lines.filter(is_reversal), "reverses_txn_id", "left_anti")
        .withColumn("txn_type", reversal_type)
    )
    reversals = number_rows(
        pending, ["reverses_txn_id"], "txn_id", first=ledger.highest_key() + 1
    )
    return ledger.append(reversals).select(
        *LEDGER.names, "reverses_txn_id", "original_txn_id"
    )


def monetary_unit_sample(
    ledger: DataFrame, interval: Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample lines where the running absolute total, in ID order, reaches an ``interval`` multiple.

    Larger amounts are more likely to be selected. The sample is deterministic for a given ledger.
    """
    abs_amount = F.abs(or_zero("txn_amt"))
    running_total = col("running_amount").cast(MONEY_TOTAL)
    lines = ledger.select("txn_id", "acc_no", "txn_amt")

    def count_sample_points(amount: Column) -> Column:
        return call_function("div", amount, lit(interval))

    # Integer division of decimals is slow, so filter out most lines with regular division first.
    crosses_sample_point = (
        floor(running_total / interval).cast("long") * interval
        > running_total - abs_amount
    )
    hits = count_sample_points(running_total) - count_sample_points(
        running_total - abs_amount
    )
    return (
        over_groups(lines, [], ["txn_id"], running_amount=running_sum(abs_amount))
        .filter(crosses_sample_point & (hits > 0))
        .select(*lines.columns, running_total, hits.alias("hits"))
    )


def reconcile(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the shop's deduplicated postable sales with its ledger lines by reference."""
    sales = transactions.filter(is_postable()).select(TRANSACTIONS.names).distinct()
    source_amounts = sales.select(
        "trn_ref_id", sum(map(or_zero, AMOUNT_COLUMNS)).alias("sent")
    )
    ledger_amounts = ledger.filter(col("source_system_id") == SHOP_SYSTEM_ID).select(
        col("source_system_txn_id").alias("trn_ref_id"),
        or_zero("txn_amt").alias("posted"),
    )
    source_count = col("source_rows")
    ledger_count = col("ledger_lines")
    difference = (col("source_amount") - col("ledger_amount")).cast(MONEY_TOTAL)
    status = (
        when(ledger_count == 0, "not_posted")
        .when(source_count == 0, "no_source")
        .when(ledger_count != LINES_PER_SALE * source_count, "line_count_differs")
        .when(difference != 0, "amount_differs")
        .otherwise("matched")
    )
    return (
        source_amounts.unionByName(ledger_amounts.dropna(), allowMissingColumns=True)
        .groupBy("trn_ref_id")
        .agg(
            count("sent").alias("source_rows"),
            count("posted").alias("ledger_lines"),
            money_sum("sent").alias("source_amount"),
            money_sum("posted").alias("ledger_amount"),
        )
        .withColumns({"difference": difference, "status": status})
    )


def find_linked_groups(ledger: DataFrame) -> DataFrame:
    """Group lines into connected components linked by shared sales and vouchers.

    The group ID is its lowest ``txn_id``. Each sale is collapsed into one node, then linked to the
    lowest node with the same voucher, so a high-frequency voucher adds only one edge per sale.
    """
    fallback_key = when(
        col(SALE_KEY[0]).isNull() | col(SALE_KEY[1]).isNull(), col("txn_id")
    )
    lines = ledger.select(
        "txn_id", "voucher_code", *SALE_KEY, fallback_key.alias("lone_line")
    )
    lines = with_group_totals(lines, [*SALE_KEY, "lone_line"], node=F.min("txn_id"))
    lines = materialize(lines.select("txn_id", "voucher_code", "node"))

    vouchers = lines.filter(col("voucher_code") != "").select("voucher_code", "node")
    edges = with_group_totals(vouchers, ["voucher_code"], lowest=F.min("node"))
    components = connected_components(edges.select("node", "lowest"))
    grouped = join_lookup(
        lines.drop("voucher_code"), components, ["node"], "left"
    ).select("txn_id", coalesce("component", "node").alias("group_id"))
    return with_group_totals(materialize(grouped), ["group_id"], group_lines=count("*"))
