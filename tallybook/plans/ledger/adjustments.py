"""Adjust posted sales to match the latest amounts received from the shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from tallybook.functions.money import CREDIT, DEBIT, money_sum, signed_amount
from tallybook.functions.numbers import or_zero
from tallybook.operators.groups import join_lookup
from tallybook.operators.ordered import number_rows
from tallybook.plans.intake.arrivals import explode_file_notifications
from tallybook.plans.intake.quality import is_postable
from tallybook.plans.ledger import posting
from tallybook.plans.ledger.posting import (
    AMOUNT_COLUMNS,
    SHOP_SYSTEM_ID,
    STANDARD_POSTINGS,
)
from tallybook.sources.schemas import LEDGER, MONEY
from tallybook.sources.versioned import VersionedTable

_SALE_ID_COLUMN = "source_system_txn_id"


def post_adjustments(
    ledger: VersionedTable,
    transactions: DataFrame,
    events: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Post the amount due minus the posted balance for each sale and standard account.

    Returns the new lines with their ``due_amt`` and ``held_amt``; rerunning is a no-op. Unposted
    sales and accounts missing from the account master are left to the posting jobs. Differences
    that overflow the line amount type cannot be posted and are skipped.
    """
    sales = _get_posted_balances(ledger.read(), accounts).join(
        _get_latest_sale_amounts(transactions, events), _SALE_ID_COLUMN
    )
    account_amounts = [
        struct(
            lit(acc_no).cast("long").alias("acc_no"),
            or_zero(amount_col).cast(MONEY).alias("due_amt"),
            col(f"held_{amount_col}").alias("held_amt"),
        )
        for amount_col, acc_no in posting.resolve_account_numbers(accounts).items()
    ]
    difference = col("due_amt") - col("held_amt")
    adjustments = (
        sales.select(_SALE_ID_COLUMN, "first.*", inline(array(account_amounts)))
        .withColumn("txn_type", when(difference > 0, CREDIT).otherwise(DEBIT))
        .withColumn("txn_amt", F.abs(difference).try_cast(MONEY))
        .filter(col("acc_no").isNotNull() & (col("txn_amt") > 0))
    )
    lines = number_rows(
        adjustments,
        [_SALE_ID_COLUMN, "acc_no"],
        "txn_id",
        first=ledger.highest_key() + 1,
    )
    ledger.append(lines)
    return lines.select(*LEDGER.names, "due_amt", "held_amt")


def _get_latest_sale_amounts(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each sale's amounts from its latest file; files with no arrival event rank oldest."""
    arrivals = (
        explode_file_notifications(events)
        .groupBy("file_key")
        .agg(F.min("event_time").alias("arrival"))
    )
    sales = join_lookup(
        transactions.filter(is_postable()), arrivals, ["file_key"], "left"
    )
    latest = F.max(struct("arrival", "file_key", *AMOUNT_COLUMNS)).alias("last")
    return (
        sales.groupBy(col("trn_ref_id").alias(_SALE_ID_COLUMN))
        .agg(latest)
        .select(_SALE_ID_COLUMN, "last.*")
    )


def _get_posted_balances(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each posted sale's ``first`` line and its total balance per standard account name."""
    acc_name = col("acc_name")
    standard_accounts = accounts.filter(
        acc_name.isin(*STANDARD_POSTINGS.values())
    ).select("acc_no", acc_name)
    shop_lines = lines.filter(col("source_system_id") == SHOP_SYSTEM_ID)
    sale_fields = struct("voucher_code", "txn_date", "source_system_id")
    balances = [
        money_sum(when(acc_name == account, signed_amount())).alias(
            f"held_{amount_col}"
        )
        for amount_col, account in STANDARD_POSTINGS.items()
    ]
    enriched = join_lookup(shop_lines, standard_accounts, ["acc_no"], "left")
    return enriched.groupBy(_SALE_ID_COLUMN).agg(
        min_by(sale_fields, "txn_id").alias("first"), *balances
    )
