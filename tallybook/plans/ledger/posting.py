"""Convert sales transactions into ledger lines with consecutive ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallybook.functions.money import CREDIT, voucher_code
from tallybook.operators.groups import join_lookup
from tallybook.operators.ordered import number_rows, over_groups, running_sum
from tallybook.plans.intake.quality import is_postable, filter_postable_sales
from tallybook.sources.schemas import LEDGER, LINE_ATTRIBUTES, MONEY
from tallybook.sources.scratch import materialize

SHOP_SYSTEM_ID = 2
# Credits posted for every sale, as a mapping of amount column to account name.
STANDARD_POSTINGS = {
    "trn_amount": "furniture_sale_amt",
    "vat": "gst",
    "excise_duty": "custom_duty",
}
AMOUNT_COLUMNS = tuple(STANDARD_POSTINGS)
POSTED = "posted"
UNKNOWN_ACCOUNT = "unknown_account"

_SALE_ORDER = ["txn_date", "trn_ref_id", "code", *AMOUNT_COLUMNS, "file_key"]
_LINE_COLUMN_RENAMES = {"trn_ref_id": "source_system_txn_id", "code": "voucher_code"}


def last_txn_id(ledger: DataFrame) -> int:
    """Return the maximum ``txn_id`` in the ledger, or 0 if it is empty."""
    return ledger.agg(F.max("txn_id")).first()[0] or 0


def posted_references(ledger: DataFrame) -> DataFrame:
    """Return the distinct ``trn_ref_id`` values of shop sales with at least one ledger line."""
    shop_lines = ledger.filter(col("source_system_id") == SHOP_SYSTEM_ID)
    return shop_lines.select(col("source_system_txn_id").alias("trn_ref_id")).distinct()


def build_standard_lines(
    transactions: DataFrame, accounts: DataFrame, last_id: int
) -> DataFrame:
    """Build three lines per postable transaction, with ``file_key`` and ids after ``last_id``.

    Ids are deterministic and ordered by date, nulls first. Sales are numbered before they are
    exploded, which keeps each sale's lines contiguous and the shuffle small.
    """
    sales = filter_postable_sales(transactions).select(_SALE_ORDER)
    numbered_sales = number_rows(sales, _SALE_ORDER, "sale_no", first=0)
    first_id = last_id + 1 + col("sale_no") * len(STANDARD_POSTINGS)
    return _explode_postings(
        numbered_sales,
        _standard_postings_array(resolve_account_numbers(accounts)),
        first_id,
    )


def build_unposted_lines(
    transactions: DataFrame, accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build each sale's standard lines that are missing from the ledger, using the next free ids.

    Postable rows are deduplicated by sale reference, keeping the first by file and then by content.
    """
    account_numbers = resolve_account_numbers(accounts)
    first_record = F.min(struct("file_key", "tdate", *AMOUNT_COLUMNS, "code")).alias(
        "first"
    )
    deduplicated = (
        transactions.filter(is_postable()).groupBy("trn_ref_id").agg(first_record)
    )
    posted_flags = [
        bool_or(col("acc_no").eqNullSafe(acc_no)) for acc_no in account_numbers.values()
    ]
    existing_postings = (
        ledger.filter(col("source_system_id") == SHOP_SYSTEM_ID)
        .groupBy(col("source_system_txn_id").alias("trn_ref_id"))
        .agg(array(*posted_flags).alias("held"))
    )
    sales = filter_postable_sales(deduplicated.select("trn_ref_id", "first.*")).select(
        _SALE_ORDER
    )
    missing_postings = F.filter(
        _standard_postings_array(account_numbers),
        lambda _, index: ~col("held")[index].eqNullSafe(True),
    )
    numbered_sales = over_groups(
        sales.join(existing_postings, "trn_ref_id", "left").withColumn(
            "lines", size(missing_postings)
        ),
        [],
        ["txn_date", "trn_ref_id"],
        lines_so_far=running_sum("lines"),
    )
    return _explode_postings(
        numbered_sales,
        missing_postings,
        last_txn_id(ledger) + 1 + col("lines_so_far") - col("lines"),
    )


def resolve_account_numbers(accounts: DataFrame) -> dict[str, int | None]:
    """Map each amount column to the highest ``acc_no`` with its account name, or None if absent."""
    agg_exprs = [
        F.max(when(col("acc_name") == acc_name, col("acc_no"))).alias(amount_column)
        for amount_column, acc_name in STANDARD_POSTINGS.items()
    ]
    return accounts.agg(*agg_exprs).first().asDict()


def _standard_postings_array(account_numbers: dict[str, int | None]) -> Column:
    """Return a sale's standard postings as an array of ``(acc_no, txn_amt)`` structs."""
    return array(
        *(
            struct(
                lit(acc_no).cast("long").alias("acc_no"),
                col(amount_column).alias("txn_amt"),
            )
            for amount_column, acc_no in account_numbers.items()
        )
    )


def _explode_postings(
    sales: DataFrame, postings: Column, first_id: Column
) -> DataFrame:
    """Explode each sale's ``postings`` into credit lines with consecutive ids from ``first_id``."""
    exploded = sales.select("*", posexplode(postings).alias("index", "posting"))
    lines = exploded.withColumnsRenamed(_LINE_COLUMN_RENAMES).select(
        "*",
        "posting.*",
        (first_id + col("index")).alias("txn_id"),
        lit(CREDIT).alias("txn_type"),
        lit(SHOP_SYSTEM_ID).cast("long").alias("source_system_id"),
    )
    return lines.select(*LEDGER.names, "file_key")


def apply_posting_rules(
    transactions: DataFrame, rules: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one line per postable transaction and rule, marked ``posted`` or ``unknown_account``.

    A rule with an unrecognized ``amount_column`` produces null amounts. Rules with ``skip_null``
    drop lines whose amount is null.
    """
    account_numbers = accounts.groupBy("acc_name").agg(F.max("acc_no").alias("acc_no"))
    # The join key is the amount's 1-based position. Unknown columns map to 0, which holds a null.
    amount_index = array_position(lit(list(AMOUNT_COLUMNS)), col("amount_column"))
    rules = materialize(
        rules.join(account_numbers, "acc_name", "left").withColumn("slot", amount_index)
    )
    exploded_amounts = posexplode(array(lit(None).cast(MONEY), *AMOUNT_COLUMNS))
    sales = filter_postable_sales(transactions).withColumnsRenamed(_LINE_COLUMN_RENAMES)
    status = when(col("acc_no").isNull(), UNKNOWN_ACCOUNT).otherwise(POSTED)
    return (
        join_lookup(
            sales.select("*", exploded_amounts.alias("slot", "txn_amt")),
            rules,
            ["slot"],
        )
        .filter(col("txn_amt").isNotNull() | ~col("skip_null"))
        .select("rule_no", *LINE_ATTRIBUTES.names, status.alias("status"))
    )


def voucher_codes(transactions: DataFrame) -> DataFrame:
    """Derive each sale reference's voucher code; ``refs_with_code`` > 1 indicates a collision."""
    references = transactions.groupBy("trn_ref_id").agg(
        voucher_code("trn_ref_id").alias("voucher_code"),
        count("*").alias("source_rows"),
    )
    # Distinct references are spread uniformly over 2**40 codes, so window partitions stay small.
    code_window = Window.partitionBy("voucher_code")
    return references.withColumn("refs_with_code", count("*").over(code_window))
