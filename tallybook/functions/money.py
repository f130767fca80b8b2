"""Expressions for monetary amounts, which stay exact decimals from source file to final report."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, substring, upper, when

from tallybook.functions.numbers import or_zero
from tallybook.sources.schemas import MONEY, MONEY_TOTAL

CREDIT = "C"
DEBIT = "D"


def signed_amount() -> Column:
    """Return a ledger line's amount as is for a credit, negated for a debit, and otherwise 0."""
    txn_type = col("txn_type")
    amt = col("txn_amt")
    return or_zero(when(txn_type == CREDIT, amt).when(txn_type == DEBIT, -amt)).cast(
        MONEY
    )


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def voucher_code(sale_ref: Column | str) -> Column:
    """Return the first ten hex digits of the sale reference's MD5 digest, in uppercase."""
    return upper(substring(md5(sale_ref), 1, 10))
