"""Arithmetic helpers. Division by zero returns null, whether or not ANSI mode is on."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, coalesce, col, lit, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def two_decimal_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two integers and round to two decimal places, with ties away from zero.

    Decimal division prevents floating-point error from rounding ties such as 1.005 down.
    """
    dtype = "decimal(20,0)"
    quotient = try_divide(
        as_column(dividend).cast(dtype), as_column(divisor).cast(dtype)
    )
    return F.round(quotient, 2).cast("double")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def bitset_agg(position: Column | str) -> Column:
    """Aggregate ``position`` values into a 64-bit bitmask; positions wrap modulo 64."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), as_column(position)))
