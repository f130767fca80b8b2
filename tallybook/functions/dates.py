"""Parse and format the ``05-Jan-23`` dates used in point-of-sale data and scorecards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, trim, trunc, try_to_date, when

from tallybook.functions.numbers import as_column

SHORT_DATE = "dd-MMM-yy"

# Alternative date formats used by shops: (name, full-match regex, Spark datetime pattern).
REPAIRABLE_FORMATS = (
    ("short_year", r"\d{1,2}-[A-Za-z]{3}-\d{2}", "d-MMM-yy"),
    ("long_year", r"\d{1,2}-[A-Za-z]{3}-(?:19|20)\d{2}", "d-MMM-yyyy"),
    ("iso", r"(?:19|20)\d{2}-\d{2}-\d{2}", "yyyy-MM-dd"),
)


def _parse(text: Column, regex: str, date_format: str) -> Column:
    return when(text.rlike(rf"\A{regex}\z"), try_to_date(text, date_format))


def parse_short_date(text: Column | str) -> Column:
    """Strictly parse a ``05-Jan-23`` date (case-insensitive, years 2000-2099); null if invalid."""
    return _parse(as_column(text), r"\d{2}-[A-Za-z]{3}-\d{2}", SHORT_DATE)


def format_short_date(date: Column | str) -> Column:
    """Format a date like ``07-Mar-08``."""
    return F.date_format(date, SHORT_DATE)


def repair_date(text: Column | str) -> Column:
    """Parse a date in any known format into a struct of ``date_form`` and ``repaired_date``.

    Surrounding spaces are ignored. Invalid dates return null and never roll over to a valid date.
    """
    candidates = []
    for name, regex, date_format in REPAIRABLE_FORMATS:
        date = _parse(trim(text), regex, date_format)
        candidate = struct(lit(name).alias("date_form"), date.alias("repaired_date"))
        candidates.append(when(date.isNotNull(), candidate))
    return coalesce(*candidates)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
