"""A battery of tests, in built-in functions, of whether a token is random in its encoding.

Under the hypothesis, symbols are drawn independently and uniformly from the encoding's alphabet.
Words, names and paths betray themselves by favouring a few symbols (chi-squared), by staying in one
class of characters (runs), or by neighbours that resemble each other (serial correlation).
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    cbrt,
    coalesce,
    concat,
    exp,
    format_string,
    least,
    lit,
    log,
    log1p,
    octet_length,
    position,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallybook.llm.spans import let

# However long a token is, only so many of its symbols are held as an array at a time.
PAIRS_PER_STEP = 4_096


class Encoding(NamedTuple):
    """An alphabet in two classes, between which the runs test counts the changes."""

    name: str
    low: str
    high: str


# From the smallest alphabet to the largest, so that the first to fit a token is the likeliest.
ENCODINGS = (
    Encoding("hex", digits, "abcdef"),
    Encoding("hex", digits, "ABCDEF"),
    Encoding("base32", "234567", ascii_uppercase),
    Encoding("base36", digits, ascii_lowercase),
    Encoding("base36", digits, ascii_uppercase),
    Encoding("base62", digits + ascii_uppercase, ascii_lowercase),
    Encoding("base64", "+/" + digits + ascii_uppercase, ascii_lowercase),
    Encoding("base64url", "-_" + digits + ascii_uppercase, ascii_lowercase),
)


def assess_randomness(token: Column) -> Column:
    """A struct of the token's inferred ``encoding`` and the ``p_value`` of its being random.

    The three tests are combined by Fisher's method. The result is null for a token that shows no
    encoding, such as a plain word or number: it must hold symbols of both classes.
    """

    def battery(encoding: Column) -> Column:
        alphabet = concat(encoding["low"], encoding["high"])
        evidence = -(
            _log_upper_tail_p_value(chi_squared_score(token, alphabet))
            + _log_two_sided_p_value(
                runs_score(token, encoding["low"], encoding["high"])
            )
            + _log_two_sided_p_value(
                let(alphabet, lambda fixed: serial_correlation_score(token, fixed))
            )
        )
        # The upper tail of the chi-squared distribution with six degrees of freedom, at 2 s.
        p_value = let(evidence, lambda s: exp(-s) * (1 + s + s * s / 2))
        result = struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))
        return when(encoding.isNotNull(), result)

    return let(_infer_encoding(token), battery)


def chi_squared_score(token: Column, alphabet: Column) -> Column:
    """How unevenly the alphabet's symbols occur, as a Wilson-Hilferty normal score."""
    length = octet_length(token)
    size = F.length(alphabet)
    squared_counts = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda total, symbol: total
        + F.pow(length - octet_length(replace(token, symbol)), 2),
    )
    statistic = squared_counts * size / length - length
    variance = 2 / (9 * (size - 1))
    return (cbrt(statistic / (size - 1)) - 1 + variance) / sqrt(variance)


def runs_score(token: Column, low: Column, high: Column) -> Column:
    """The normal score of the number of runs of ``low`` symbols and of ``high`` ones."""
    one_run = format_string("[%s]+|[%s]+", low, high)
    changes = octet_length(regexp_replace(token, one_run, ".")) - 1
    share = F.length(low) / (F.length(low) + F.length(high))
    pairs = octet_length(token) - 1
    chance = 2 * share * (1 - share)
    variance = pairs * chance * (1 - chance) + (pairs - 1) * chance * (1 - 2 * chance)
    return (changes - pairs * chance) / sqrt(variance)


def serial_correlation_score(token: Column, alphabet: Column) -> Column:
    """The normal score of the correlation between the places of neighbours in the alphabet."""
    size = octet_length(alphabet)
    pairs = octet_length(token) - 1

    def products(values: Column) -> Column:
        terms = zip_with(values, F.slice(values, 2, PAIRS_PER_STEP), lambda a, b: a * b)
        return aggregate(
            array_compact(terms), lit(0.0), lambda total, term: total + term
        )

    def summed(raw: Column) -> Column:
        def add_step(total: Column, first: Column) -> Column:
            symbols = split(
                substring(raw, first, PAIRS_PER_STEP + 1).cast("string"), ""
            )
            centred = transform(
                symbols, lambda s: position(s, alphabet) - (size + 1) / 2
            )
            return total + let(centred, products)

        return aggregate(
            sequence(lit(1), pairs, lit(PAIRS_PER_STEP)), lit(0.0), add_step
        )

    # Unlike a text, bytes can be cut anywhere without being walked from their start.
    return let(token.cast("binary"), summed) / ((size * size - 1) / 12) / sqrt(pairs)


def _infer_encoding(token: Column) -> Column:
    def if_fitting(encoding: Encoding) -> Column:
        low, high = encoding.low, encoding.high
        fields = [lit(value).alias(name) for name, value in encoding._asdict().items()]
        fits = token.rlike(f"^(?=.*[{low}])(?=.*[{high}])[{low}{high}]+$")
        return when(fits, struct(*fields))

    return coalesce(*map(if_fitting, ENCODINGS))


def _log_normal_tail(distance: Column) -> Column:
    # The approximation of Borjesson and Sundberg (1979), within 0.3% however far out.
    scale = 0.661 * distance + 0.339 * sqrt(distance * distance + 5.51)
    return -distance * distance / 2 - log(scale * math.sqrt(2 * math.pi))


def _log_two_sided_p_value(score: Column) -> Column:
    return least(math.log(2) + let(F.abs(score), _log_normal_tail), lit(0.0))


def _log_upper_tail_p_value(score: Column) -> Column:
    def tail(z: Column) -> Column:
        beyond = _log_normal_tail(F.abs(z))
        return when(z >= 0, beyond).otherwise(log1p(-exp(beyond)))

    return let(score, tail)
