"""Finding and replacing spans of a text with built-in functions alone.

A span is a struct with ``start`` and ``end`` in code points, from 0, the end excluded. Arrays are
worked on in blocks, because growing an array or seeking in a text costs its whole length each time,
which one text with very many spans could not afford.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

BLOCK_ITEMS = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return transform(array(value), lambda bound: use(bound))[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, none empty, as spans with their ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, _running_totals(steps)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def replace_spans(
    text: Column, starts: Column, ends: Column, replacement: str
) -> Column:
    """``text`` with ``replacement`` for each stretch that touching or overlapping spans cover."""
    # With starts and ends sorted apart, text is uncovered from an end to the next later start.
    between = arrays_zip(
        array_prepend(sort_array(ends), 0).alias("start"),
        array_append(sort_array(starts), length(text) + 1).alias("end"),
    )
    gaps = F.filter(
        between, lambda gap, place: (place == 0) | (gap["start"] < gap["end"])
    )

    def cut(whole: Column, start: Column, end: Column) -> Column:
        return substring(whole, start + 1, end - start)

    def texts_of(block: Column) -> Column:
        base = block[0]["start"]
        return let(
            cut(text, base, element_at(block, -1)["end"]),
            lambda part: transform(
                block, lambda gap: cut(part, gap["start"] - base, gap["end"] - base)
            ),
        )

    kept = flatten(transform(_split_into_blocks(gaps), texts_of))
    return when(size(starts) > 0, array_join(kept, replacement)).otherwise(text)


def _split_into_blocks(items: Column) -> Column:
    """A non-empty array as consecutive arrays of up to ``BLOCK_ITEMS``."""

    def cut(whole: Column) -> Column:
        firsts = sequence(lit(1), size(whole), lit(BLOCK_ITEMS))
        return transform(firsts, lambda first: F.slice(whole, first, BLOCK_ITEMS))

    return let(items, cut)


def _running_totals(numbers: Column) -> Column:
    """The sum up to and including each number of a non-empty array."""

    def totals_from(base: Column, items: Column) -> Column:
        return aggregate(
            items,
            array(base),
            lambda sums, x: array_append(sums, element_at(sums, -1) + x),
        )

    def totals(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        bases = F.slice(totals_from(lit(0), sums), 1, size(blocks))
        within = zip_with(
            bases,
            blocks,
            lambda base, block: F.slice(totals_from(base, block), 2, BLOCK_ITEMS),
        )
        return flatten(within)

    return let(_split_into_blocks(numbers), totals)
