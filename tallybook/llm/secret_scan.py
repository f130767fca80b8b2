"""Finding and redacting credentials, with built-in functions alone.

Three patterns find the secrets that announce themselves. Every other long token goes through a
battery of randomness tests, and counts as a secret unless they clear it. Short tokens give the
tests less to go on, so the bar for clearing is set apart for each encoding and length class, over
the whole corpus, by the Benjamini-Hochberg rule: of the tokens cleared in a class, about the share
``false_discovery_rate`` at most is expected to be random after all.

The texts are read twice and never shuffled; the first pass only fills a histogram of p-values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    explode,
    flatten,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallybook.llm.carrying import PASSTHROUGH_COL, carry, restore_columns
from tallybook.llm.randomness import assess_randomness
from tallybook.llm.spans import let, find_match_spans, replace_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
# Each level of the histogram holds p-values smaller by this factor. Deeper ones share the last.
LEVEL_FACTOR, LAST_LEVEL = 2**0.25, 255


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each one in the whole ``text``.

    Offsets count code points from 0 and exclude the end. An assignment's span begins with the name
    that is assigned to, so each span also has the ``value_start`` of the secret itself. Kinds may
    overlap; spans are ordered by start and then as in ``KINDS``. A null or empty text has none.
    Repeated rows each count for the bar, and other columns are passed through.
    """
    bars = compute_fdr_thresholds(docs, false_discovery_rate)
    return docs.withColumn(
        "secrets", _find_secret_spans(coalesce("text", lit("")), bars)
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """``docs`` with ``replacement`` for every secret in ``text``. Other texts, null too, stay."""
    found = find_secrets(carry(docs, text=col("text")), false_discovery_rate)
    starts = col("secrets.value_start")
    ends = col("secrets.end")
    clean = replace_spans(col("text"), starts, ends, replacement)
    return restore_columns(
        found.withColumn(PASSTHROUGH_COL, col(PASSTHROUGH_COL).withField("text", clean))
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """For each class of tokens in which any are cleared, the level of p-value from which they are.

    There is at most one entry for each encoding and power of two of the length.
    """
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(LONG_TOKEN_PATTERN), 0))
    )
    graded = tokens.select(inline(array(_score_token(col("col")))))
    histogram = graded.groupBy("token_class", "level").count().dropna()
    one_class = Window.partitionBy("token_class")
    as_deep = F.sum("count").over(one_class.orderBy(desc("level")))
    allowed = false_discovery_rate * as_deep / F.sum("count").over(one_class)
    passing = histogram.withColumn(
        "passes", F.pow(LEVEL_FACTOR, -col("level")) <= allowed
    )
    return dict(
        passing.filter("passes").groupBy("token_class").agg(F.min("level")).collect()
    )


def _score_token(token: Column) -> Column:
    """The token's class and the level of its p-value; null if it shows no encoding."""

    def grade(result: Column) -> Column:
        token_class = concat_ws("/", result["encoding"], floor(log2(length(token))))
        # The logarithm of a p-value that has underflowed is null, which leaves the last level.
        level = least(floor(-log(LEVEL_FACTOR, result["p_value"])), lit(LAST_LEVEL))
        fields = struct(token_class.alias("token_class"), level.alias("level"))
        return when(result.isNotNull(), fields)

    return let(assess_randomness(token), grade)


def _find_secret_spans(text: Column, bars: dict[str, int]) -> Column:
    bar_of = create_map(*(lit(x) for entry in bars.items() for x in entry))

    def is_random(grade: Column) -> Column:
        bar = try_element_at(bar_of.cast("map<string,int>"), grade["token_class"])
        return grade["level"] < coalesce(bar, lit(LAST_LEVEL + 1))

    def with_assigned_value(match: Column) -> Column:
        return match.withField(
            "value", regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2)
        )

    # A short value still uses up its text, so it is dropped only after matching.
    assignments = transform(
        find_match_spans(text, ASSIGNMENT_PATTERN), with_assigned_value
    )
    by_kind = [
        F.filter(
            assignments, lambda span: length(span["value"]) >= MIN_ASSIGNED_LENGTH
        ),
        find_match_spans(text, ACCESS_KEY_PATTERN),
        find_match_spans(text, HEX_PATTERN),
        F.filter(
            find_match_spans(text, LONG_TOKEN_PATTERN),
            lambda span: let(_score_token(span["value"]), is_random),
        ),
    ]

    def sortable(spans: Column, kind: Column) -> Column:
        return transform(
            spans,
            lambda s: array(s["start"], kind, s["end"], s["end"] - length(s["value"])),
        )

    def named(span: Column) -> Column:
        kind = lit(list(KINDS))[span[1]].alias("kind")
        start = span[0].alias("start")
        end = span[2].alias("end")
        return struct(kind, start, end, span[3].alias("value_start"))

    return transform(sort_array(flatten(transform(array(*by_kind), sortable))), named)
