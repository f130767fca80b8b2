"""Data quality checks and correction upserts for the ball-by-ball feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from tallybook.functions.numbers import bitset_agg, or_zero
from tallybook.functions.raw_text import split_csv_line, strict_cast, unquote
from tallybook.functions.scoring import BALL_POSITION
from tallybook.operators.groups import join_groups
from tallybook.operators.keyed import latest_per_key, upsert
from tallybook.plans.cricket.scorecard import sum_columns
from tallybook.sources.schemas import DELIVERIES
from tallybook.sources.scratch import materialize
from tallybook.sources.versioned import publish

STATUS_OK = "ok"
NULLABLE_COLUMNS = ("non_striker", "extra_runs", "extra_type", "player_out")
_OVER_KEYS = ["match_id", "innings", "over_no"]


def audit_feed(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count duplicates, conflicts, unexpected-team rows and missing overs per match in either table."""
    team_overs = materialize(
        deliveries.groupBy(*_OVER_KEYS, "batting_team").agg(
            count("*").alias("ball_rows"), bitset_agg("ball_no").alias("ball_bits")
        )
    )
    overs = team_overs.groupBy(_OVER_KEYS).agg(
        *sum_columns("ball_rows"), bit_count(bit_or("ball_bits")).alias("ball_numbers")
    )
    # Only overs with more rows than distinct ball numbers can contain duplicates; skip the rest.
    candidate_overs = overs.filter(col("ball_rows") > col("ball_numbers"))
    check_results = [
        _count_missing_overs(overs),
        _count_duplicates_and_conflicts(deliveries, candidate_overs),
        _count_unexpected_team_rows(team_overs, matches),
    ]
    combined = matches.select("match_id", lit(0).alias("foreign_team_rows"))
    for result in check_results:
        combined = combined.unionByName(result, allowMissingColumns=True)

    def sum_or_zero(name: str) -> Column:
        return or_zero(F.sum(name)).alias(name)

    return combined.groupBy("match_id").agg(
        F.sum("foreign_team_rows").isNotNull().alias("listed"),
        sum_or_zero("ball_rows"),
        sum_or_zero("repeated_rows"),
        sum_or_zero("conflicting_positions"),
        *sum_columns("foreign_team_rows"),
        sum_or_zero("missing_overs"),
    )


def _count_missing_overs(overs: DataFrame) -> DataFrame:
    expected_overs = greatest(F.max("over_no").cast("long") + 1, lit(0))
    return overs.groupBy("match_id", "innings").agg(
        *sum_columns("ball_rows"),
        (expected_overs - count_if(col("over_no") >= 0)).alias("missing_overs"),
    )


def _count_duplicates_and_conflicts(
    deliveries: DataFrame, overs: DataFrame
) -> DataFrame:
    return (
        join_groups(deliveries, overs, _OVER_KEYS, "ball_rows")
        .groupBy(DELIVERIES.names)
        .agg((count("*") - 1).alias("repeated_rows"))
        .groupBy(*BALL_POSITION)
        .agg(
            *sum_columns("repeated_rows"),
            (count("*") > 1).cast("int").alias("conflicting_positions"),
        )
    )


def _count_unexpected_team_rows(team_overs: DataFrame, matches: DataFrame) -> DataFrame:
    is_unexpected_team = ~col("batting_team").isin(col("team1"), col("team2"))
    invalid_overs = team_overs.join(matches, "match_id").filter(is_unexpected_team)
    return invalid_overs.select("match_id", col("ball_rows").alias("foreign_team_rows"))


def parse_ball_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines, adding a ``status`` and, for ``ok`` lines, typed delivery columns.

    The other statuses are ``blank``, ``header``, ``bad_shape`` (not 13 well-formed fields) and
    ``bad_value`` (a field cannot be cast to its type, or a required field is empty).
    """
    text = col("csv_text")
    tokenized = lines.withColumn(
        "_fields", transform(split_csv_line(text, len(DELIVERIES)), unquote)
    )
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(DELIVERIES.names)
    }
    typed_ball = struct(
        *(strict_cast(raw_fields[f.name], f.dataType).alias(f.name) for f in DELIVERIES)
    )
    invalid_flags = [
        col("_ball")[name].isNull()
        & (raw_fields[name].isNotNull() | lit(name not in NULLABLE_COLUMNS))
        for name in DELIVERIES.names
    ]
    status = (
        when(text.isNull() | (text == ""), "blank")
        .when(text.rlike(r'\A(?:match_id|"match_id")(?:,|\z)'), "header")
        .when(col("_fields").isNull(), "bad_shape")
        .when(greatest(*invalid_flags), "bad_value")
        .otherwise(STATUS_OK)
    )
    validated = tokenized.withColumn("_ball", typed_ball).withColumn("status", status)
    valid_ball = when(col("status") == STATUS_OK, col("_ball"))
    return validated.withColumn("_ball", valid_ball).select(
        *lines.columns, "status", "_ball.*"
    )


def load_ball_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to the ``balls`` table and the rest to ``quarantine``; return both."""
    parsed = materialize(parse_ball_lines(lines))
    valid_rows = parsed.filter(col("status") == STATUS_OK).select(
        "line_id", "status", *DELIVERIES.names
    )
    invalid_rows = parsed.filter(col("status") != STATUS_OK).select(
        "line_id", "status", "file_name", "csv_text"
    )
    return publish(valid_rows, f"{output_dir}/balls"), publish(
        invalid_rows, f"{output_dir}/quarantine"
    )


def apply_corrections(deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each ball position, replacing all rows with that key.

    ``merge_action`` is ``kept``, ``replaced`` or ``added``; ``line_id`` identifies the correction.
    """
    candidates = corrections.select(*DELIVERIES.names, "line_id")
    latest_corrections = materialize(
        latest_per_key(candidates, BALL_POSITION, ["line_id"])
    )
    merged = upsert(deliveries, latest_corrections, BALL_POSITION, inserted="added")
    return merged.select(*DELIVERIES.names, "merge_action", "line_id")


def merge_corrections(
    deliveries: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Load raw correction lines, apply them and publish the result as the ``deliveries`` table."""
    corrections, _ = load_ball_lines(lines, output_dir)
    return publish(
        apply_corrections(deliveries, corrections), f"{output_dir}/deliveries"
    )
