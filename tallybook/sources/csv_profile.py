"""Strict schema inference and column profiling for CSV files.

Spark's built-in inference parses numbers and dates leniently. Here a type is inferred only if every
value in the column passes a strict cast, so reading never alters a value.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    posexplode,
    when,
)

from tallybook.functions.numbers import or_zero
from tallybook.functions.raw_text import strict_cast
from tallybook.sources.csv_files import READ_OPTIONS
from tallybook.sources.schemas import DATE, BOOLEAN, INT, LONG, STRING, build_schema
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import quoted_col, literal_table

# Each column gets the first type that matches all its values, or EMPTY if they are all null.
TYPES = {"integer": LONG, "boolean": BOOLEAN, "date": DATE, "text": STRING}
EMPTY = "empty"
_COLUMN_INFO_SCHEMA = build_schema(
    column_name=STRING, column_no=INT, inferred_type=STRING
)


class InferredCsv(NamedTuple):
    """Typed CSV data and its profile, which has one row per column."""

    rows: DataFrame
    profile: DataFrame


def open_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> InferredCsv:
    """Read a CSV with a header, inferring types from all rows. Empty fields are read as null.

    The input is parsed once into per-column value counts, which are used for both type inference
    and the exact profile.
    """
    raw_df = spark.read.options(**READ_OPTIONS | {"multiLine": str(multiline)}).csv(
        path
    )
    string_columns = [nullif(quoted_col(name), lit("")) for name in raw_df.columns]
    unpivoted = raw_df.select(posexplode(array(string_columns)).alias("place", "text"))
    value_counts = materialize(
        unpivoted.groupBy((col("place") + 1).alias("column_no"), "text").count()
    )

    text = col("text")
    type_checks = [
        when(count(strict_cast(text, dtype)) == count(text), type_name)
        for type_name, dtype in TYPES.items()
    ]
    # Only one row per column is collected to the driver.
    inferred_types = dict(
        value_counts.dropna().groupBy("column_no").agg(coalesce(*type_checks)).collect()
    )
    column_info = [
        (name, column_no, inferred_types.get(column_no, EMPTY))
        for column_no, name in enumerate(raw_df.columns, start=1)
    ]
    typed_columns = [
        column.cast(TYPES.get(type_name, STRING))
        for column, (_, _, type_name) in zip(string_columns, column_info)
    ]
    profile = _profile(
        literal_table(spark, _COLUMN_INFO_SCHEMA, column_info), value_counts
    )
    return InferredCsv(raw_df.select(typed_columns).toDF(*raw_df.columns), profile)


def _profile(column_info: DataFrame, value_counts: DataFrame) -> DataFrame:
    def cast_if_inferred(type_name: str) -> Column:
        return when(
            col("inferred_type") == type_name, col("text").try_cast(TYPES[type_name])
        )

    # In canonical string form, every type except integer can be compared lexicographically.
    canonical_value = coalesce(
        *(cast_if_inferred(type_name).cast(STRING) for type_name in TYPES)
    )

    def compute_bound(agg_func: Callable[[Column], Column]) -> Column:
        return coalesce(
            agg_func(cast_if_inferred("integer")).cast(STRING),
            agg_func(canonical_value),
        )

    agg_exprs = {
        "row_count": F.sum("count"),
        "null_count": or_zero(F.sum(when(col("text").isNull(), col("count")))),
        "distinct_count": count_distinct(canonical_value),
        "min_value": compute_bound(F.min),
        "max_value": compute_bound(F.max),
    }
    column_stats = value_counts.join(broadcast(column_info), "column_no").groupBy(
        "column_no"
    )
    column_stats = column_stats.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        column_info.join(column_stats, "column_no", "left")
        .select(*_COLUMN_INFO_SCHEMA.names, *agg_exprs)
        .fillna(0)
    )
