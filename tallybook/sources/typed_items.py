"""Export and restore tables as DynamoDB-style typed JSON Lines, for bulk loading and backup.

An item like ``{"acc_no": {"N": "7"}, "acc_name": {"S": "rent"}}`` has one attribute per non-null
value. The type tag ``N`` marks a string-encoded number, and ``S`` a string or date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, struct, to_json, when
from pyspark.sql.types import NumericType, StructField, StructType

from tallybook.sources.fixed_files import replace_files


def export_items(df: DataFrame, path: str) -> None:
    """Write one item per row to the folder ``path``, overwriting any previous export."""

    def encode_attribute(field: StructField) -> Column:
        tagged_value = struct(col(field.name).cast("string").alias(_type_tag(field)))
        return when(col(field.name).isNotNull(), tagged_value).alias(field.name)

    item = to_json(
        struct(*map(encode_attribute, df.schema)), {"ignoreNullFields": "true"}
    )
    replace_files(df.sparkSession, path, df.select(item).write.text, "jsonl")


def restore_items(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the items exported to ``path`` into a DataFrame with the given ``schema``."""
    cols = [
        col("item")[f.name][_type_tag(f)].cast(f.dataType).alias(f.name) for f in schema
    ]
    return _read_items(spark, path).select(cols)


def list_attributes(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Explode items into rows of ``(item_key, attribute_name, type_tag, value_text)``."""
    item_key = col("item")[key]["N"].cast("long").alias("item_key")
    return (
        _read_items(spark, path)
        .select(item_key, explode("item").alias("attribute_name", "wrapped"))
        .select(
            "item_key",
            "attribute_name",
            explode("wrapped").alias("type_tag", "value_text"),
        )
    )


def _read_items(spark: SparkSession, path: str) -> DataFrame:
    item = from_json("value", "map<string, map<string, string>>", {"mode": "FAILFAST"})
    return spark.read.text(path).select(item.alias("item"))


def _type_tag(field: StructField) -> str:
    return "N" if isinstance(field.dataType, NumericType) else "S"
