"""Read and write CSV files with headers, preserving values on a round trip.

Spark's defaults trim whitespace, escape quotes with a backslash and read empty strings as null.
These options follow RFC 4180 instead: null is an empty field and an empty string is ``""``.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallybook.sources.tables import quoted_col

# Multiline CSV files are not splittable, so each file is read in full by a single task.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # Empty fields are always null. A sentinel absent from the data keeps "" as an empty string.
    "nullValue": "\ufdd0null\ufdd0",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files, failing if ``path`` already exists."""
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position."""
    return spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(path)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    aliases: Mapping[str, str],
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by header name.

    Headers match case-insensitively or through ``aliases`` (lowercase header to column name).
    Extra columns are appended as strings, and ``optional`` columns may be missing. All files must
    have the same header.

    ``multiline`` allows line breaks in quoted values but limits parallelism to one task per file.
    """
    headers = spark.read.options(header="true", escape='"').csv(path).columns
    header_by_column = {
        aliases.get(header.lower(), header.lower()): header for header in headers
    }
    missing_columns = [
        name
        for name in schema.names
        if name not in header_by_column and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    type_by_header = {
        header_by_column.get(field.name): field.dataType for field in schema
    }
    read_schema = StructType()
    for header in headers:
        read_schema.add(header, type_by_header.get(header, StringType()))
    df = read_csv(
        spark, path, read_schema, enforceSchema="false", multiLine=str(multiline)
    )
    matched_columns = [
        df[header_by_column[name]].alias(name)
        for name in schema.names
        if name in header_by_column
    ]
    extra_columns = [
        quoted_col(header) for header in headers if header not in type_by_header
    ]
    return df.select(*matched_columns, *extra_columns)
