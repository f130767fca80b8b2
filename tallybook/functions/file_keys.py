"""Derive file metadata from the object keys of landed files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    parse_url,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallybook.functions.numbers import as_column

PARQUET = "parquet"
AVRO = "avro"
OTHER = "other"
REJECT_FOLDER = "failed_transactions"


def file_format(file_key: Column | str) -> Column:
    """Map the extension (ignoring case) to ``parquet``, ``avro`` or ``other``; null stays null."""
    key = as_column(file_key)
    return (
        when(key.rlike(r"(?i)\.parquet\z"), PARQUET)
        .when(key.rlike(r"(?i)\.avro\z"), AVRO)
        .when(key.isNotNull(), OTHER)
    )


def reject_path(file_key: Column | str) -> Column:
    """The folder for a file's rejects: ``a/b.v2.parquet`` has ``failed_transactions/failed_b``."""
    stem = substring_index(substring_index(file_key, "/", -1), ".", 1)
    return concat(lit(f"{REJECT_FOLDER}/failed_"), stem)


def source_file_path() -> Column:
    """Return the decoded absolute path of the row's source file, without scheme or authority."""
    encoded = parse_url("_metadata.file_path", lit("PATH"))
    # Escape literal plus signs, which URL decoding would otherwise turn into spaces.
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def notification_object_keys() -> Column:
    """Return the object key of each record in a notification; null for malformed records."""
    return col("records.s3.object.key")
