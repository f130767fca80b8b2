"""File discovery, arrival notifications and ingestion for the shops' transaction landing folder.

Columns and types vary by shop, and some files are corrupt. Spark's reader would apply one schema to
all files and fail the whole read, so tasks open each file by path with its own schema, one row
group at a time. This splits large files across tasks and isolates failures to a single file.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    lower,
    sequence,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tallybook.functions.file_keys import PARQUET, file_format, source_file_path
from tallybook.operators.groups import join_lookup
from tallybook.operators.keyed import filter_by_keys
from tallybook.session import shuffle_tasks
from tallybook.sources import folders
from tallybook.sources.reject_files import raw_row_struct
from tallybook.sources.schemas import (
    ARRIVAL_EVENTS,
    INT,
    STRING,
    TRANSACTIONS,
    build_schema,
)
from tallybook.sources.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import (
    STREAM_BATCH_BYTES,
    conform_to_schema,
    literal_table,
)

# File statuses. A pending file has an arrival notification but is not visible in storage yet.
POSTED = "posted"
PENDING = "pending"
UNREADABLE = "unreadable"
UNSUPPORTED_FORMAT = "unsupported_format"
MISSING_COLUMN = "missing_column"

_FOOTER_SCHEMA = build_schema(
    file_key=STRING, status=STRING, error=STRING, row_groups=INT
)
_RAW_ROW_SCHEMA = build_schema(
    file_key=STRING, error=STRING, names=ArrayType(STRING), values=ArrayType(STRING)
)
_ROWS_PER_BATCH = 10_000
_NOT_PARQUET_MESSAGE = "Only Parquet files are posted."

_Batches = Iterator[pa.RecordBatch]


class FileBatch(NamedTuple):
    """The ``status`` and ``error`` of each ``file_key``, and the rows of the files to be posted."""

    files: DataFrame
    rows: DataFrame


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``file_key`` (path relative to ``root``), walking subfolders in parallel."""
    entries = literal_table(
        spark, build_schema(name=STRING), zip(folders.list_names(spark, root))
    )
    walk = partial(_walk_folders, folders.absolute_uri(spark, root))
    return entries.repartition(shuffle_tasks(spark)).mapInArrow(walk, "file_key string")


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the keys of new, non-hidden files. Streaming version of :func:`list_landing`."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": STREAM_BATCH_BYTES}
    files = spark.readStream.load(root, "binaryFile", schema, **options)
    prefix = folders.absolute_path(spark, root).rstrip("/") + "/"
    return files.select(
        substr(source_file_path(), lit(len(prefix) + 1)).alias("file_key")
    )


def stream_notifications(
    spark: SparkSession, folder: str, as_json: bool = False
) -> DataFrame:
    """Stream arrival notifications from Parquet or JSON Lines files in ``folder``.

    Each JSON line is a raw object store message with a ``Records`` list. Its event ID and time
    are null, and a malformed line yields no file records.
    """
    if not as_json:
        return spark.readStream.schema(ARRIVAL_EVENTS).parquet(folder)
    reader = spark.readStream.schema(
        build_schema(Records=ARRIVAL_EVENTS["records"].dataType)
    )
    return conform_to_schema(reader.json(folder).toDF("records"), ARRIVAL_EVENTS)


def open_files(root: str, keys: DataFrame) -> FileBatch:
    """Read the files under ``root`` identified by ``keys``, which must be distinct.

    Columns are matched by name, ignoring case, and invalid amounts become null. Each row also
    retains all its raw columns in ``sent``.
    """
    spark = keys.sparkSession
    uri = folders.absolute_uri(spark, root)
    num_tasks = shuffle_tasks(spark)
    candidates = keys.select(
        "file_key", (file_format("file_key") == PARQUET).alias("is_parquet")
    )
    footers = materialize(
        candidates.repartition(num_tasks).mapInArrow(
            partial(_inspect_footers, uri), _FOOTER_SCHEMA
        )
    )
    row_group = explode(sequence(lit(0), col("row_groups") - 1)).alias("row_group")
    splits = footers.where(col("row_groups") > 0).select("file_key", row_group)
    raw = splits.repartition(num_tasks).mapInArrow(
        partial(_read_row_groups, uri), _RAW_ROW_SCHEMA
    )
    raw, metrics = materialize_with_metrics(raw, errors=count("error"))
    files = footers.drop("row_groups")
    if metrics["errors"]:
        unreadable = raw.dropna(subset=["error"]).groupBy("file_key")
        unreadable = materialize(
            unreadable.agg(lit(UNREADABLE).alias("status"), F.min("error"))
        )
        files = files.join(unreadable, "file_key", "left_anti").union(unreadable)
        raw = join_lookup(raw, unreadable.select("file_key"), ["file_key"], "left_anti")

    lowercase_names = transform("names", lambda name: lower(name))
    typed_cols = [
        element_at("values", array_position(lowercase_names, field.name).cast("int"))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in TRANSACTIONS
    ]
    raw_row = struct("names", "values").alias("sent")
    return FileBatch(files, raw.select(*typed_cols, "file_key", raw_row))


def find_files(transactions: DataFrame, keys: DataFrame) -> FileBatch:
    """Like :func:`open_files`, but look up each file's rows in ``transactions`` by ``file_key``."""
    is_parquet = file_format("file_key") == PARQUET
    matched_rows = materialize(filter_by_keys(transactions, keys.where(is_parquet)))
    matched_rows = matched_rows.withColumn("sent", raw_row_struct(transactions))
    posted_files = matched_rows.select(
        "file_key", lit(POSTED).alias("status")
    ).distinct()
    status = when(is_parquet, coalesce("status", lit(PENDING))).otherwise(
        UNSUPPORTED_FORMAT
    )
    files = keys.join(posted_files, "file_key", "left")
    error = when(~is_parquet, _NOT_PARQUET_MESSAGE)
    return FileBatch(
        files.withColumns({"status": status, "error": error}), matched_rows
    )


def _walk_folders(uri: str, batches: _Batches) -> _Batches:
    file_system, root = folders.open_uri(uri)
    for batch in batches:
        names, keys = batch["name"].to_pylist(), []
        for entry in file_system.get_file_info([f"{root}/{name}" for name in names]):
            selector = FileSelector(entry.path, allow_not_found=True, recursive=True)
            file_infos = (
                [entry] if entry.is_file else file_system.get_file_info(selector)
            )
            keys += [
                info.path.removeprefix(f"{root}/")
                for info in file_infos
                if info.is_file
            ]
        yield pa.record_batch({"file_key": pa.array(keys, pa.string())})


def _inspect_footers(uri: str, batches: _Batches) -> _Batches:
    file_system, root = folders.open_uri(uri)
    for batch in batches:
        footers = [
            file | _read_footer(file_system, root, **file) for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(footers, to_arrow_schema(_FOOTER_SCHEMA))


def _read_footer(
    file_system: FileSystem, root: str, file_key: str, is_parquet: bool
) -> dict:
    if not is_parquet:
        return {"status": UNSUPPORTED_FORMAT, "error": _NOT_PARQUET_MESSAGE}
    if ".." in file_key.split("/"):
        return {
            "status": UNREADABLE,
            "error": "The key leads out of the landing folder.",
        }
    try:
        with file_system.open_input_file(f"{root}/{file_key}") as stream:
            file = pq.ParquetFile(stream)
            file_columns = {name.lower() for name in file.schema_arrow.names}
    except FileNotFoundError:
        return {"status": PENDING}
    except (pa.ArrowException, OSError) as error:
        return {"status": UNREADABLE, "error": str(error)}
    if missing := [name for name in TRANSACTIONS.names if name not in file_columns]:
        return {
            "status": MISSING_COLUMN,
            "error": f"The file lacks {', '.join(missing)}.",
        }
    return {"status": POSTED, "row_groups": file.num_row_groups}


def _read_row_groups(uri: str, batches: _Batches) -> _Batches:
    file_system, root = folders.open_uri(uri)
    schema = to_arrow_schema(_RAW_ROW_SCHEMA)
    for batch in batches:
        for file_key, row_group in zip(*batch.to_pydict().values()):
            try:
                with file_system.open_input_file(f"{root}/{file_key}") as stream:
                    file = pq.ParquetFile(stream)
                    for record_batch in file.iter_batches(
                        _ROWS_PER_BATCH, [row_group], use_threads=False
                    ):
                        yield pa.record_batch(
                            _raw_columns(file_key, record_batch), schema=schema
                        )
            except (pa.ArrowException, OSError) as error:
                yield pa.RecordBatch.from_pylist(
                    [{"file_key": file_key, "error": str(error)}], schema
                )


def _raw_columns(file_key: str, batch: pa.RecordBatch) -> list[pa.Array]:
    num_rows, num_cols = batch.shape
    row_idx, col_idx = np.divmod(np.arange(num_rows * num_cols), num_cols)
    offsets = pa.array(np.arange(num_rows + 1) * num_cols, pa.int32())
    flat_values = pa.concat_arrays(
        [_cast_to_string(values) for values in batch.columns]
    )
    return [
        pa.repeat(file_key, num_rows),
        pa.nulls(num_rows, pa.string()),
        pa.ListArray.from_arrays(offsets, pa.array(batch.schema.names).take(col_idx)),
        pa.ListArray.from_arrays(
            offsets, flat_values.take(col_idx * num_rows + row_idx)
        ),
    ]


def _cast_to_string(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        strings = [
            None if value is None else str(value) for value in values.to_pylist()
        ]
        return pa.array(strings, pa.string())
