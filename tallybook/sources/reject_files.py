"""Read and write each source file's rejected rows, in a folder that its sender can locate.

Spark's writer only supports ``column=value`` partition folders, so Spark formats and shuffles the
CSV lines and each task streams its partition to the target files. Output file names depend only on
the source file and a part number. Task retries are therefore idempotent, and source files that
share a folder never overwrite each other's rejects.

An invalid folder name (over 255 bytes or containing a NUL) is replaced by
``unnameable_<MD5 of the name>``. A warning is logged, and the readers return the actual folder.
"""

import itertools
import logging
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    format_string,
    get,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.functions.file_keys import REJECT_FOLDER, reject_path, source_file_path
from tallybook.functions.raw_text import format_csv_line
from tallybook.operators.groups import with_group_totals
from tallybook.session import shuffle_tasks, choose_task_count, temporary_settings
from tallybook.sources import csv_files, folders
from tallybook.sources.schemas import LANDED_TRANSACTIONS, STRING, build_schema
from tallybook.sources.scratch import materialize_with_metrics, release
from tallybook.sources.tables import quoted_col, literal_table

ROWS_PER_FILE = 50_000
# Most files have few rejects, so task time is dominated by file creation rather than data volume.
MIN_ROWS_PER_TASK = 2_000
MAX_NAME_BYTES = 255
INVALID_NAME_PREFIX = f"{REJECT_FOLDER}/unnameable_"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_Batches = Iterator[pa.RecordBatch]

log = logging.getLogger(__name__)


def raw_row_struct(df: DataFrame) -> Column:
    """Build a struct of all column ``names`` in ``df`` and their ``values`` cast to strings."""
    values = [quoted_col(name).cast("string") for name in df.columns]
    return struct(lit(df.columns).alias("names"), array(values).alias("values"))


def write_reject_files(
    rejects: DataFrame,
    root: str,
    rows_per_file: int = ROWS_PER_FILE,
    checked: DataFrame | None = None,
    piece: str = "",
) -> int:
    """Write deduplicated ``rejects`` per ``file_key`` under ``root`` and return the row count.

    Writes the ``sent`` column (see :func:`raw_row_struct`) if present, otherwise all columns, and
    appends ``file_key`` if missing. Overwrites all previous rejects for these files and for the
    ``checked`` keys, which may no longer have any. Stale part files are truncated to their header.
    For files processed in chunks, only rejects written with the same ``piece`` are overwritten.
    """
    spark = rejects.sparkSession
    uri = folders.absolute_uri(rejects.sparkSession, root)
    raw_row = col("sent") if "sent" in rejects.columns else raw_row_struct(rejects)
    rejects, metrics = materialize_with_metrics(
        rejects.select("file_key", inline(array(raw_row))).distinct(),
        rows=count("*"),
        unnameable=count_if(_has_invalid_name()),
    )
    num_tasks = choose_task_count(spark, metrics["rows"], MIN_ROWS_PER_TASK)
    if folders.exists(spark, f"{root}/{REJECT_FOLDER}"):
        prefixes = (
            (rejects if checked is None else checked)
            .select(_part_path_prefix(piece))
            .distinct()
        )
        _foreach_arrow_partition(
            prefixes.repartition(shuffle_tasks(spark)), partial(_truncate_parts, uri)
        )
    if metrics["unnameable"]:
        log.warning(
            "%d rejects went to %s/%s*",
            metrics["unnameable"],
            root,
            INVALID_NAME_PREFIX,
        )
    if metrics["rows"]:
        with_part = rejects.withColumn("part", lit(0))
        if metrics["rows"] > rows_per_file:
            # Split a large file's rejects into part files so tasks can write them in parallel.
            part = pmod(xxhash64("values"), ceil(col("file_rows") / rows_per_file))
            with_part = with_group_totals(rejects, ["file_key"], file_rows=count("*"))
            with_part = with_part.withColumn("part", part)
        lines = with_part.select(
            format_string("%s-%05d.csv", _part_path_prefix(piece), "part").alias(
                "target"
            ),
            _format_csv_line("names", lit("file_key")).alias("header"),
            _format_csv_line("values", col("file_key")).alias("line"),
        )
        sorted_lines = lines.repartition(num_tasks, "target").sortWithinPartitions(
            "target", "line"
        )
        _foreach_arrow_partition(sorted_lines, partial(_write_parts, uri))
    release(rejects)
    return metrics["rows"]


def read_reject_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejects under ``root`` as typed rows, with their actual ``reject_path``.

    Fails on files with a non-standard schema; use :func:`read_raw_rejects` for those.
    """
    return _scan(spark, root, LANDED_TRANSACTIONS, enforceSchema="false").drop(
        "csv_file"
    )


def read_raw_rejects(spark: SparkSession, root: str, widest: int) -> DataFrame:
    """Read untyped rejects as ``reject_path``, ``file_key`` and ``sent``.

    ``widest`` is the maximum number of columns in any source file.
    """
    raw_schema = build_schema(
        **{f"cell_{index}": STRING for index in range(widest + 1)}
    )
    lines = _scan(
        spark, root, raw_schema, header="false", mode="PERMISSIVE"
    ).withColumns(
        {"values": array(raw_schema.names), "number": monotonically_increasing_id()}
    )
    # Each part file is read by a single task and is bounded in size, so this window is safe.
    file_window = Window.partitionBy("csv_file").orderBy("number")
    names = col("names")
    values = F.slice("values", 1, size("names")).alias("values")
    return (
        lines.withColumn("names", array_compact(first("values").over(file_window)))
        .withColumn("number", row_number().over(file_window))
        .filter(col("number") > 1)
        .select(
            "reject_path",
            get("values", array_position(names, "file_key").cast("int") - 1).alias(
                "file_key"
            ),
            struct(names, values).alias("sent"),
        )
    )


def _scan(
    spark: SparkSession, root: str, schema: StructType, **options: str
) -> DataFrame:
    path = f"{root}/{REJECT_FOLDER}"
    num_tasks = shuffle_tasks(spark)
    if not folders.exists(spark, path):
        return literal_table(
            spark, build_schema(schema, reject_path=STRING, csv_file=STRING)
        )
    # Cap listing parallelism; by default Spark would launch a task for each small folder.
    with temporary_settings(spark, {_LISTING_PARALLELISM_KEY: str(num_tasks)}):
        df = csv_files.read_csv(
            spark, path, schema, recursiveFileLookup="true", **options
        )
    folder = substring_index(substring_index(source_file_path(), "/", -3), "/", 2)
    path_cols = {"reject_path": folder, "csv_file": col("_metadata.file_name")}
    return df.withColumns(path_cols).coalesce(num_tasks)


def _has_invalid_name() -> Column:
    name = substring_index(reject_path("file_key"), "/", -1)
    return (octet_length(name) > MAX_NAME_BYTES) | name.contains("\0")


def _part_path_prefix(piece: str) -> Column:
    """Build the path prefix of a source file's reject parts, excluding the part number."""
    preferred_path = reject_path("file_key")
    fallback_path = concat(
        lit(INVALID_NAME_PREFIX), md5(substring_index(preferred_path, "/", -1))
    )
    folder = when(_has_invalid_name(), fallback_path).otherwise(preferred_path)
    return concat_ws("/", folder, md5(concat("file_key", lit(piece)))).alias("stem")


def _format_csv_line(array_col: str, key: Column) -> Column:
    has_key = array_contains("names", "file_key")
    return format_csv_line(
        when(has_key, col(array_col)).otherwise(array_append(array_col, key))
    )


def _foreach_arrow_partition(df: DataFrame, func: Callable[[_Batches], None]) -> None:
    """Call ``func`` on the Arrow batches of each partition."""

    def process_partition(batches: _Batches) -> _Batches:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _truncate_parts(uri: str, batches: _Batches) -> None:
    file_system, root = folders.open_uri(uri)
    for prefix in itertools.chain.from_iterable(
        batch["stem"].to_pylist() for batch in batches
    ):
        for part in itertools.count():
            if not file_system.get_file_info(
                path := f"{root}/{prefix}-{part:05d}.csv"
            ).is_file:
                break
            with file_system.open_input_stream(path) as stream:
                header = stream.read(2**20).partition(b"\n")[0]
            _replace_file(file_system, path, [header])


def _write_parts(uri: str, batches: _Batches) -> None:
    """Write ``(target, header, line)`` rows to their files. Rows must be sorted by target."""

    def iter_chunks() -> Iterator[tuple[str, pa.Buffer, pa.Buffer]]:
        for batch in batches:
            offsets = [0, *pc.run_end_encode(batch["target"]).run_ends.to_pylist()]
            joined_lines = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), "\n"
            )
            for offset, text in zip(offsets, joined_lines):
                target = batch["target"][offset]
                header = batch["header"][offset]
                yield target.as_py(), header.as_buffer(), text.as_buffer()

    file_system, root = folders.open_uri(uri)
    for (target, header), chunks in itertools.groupby(
        iter_chunks(), operator.itemgetter(0, 1)
    ):
        _replace_file(
            file_system, f"{root}/{target}", [header, *(text for *_, text in chunks)]
        )


def _replace_file(
    file_system: FileSystem, path: str, lines: Iterable[bytes | pa.Buffer]
) -> None:
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    # Readers skip hidden files, so a task failure here never exposes partial output.
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=2**16) as stream:
        for text in lines:
            stream.write(text)
            stream.write(b"\n")
    file_system.move(temp_path, path)
