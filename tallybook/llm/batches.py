"""Working on Arrow batches with NumPy, in slices that keep a task's memory bounded."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# About so many bytes of text, or items of lists, are worked on at a time. No value is ever cut.
SLICE_SIZE = 2**20


def map_slices(
    compute: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """``compute`` applied to a column of texts or lists, one :func:`slices` part at a time.

    Each result is handed back at once, so neither Python nor the JVM holds that of a whole batch.
    """

    @arrow_udf(result_type)
    def sliced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch))

    # Otherwise the optimizer copies the costly call into every filter on its result.
    return sliced.asNondeterministic()(values)


def map_texts(compute: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """:func:`map_slices` over :func:`plain_text`."""
    return map_slices(compute, sanitized_text(), result_type)


def sanitized_text() -> Column:
    """The column ``text``, with null read as empty and bytes that are not UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts or lists, each of about ``SLICE_SIZE``."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(measure(values).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // SLICE_SIZE)) + 1
    for first, end in itertools.pairwise([0, *cuts, len(values)]):
        yield values.slice(first, end - first)
    # Workers outlive their tasks, and Arrow's allocator would keep its peak for itself.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of the given sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and each text's offset in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`, as a binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of lists end to end, and each list's offset in them. A null list is empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_items`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space with A to Z lowered, and each text's offset in them."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.flatnonzero(~is_word).searchsorted(
        offsets
    )


def sum_over_partitions(
    rows: DataFrame,
    measure: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """The sum of all arrays of ``size`` numbers that ``measure`` yields for each task's batches.

    The tasks' totals are added by an aggregation, so only ``size`` numbers are ever collected.
    """

    def task_total(batches):
        total = np.zeros(size)
        for part in measure(batches):
            total += part.ravel()
        places = np.flatnonzero(total)
        yield pa.record_batch({"place": places, "value": total[places]})

    totals = rows.mapInArrow(task_total, "place long, value double")
    sums = totals.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result
