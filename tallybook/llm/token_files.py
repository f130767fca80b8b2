"""Store a corpus as flat files of token ids that a training job can memory-map.

A folder contains one *shard* per ``doc_id`` range, each made up of three little-endian files:

- ``<name>.tokens``: concatenated token ids, uint16 if the vocabulary fits, otherwise uint32;
- ``<name>.offsets``: each document's start offset, followed by the final end offset, uint64;
- ``<name>.docs``: document ids, int64. Null ids sort last and are omitted from this file.

``manifest.json`` lists the shards in order, each with its ``base``: the total token count of all
preceding shards. It is written last and references only files from successful task attempts, so
readers never see partial output from a lost executor.
"""

import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tallybook.llm import batches
from tallybook.llm.word_cache import WordCache, split_before_spaces, encode_in_threads
from tallybook.operators.hot_keys import HotKeys
from tallybook.operators.ordered import repartition_wide
from tallybook.sources import folders

MANIFEST = "manifest.json"
OFFSET_TYPE, DOC_ID_TYPE = "<u8", "<i8"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | Path, end_id: int
) -> dict:
    """Tokenize each ``text`` untruncated, append ``end_id``, and write in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: duplicate ids are ordered
    by text hash, and null ids sort last. Other columns are ignored. The texts are shuffled once.
    Returns the manifest, or raises ``FileExistsError`` if the folder already has one.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    sharded_df = _partition_into_shards(docs)
    write = partial(
        _write_shard, folders.absolute_uri(spark, folder), definition, end_id, id_type
    )
    # Only one row per task is collected.
    summary_df = sharded_df.mapInArrow(
        write, "task long, name string, documents long, tokens long"
    )
    shards = sorted(summary_df.collect())
    bases = itertools.accumulate((shard.tokens for shard in shards), initial=0)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": [
            {
                "name": shard.name,
                "documents": shard.documents,
                "tokens": shard.tokens,
                "base": base,
            }
            for shard, base in zip(shards, bases)
        ],
    }
    folders.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest, indent=1))
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    manifest = json.loads(folders.read_text(spark, f"{folder}/{MANIFEST}"))
    uri = folders.absolute_uri(spark, folder)
    shards = manifest["shards"]

    def read(index_batches):
        for batch in index_batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(
                    uri, shards[shard_index], manifest["id_type"], packed
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return spark.range(0, len(shards), 1, max(len(shards), 1)).mapInArrow(read, schema)


def load_shard(
    uri: str, name: str, id_type: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load a shard's tokens, offsets and doc ids: memory-mapped if local, otherwise downloaded."""
    file_system, root = folders.open_uri(uri)

    def load(suffix: str, dtype: str) -> np.ndarray:
        is_local = isinstance(file_system, LocalFileSystem)
        open_file = pa.memory_map if is_local else file_system.open_input_file
        with open_file(f"{root}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return (
        load("tokens", id_type),
        load("offsets", OFFSET_TYPE),
        load("docs", DOC_ID_TYPE),
    )


class TextEncoder:
    """Tokenizes arrays of texts, encoding word by word when that gives identical output."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not any(" " in token.content or token.rstrip for token in added)
        )
        self._words = WordCache(partial(encode_in_threads, tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and each text's offset into them."""
        parts = (
            split_before_spaces(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        return self._words.ids_of(*parts)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the cached encoder for a tokenizer, shared by all tasks in a worker process."""
    return TextEncoder(definition)


def _partition_into_shards(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` sorted in output order, with one partition per shard."""
    df = docs.select(col("doc_id").cast("long"), batches.sanitized_text().alias("text"))
    df = df.withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    id_keys = [isnull("doc_id"), "doc_id"]
    # Range bounds only need the text to split a hot key; origin also splits identical rows.
    tiebreakers = ["digest", "origin"] if HotKeys.estimate(df, ["doc_id"]).salts else []
    sharded_df = repartition_wide(df, [*id_keys, *tiebreakers])
    return sharded_df.sortWithinPartitions(*id_keys, "digest").select("doc_id", "text")


def _write_shard(
    uri: str, definition: str, end_id: int, id_type: str, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(rows, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, root = folders.open_uri(uri)
    file_system.create_dir(root)
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{root}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in itertools.chain([first_batch], rows):
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype(DOC_ID_TYPE))
            for texts in batches.iter_slices(batch["text"]):
                ids, offsets = encoder_for(definition).encode(texts)
                token_file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                end_offsets = num_tokens + np.cumsum(np.diff(offsets) + 1)
                offset_file.write(end_offsets.astype(OFFSET_TYPE))
                num_docs, num_tokens = num_docs + len(texts), int(end_offsets[-1])
    summary = {
        "task": partition_id,
        "name": name,
        "documents": num_docs,
        "tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([summary])


def _read_shard(
    uri: str, shard: dict, id_type: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    tokens, offsets, doc_ids = load_shard(uri, shard["name"], id_type)
    offsets = offsets.view(np.int64)
    null_doc_ids = pa.nulls(shard["documents"] - len(doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(doc_ids), null_doc_ids])
    start = 0
    while start < len(doc_ids):
        end = min(
            np.searchsorted(offsets, offsets[start] + batches.SLICE_SIZE), len(doc_ids)
        )
        bounds = offsets[start : end + 1]
        ids = tokens[bounds[0] : bounds[-1]]
        local_offsets = bounds - bounds[0]
        if packed:
            ids = batches.unflatten_bytes(ids.astype("<u4"), 4 * local_offsets).cast(
                pa.binary()
            )
        else:
            ids = batches.unflatten_lists(ids.astype(np.int64), local_offsets)
        columns = [
            doc_ids[start:end],
            shard["base"] + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        start = end
