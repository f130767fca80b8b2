"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are computed map-side. Identical fingerprints are deduplicated by a partial aggregate
before the search, so a large group of duplicates costs no more than one document.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tallybook.llm import batches
from tallybook.llm.carrying import carry, restore_columns
from tallybook.llm.classes import assign_cluster_leaders
from tallybook.llm.pigeonhole import BITS, find_near_duplicate_pairs
from tallybook.operators.groups import join_lookup
from tallybook.sources.scratch import materialize, materialize_with_metrics

SEED = 42
# Number of shingles hashed at a time, regardless of text length. Per-bit counts fit in 16 bits.
SHINGLES_PER_STEP = 2**15


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` as a long, and ``component_id`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Null texts and texts with no words have
    fingerprint 0 and are clustered like any other. Rows that share an id are clustered by their own
    texts. Rows with a null id are clustered but never supply the ``component_id``, so it is null
    for a cluster containing only such rows.
    """
    node = simhash_fingerprint(shingle_words).alias("node")
    fingerprints = materialize(docs.select(col("doc_id").alias("id"), node))
    clustered = _with_cluster_leaders(fingerprints, max_distance)
    components = clustered.select("id", "node", coalesce("leader", "id"))
    return components.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_simhash` cluster, unchanged.

    Exactly one row per cluster is kept, even with duplicate rows or ids. A row with a null id is
    kept only if every id in its cluster is null.
    """
    key_cols = {
        "nameless": col("doc_id").isNull(),
        "doc_id": coalesce("doc_id", lit(0)),
        "digest": xxhash64("text"),
    }
    row_key = struct(*(column.alias(name) for name, column in key_cols.items()))
    fingerprints = materialize(
        docs.select(
            row_key.alias("id"), simhash_fingerprint(shingle_words).alias("node")
        )
    )
    clustered = _with_cluster_leaders(fingerprints, max_distance).filter(
        col("leader").isNotNull()
    )
    key_counts = clustered.groupBy(
        "id", (col("id") == col("leader")).alias("leads")
    ).count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter(~col("leads") | (col("count") > 1)).select("id.*", "leads"),
        repeated_leaders=count_if("leads"),
    )
    flagged = join_lookup(
        carry(docs, **key_cols), duplicate_keys, list(key_cols), "left"
    )
    deduplicated = flagged.filter(col("leads").isNull())
    if metrics["repeated_leaders"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(list(key_cols))
        )
    return restore_columns(deduplicated)


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full ``text``: bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by
    frequency. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    return batches.map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = batches.split_lowercase_words(texts)
    data, byte_offsets = batches.flatten_bytes(
        pc.binary_replace_slice(words, 0, 0, " ")
    )
    joined_words = data.tobytes()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_offsets = batches.sizes_to_offsets(shingle_counts)

    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for batch_start in range(0, shingle_offsets[-1], SHINGLES_PER_STEP):
        shingle_indices = np.arange(
            batch_start, min(batch_start + SHINGLES_PER_STEP, shingle_offsets[-1])
        )
        text_indices = (
            np.searchsorted(shingle_offsets, shingle_indices, side="right") - 1
        )
        start_word = (
            word_offsets[text_indices] + shingle_indices - shingle_offsets[text_indices]
        )
        end_word = np.minimum(
            start_word + shingle_words, word_offsets[text_indices + 1]
        )
        slices = map(
            slice,
            (byte_offsets[start_word] + 1).tolist(),
            byte_offsets[end_word].tolist(),
        )
        digests = map(
            xxh64_intdigest,
            map(joined_words.__getitem__, slices),
            itertools.repeat(SEED),
        )
        bits = np.unpackbits(
            np.fromiter(digests, "<u8").view(np.uint8), bitorder="little"
        )
        # Pack four 16-bit counters into each uint64 to add them in one operation.
        counters = bits.astype(np.uint16).reshape(-1, BITS).view(np.uint64)
        unique_text_indices, starts = np.unique(text_indices, return_index=True)
        bit_counts[unique_text_indices] += np.add.reduceat(counters, starts).view(
            np.uint16
        )
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _with_cluster_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``: the smallest ``id`` in each row's cluster, or null for singleton clusters."""
    nodes = fingerprints.groupBy("node").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    nodes = materialize(nodes)
    clusters = assign_cluster_leaders(
        nodes, find_near_duplicate_pairs(nodes.select("node"), max_distance)
    )
    return join_lookup(
        fingerprints, clusters.select("node", "leader"), ["node"], "left"
    )
