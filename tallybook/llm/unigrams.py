"""Compute exact corpus word counts and score texts with a smoothed unigram model.

A bounded set of the most frequent words is broadcast for map-side lookup. Only the remaining rare
words are joined to their counts, so frequent words do not skew the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from tallybook.llm import batches
from tallybook.operators.hot_keys import HotKeys
from tallybook.sources.scratch import materialize

SMOOTHING = 0.1
# The end-of-text token is the empty string, which cannot collide with a real word.
END_TOKEN = ""
# Broadcast limits: maximum number of words and maximum bytes per word.
FREQUENT_WORDS, FREQUENT_BYTES = 400_000, 64
# A task flushes its partial counts once it has buffered this many rows.
MAX_PENDING_WORDS = 1_000_000
UNIGRAM_STATS_TYPE = (
    "struct<words: long, known: long, gain: double, others: array<string>>"
)


@dataclass(frozen=True)
class WordCounts:
    """Broadcast counts of frequent words, a DataFrame of the remaining counts, and totals."""

    frequent: Broadcast
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the ASCII-lowercased words in ``text``, plus one end token per document."""
        texts = docs.select(batches.sanitized_text().alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )

        end_count = when(col("word") == END_TOKEN, col("count"))
        bucket = when(octet_length("word") <= FREQUENT_BYTES, floor(4 * log2("count")))
        bucket = coalesce(bucket, lit(-1))
        # The collected histogram has only four buckets per power of two.
        histogram = counts.groupBy(bucket).agg(
            count("*"), F.sum("count"), F.sum(end_count)
        )
        min_bucket = math.inf
        distinct = 0
        tokens = 0
        texts = 0
        for bucket_id, words, occurrences, ends in sorted(
            histogram.collect(), reverse=True
        ):
            distinct = distinct + words
            tokens = tokens + occurrences
            texts = texts + (ends or 0)
            if bucket_id >= 0 and distinct <= FREQUENT_WORDS:
                min_bucket = bucket_id
        frequent = counts.filter(bucket >= min_bucket).toArrow().combine_chunks()
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(frequent)
        return cls(
            broadcast_counts,
            counts.filter(bucket < min_bucket),
            texts,
            tokens,
            distinct,
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` from each row's ``tally``.

        The score sums ``log10((c + 0.1) / (N + 0.1 (V + 1)))`` over the words and the end token,
        where ``c`` is the token's count, ``N`` the total token count and ``V`` the vocabulary size.
        The ``row`` column must be unique. ``rows`` is read more than once.
        """
        other_words = rows.select("row", explode("tally.others").alias("word"))
        matched_df = HotKeys.estimate(other_words, ["word"]).join(
            other_words, self.rare
        )
        rare_stats = matched_df.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
        )
        frequent_stats = rows.select("row", "tally.words", "tally.known", "tally.gain")
        n_tokens = col("words") + 1
        oov_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        gain = col("gain") + col("rare_gain") + math.log10(1 + self.texts / SMOOTHING)
        return (
            frequent_stats.join(rare_stats, "row", "left")
            .fillna(0)
            .select(
                "row",
                n_tokens.alias("n_tokens"),
                (col("known") + col("rare_known") + min(self.texts, 1)).alias(
                    "n_known"
                ),
                (n_tokens * oov_log_prob + gain).alias("base_score"),
            )
        )


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = totals.aggregate([("count", "sum")]).select(["word", "count_sum"])
        return totals.rename_columns(["word", "count"]).to_batches()

    pending = []
    for batch in rows:
        for texts in batches.iter_slices(batch[0]):
            words, counts = pc.value_counts(
                batches.split_lowercase_words(texts)[0]
            ).flatten()
            pending.append(pa.table({"word": words, "count": counts}))
            pending.append(
                pa.table(
                    {"word": pa.array([END_TOKEN], words.type), "count": [len(texts)]}
                )
            )
            if sum(map(len, pending)) >= MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)
    pending.clear()
    pa.default_memory_pool().release_unused()


def tally(
    words: pa.DictionaryArray, offsets: np.ndarray, frequent: pa.Table
) -> pa.Array:
    """Compute the per-text statistics for :meth:`WordCounts.score` from the flattened words.

    ``gain`` is the log10 likelihood ratio of a text's frequent words to out-of-vocabulary words.
    """
    # Arrow builds a hash table from the second argument, so pass the smaller vocabulary there.
    matches = pc.index_in(frequent["word"], words.dictionary)
    counts = np.zeros(len(words.dictionary), np.int64)
    indices = words.indices.to_numpy()
    counts[matches.drop_null().to_numpy()] = (
        frequent["count"].filter(matches.is_valid()).to_numpy()
    )
    gains = np.log10(1 + counts / SMOOTHING)[indices]
    is_other = (counts == 0)[indices]
    other_offsets = np.flatnonzero(is_other).searchsorted(offsets)
    return batches.make_struct_array(
        words=np.diff(offsets),
        known=np.diff(offsets - other_offsets),
        gain=np.bincount(
            batches.offsets_to_segment_ids(offsets), gains, len(offsets) - 1
        ).astype(float),
        others=batches.unflatten_lists(
            words.dictionary.take(indices[is_other]), other_offsets
        ),
    )
