"""Score documents with a self-attention language model trained on the same corpus.

The texts are scanned twice: once to count words and once to materialize subword ids. Training then
runs one epoch of local SGD over *all* training ids: in each phase, every task trains the current
model on its own documents for that phase, and the resulting models are averaged (Zinkevich et al.,
"Parallelized Stochastic Gradient Descent", 2010). Only weights are sent over the network.
"""

import itertools
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tallybook.llm import batches
from tallybook.llm.attention import AttentionModel
from tallybook.llm.carrying import with_struct_fields
from tallybook.llm.training import Adam
from tallybook.llm.unigrams import UNIGRAM_STATS_TYPE, WordCounts, tally
from tallybook.llm.word_cache import WordCache
from tallybook.sources.scratch import materialize

# Share of the training documents in each phase, in sixteenths. Early phases are short because
# models that have diverged far from a poor initialization average badly.
PHASES = (1, 2, 4, 9)
# Averaging many briefly trained models is less effective than running the same steps sequentially.
MIN_TOKENS_PER_TASK = 500_000
ID_TYPE = np.dtype("<u2")


def score_with_language_model(
    docs: DataFrame, held_out: Column, model_file: str | Path
) -> DataFrame:
    """Score each full ``text`` using models trained on all rows that are not ``held_out``.

    Both models split on ASCII whitespace, lowercase A to Z and append an end-of-sequence (EOS)
    token. ``score`` is the attention model's log10 probability of the SentencePiece ids. The
    baseline, ``base_score``, is the log10 probability of the ``n_tokens`` tokens (words plus EOS)
    under a smoothed unigram model trained on ``train_tokens`` tokens. ``n_known`` counts the
    document's tokens that occur in the training data.

    Returns one row per input row with these columns, ``doc_id`` and ``held_out`` (null is treated
    as false). A null or empty text consists of EOS only. Training rows are not deduplicated.
    Without training data, all ids are equally likely. The attention model varies slightly with the
    input partitioning.
    """
    vocabulary = Path(model_file).read_bytes()
    vocabulary_size = SentencePieceProcessor(model_proto=vocabulary).get_piece_size()
    if vocabulary_size >= np.iinfo(ID_TYPE).max:
        raise ValueError("The vocabulary and an end must fit in 16 bits.")
    docs = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    word_counts = WordCounts.of(docs.filter(~col("held_out")))
    encode = partial(_encode_texts, vocabulary, vocabulary_size, word_counts.frequent)
    fields = batches.map_texts(encode, f"ids binary, tally {UNIGRAM_STATS_TYPE}")
    indexed_df = with_struct_fields(docs, fields).withColumn(
        "row", monotonically_increasing_id()
    )
    encoded_df = materialize(indexed_df.drop("text"))

    model = train_attention_model(
        encoded_df.filter(~col("held_out")), vocabulary_size + 1
    )
    score = batches.map_slices(
        lambda packed: pa.array(model.log10_probabilities(*_unpack_ids(packed))),
        col("ids"),
        "double",
    )
    scored_df = encoded_df.select("row", "doc_id", "held_out", score.alias("score"))
    train_tokens = lit(word_counts.tokens).cast("long").alias("train_tokens")
    return scored_df.join(word_counts.score(encoded_df), "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_attention_model(
    encoded_df: DataFrame, vocabulary_size: int
) -> AttentionModel:
    """Train for one epoch on the packed ``ids``, assigning rows to phases by a hash of ``row``."""

    def count_ids(rows):
        for ids, _ in _iter_id_slices(rows):
            yield np.bincount(ids, minlength=vocabulary_size)

    id_counts = batches.sum_over_partitions(
        encoded_df.select("ids"), count_ids, vocabulary_size
    )
    model = AttentionModel.from_counts(id_counts)
    bucket = pmod(xxhash64("row"), lit(sum(PHASES)))
    for start, end in itertools.pairwise(itertools.accumulate(PHASES, initial=0)):
        phase_tokens = id_counts.sum() * (end - start) / sum(PHASES)
        num_tasks = max(int(phase_tokens / MIN_TOKENS_PER_TASK), 1)
        phase_df = (
            encoded_df.filter(bucket.between(start, end - 1))
            .select("ids")
            .coalesce(num_tasks)
        )
        weighted_sums = batches.sum_over_partitions(
            phase_df, partial(_train_partition, model), model.weights.flat.size + 1
        )
        if weighted_sums[-1]:
            model = model.with_weights(
                (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
            )
    return model


def _train_partition(
    start: AttentionModel, rows: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Train on one partition and yield ``[*weights, 1]`` scaled by token count for averaging."""
    model = start.with_weights(start.weights.flat.copy())
    optimizer = Adam(model.weights.flat)
    rng = np.random.default_rng(0)
    num_tokens = 0
    for ids, offsets in _iter_id_slices(rows):
        model.learn(rng.permutation(model.windows(ids, offsets)[0]), optimizer)
        num_tokens += len(ids)
    yield np.append(model.weights.flat, 1.0) * num_tokens


@lru_cache(maxsize=1)
def _build_word_cache(vocabulary: bytes) -> WordCache:
    return WordCache(
        partial(SentencePieceProcessor(model_proto=vocabulary).encode, num_threads=1)
    )


def _encode_texts(
    vocabulary: bytes, end_id: int, frequent: Broadcast, texts: pa.Array
) -> pa.Array:
    """Return each text's packed ``ids`` and unigram ``tally``, splitting into words only once."""
    words, word_offsets = batches.split_lowercase_words(texts)
    words = words.dictionary_encode()
    ids, offsets = _build_word_cache(vocabulary).ids_of(words, word_offsets)
    ids_with_eos = np.insert(ids.astype(ID_TYPE), offsets[1:], end_id)
    byte_offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
    return batches.make_struct_array(
        ids=batches.unflatten_bytes(ids_with_eos, byte_offsets).cast(pa.binary()),
        tally=tally(words, word_offsets, frequent.value),
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _iter_id_slices(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in rows:
        yield from map(_unpack_ids, batches.iter_slices(batch["ids"]))
