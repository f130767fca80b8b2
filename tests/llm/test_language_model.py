"""Tests for unigram scores against brute force and for the attention model on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallybook.llm import attention, queries, unigrams
from tallybook.llm.attention import AttentionModel
from tallybook.llm.language_model import score_with_language_model
from tallybook.llm.training import Adam
from tallybook.llm.word_cache import resolve_tokenizer_file
from tests.comparing import rows_of, sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.gradients import assert_gradient, random_weights

MODEL_FILE = resolve_tokenizer_file(queries.PIECE_MODEL)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0


def log10_probability(model, ids):
    return model.log10_probabilities(np.array(ids, int), np.array([0, len(ids)]))[0]


@pytest.fixture
def random_model():
    counts = np.random.default_rng(0).integers(0, 50, 700)
    return AttentionModel.from_counts(counts).with_weights(
        random_weights(attention.PARAM_SHAPES).flat
    )


def test_base_scores_match_brute_force(
    spark, like_a_cluster, small_dir, tmp_path, monkeypatch
):
    # Lower the limit so that most words fall outside the broadcast vocabulary.
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", 300)
    rows = [row[:2] for row in read_table_rows(small_dir, "documents")]
    rows += enumerate([*EDGE_CASE_TEXTS * 2, prose(0, words=100_000)], start=1_000)
    rows += [rows[0], (None, "no id")]
    counts = Counter(
        t for n, text in rows if not is_held_out(n) for t in [*split_words(text), None]
    )
    total, expected = counts.total(), []
    for n, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        expected.append(
            (
                n,
                is_held_out(n),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )

    actual = rows_of(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:5] for row in actual] == [row[:5] for row in sort_rows(expected)]
    assert [row[5] for row in actual] == pytest.approx(
        [r[5] for r in sort_rows(expected)], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_attention_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    encode = SentencePieceProcessor(model_file=str(MODEL_FILE)).encode
    texts = {
        n: b" ".join(split_words(text))
        for n, text, *_ in read_table_rows(medium_dir, "documents")
    }
    ids = {n: [*encode(text), None] for n, text in texts.items()}
    counts = Counter(piece for n in ids if not is_held_out(n) for piece in ids[n])
    held_out = [counts[piece] for n in ids if is_held_out(n) for piece in ids[n]]
    unigram_score = np.log10((np.array(held_out) + 0.1) / counts.total()).sum()

    scored_df = queries.language_model_scores(spark, medium_dir).filter("held_out")
    [score] = scored_df.agg(F.sum("score")).first()
    assert score > 0.9 * unigram_score


def test_empty_training_set_gives_uniform_distribution(spark):
    docs = with_clashing_columns(documents(spark, [None, "the"]))
    rows = collect_sorted_by_id(score_with_language_model(docs, lit(True), MODEL_FILE))
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [
        (0, 0, 0)
    ] * 2
    assert [r["score"] for r in rows] == pytest.approx(
        np.log10(1 / 32_001) * np.array([1, 2])
    )


@pytest.mark.parametrize("length", [0, 5, attention.STRIDE, 2 * attention.STRIDE + 3])
def test_next_token_probabilities_sum_to_one(random_model, length):
    """This fails if a token is scored twice or skipped, or if the model attends to future tokens."""
    prefix = np.random.default_rng(length).integers(0, 700, length).tolist()
    extended_log_probs = [
        log10_probability(random_model, [*prefix, next_id]) for next_id in range(700)
    ]
    probabilities = 10 ** (
        np.array(extended_log_probs) - log10_probability(random_model, prefix)
    )
    assert probabilities.sum() == pytest.approx(1)


def test_scores_stay_finite_with_large_weights(random_model):
    scaled_model = random_model.with_weights(
        (1_000 * random_model.weights.flat).astype(np.float32)
    )
    assert -math.inf < log10_probability(scaled_model, range(700)) < 0


def test_batched_texts_are_scored_independently(random_model):
    ids = np.random.default_rng(0).integers(0, 700, 9_000)
    offsets = np.array([0, 1, 1, 40, 9_000])
    unbatched_scores = [
        log10_probability(random_model, ids[a:b]) for a, b in zip(offsets, offsets[1:])
    ]
    assert random_model.log10_probabilities(ids, offsets) == pytest.approx(
        unbatched_scores
    )


def test_attention_gradient_matches_finite_differences(random_model):
    ids = np.random.default_rng(0).integers(0, 700, 90)
    windows, _ = random_model.windows(ids, np.array([0, 3, 90]))
    gradient = random_model.gradient(windows)
    assert_gradient(
        random_model.weights, gradient, lambda: -random_model.token_logs(windows).sum()
    )


def test_attention_learns_context_beyond_previous_token():
    # Each text repeats three random ids, so the next token is determined only by the one three back.
    ids = np.tile(np.random.default_rng(0).integers(0, 8, (30_000, 3)), 16).ravel()
    offsets = np.arange(0, len(ids) + 1, 48)
    model = AttentionModel.from_counts(np.bincount(ids))
    model.learn(model.windows(ids, offsets)[0], Adam(model.weights.flat))
    assert log10_probability(model, [1, 5, 2] * 16) > 0.4 * 48 * math.log10(1 / 8)
