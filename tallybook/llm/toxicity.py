"""Toxicity detection by multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its distinct words and their prefixes and suffixes. The
document probability is the noisy-or ``1 - prod(1 - p)`` over its sentences. Labels are
document-level, but the likelihood attributes them to individual sentences, so the same scores also
locate the toxic spans. Weights are non-negative, so benign words cannot mask toxic ones.

The model is fitted on a bounded sample and shipped in the task closure. Scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.llm import batches
from tallybook.llm.carrying import with_struct_fields
from tallybook.llm.sentences import Sentences, hash_word_features
from tallybook.llm.training import Adam, collect_labelled_sample, sigmoid

# Feature selection keeps at most MOST_FEATURES features, ranked by G-test association with the
# label, among those more than LEAST_LIFT times as common in toxic texts as in non-toxic ones.
MOST_FEATURES = 2_000
LEAST_ASSOCIATION = 6.0
LEAST_LIFT = 5
STEPS, LEARNING_RATE = 300, 0.3
# Regularization strength at the minimum association; stronger features are penalized less.
PENALTY = 12.0
# Fraction of sentences dropped per step, so one toxic sentence cannot explain away the others.
DROPOUT = 0.5
# Assumed fraction of documents labelled toxic with no evidence in the text.
LABEL_NOISE = 1e-3
# Logit of a sentence with no features. Even millions of them score far below any threshold.
NON_TOXIC_LOGIT = -18.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 32 * 2**20,
) -> "ToxicityModel":
    """Fit the model on up to ``max_docs`` full labelled texts totalling at most ``max_bytes``.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for toxic). Unless both classes are present, the
    model learns nothing and predicts every text as non-toxic.
    """
    return ToxicityModel.fit(
        *collect_labelled_sample(docs, labels, max_docs, max_bytes)
    )


def score_toxicity(
    docs: DataFrame, model: "ToxicityModel", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic), ``offending`` and ``predicted``.

    ``predicted`` is 1 if ``score >= threshold``, else 0. ``offending`` lists the ``start`` and
    ``end`` (in code points), ``score`` and ``sentence`` of every sentence that meets the threshold,
    or of the top-scoring one if only the document as a whole meets it. Null and empty texts score
    0. Other columns do not affect the result and are passed through.
    """
    span_type = "struct<start: long, end: long, score: double, sentence: string>"
    fields = f"score double, offending array<{span_type}>"
    scored_df = with_struct_fields(
        docs, batches.map_texts(lambda t: model.judge(t, threshold), fields)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected features and their weights in a sentence's logit."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "ToxicityModel":
        """Maximize the penalized noisy-or likelihood of the document labels."""
        features, g_stats = _select_features(texts, labels)
        if not len(features):
            return cls(features, np.zeros(0))
        sentence_idx, feature_idx, doc_idx = _find_feature_occurrences(texts, features)
        penalties = PENALTY * LEAST_ASSOCIATION / g_stats
        weights = np.zeros(len(features))
        optimizer = Adam(weights)
        rng = np.random.default_rng(0)
        for step in range(STEPS):
            # Start with a high bias so any sentence can explain a label, then anneal it down.
            bias = np.interp(
                step, [0, STEPS * 2 / 3], [NON_TOXIC_LOGIT / 3, NON_TOXIC_LOGIT]
            )
            logits = bias + np.bincount(sentence_idx, weights[feature_idx])
            logits[rng.random(len(logits)) < DROPOUT] = -np.inf
            hazards = LABEL_NOISE + np.bincount(
                doc_idx, np.logaddexp(0, logits), len(labels)
            )
            d_hazards = 1 + labels / np.expm1(-hazards)
            d_logits = d_hazards[doc_idx] * sigmoid(logits)
            gradient = np.bincount(feature_idx, d_logits[sentence_idx], len(features))
            learning_rate = LEARNING_RATE * min(1, 4 * (1 - step / STEPS))
            optimizer.step(gradient + penalties * (1 + weights) / -bias, learning_rate)
            np.maximum(weights, 0, out=weights)
        return cls(features[weights > 0], weights[weights > 0])

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return a struct of ``score`` and ``offending`` sentences for each non-null text."""
        sentences = Sentences.of(texts)
        vocab_features = _find_feature_indices(
            self.features, hash_word_features(sentences.vocabulary)
        )
        word_weights = np.append(self.weights, 0)[vocab_features].sum(axis=1)
        sentence_idx, words = sentences.mentions(word_weights > 0)
        logits = NON_TOXIC_LOGIT + np.bincount(
            sentence_idx, word_weights[words], sentences.count
        )
        doc_idx = batches.offsets_to_segment_ids(sentences.offsets)
        scores = -np.expm1(
            -np.bincount(doc_idx, np.logaddexp(0, logits), len(texts)).astype(float)
        )

        probs = sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, doc_idx, probs)
        cutoffs = np.where(
            scores >= threshold, np.minimum(max_probs, threshold), np.inf
        )
        offending = np.flatnonzero(probs >= cutoffs[doc_idx])
        start, end, sentence = sentences.locate(offending)
        spans = batches.make_struct_array(
            start=start, end=end, score=probs[offending], sentence=sentence
        )
        doc_spans = batches.unflatten_lists(
            spans, np.searchsorted(offending, sentences.offsets)
        )
        return batches.make_struct_array(score=scores, offending=doc_spans)


def _find_feature_indices(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``features``, or -1 if it is missing."""
    indices = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1)
    return indices.to_numpy().reshape(hashes.shape)


def _iter_document_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct features and their document frequencies for each slice of ``texts``."""
    for chunk in batches.iter_slices(texts):
        sentences = Sentences.of(chunk)
        hashes = hash_word_features(sentences.vocabulary)
        features, inverse = np.unique(hashes, return_inverse=True)
        doc_idx = batches.offsets_to_segment_ids(sentences.offsets)[
            sentences.sentence_of_word
        ]
        pairs = np.sort(
            (inverse[sentences.words] * len(chunk) + doc_idx[:, None]).ravel()
        )
        distinct_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield features, np.bincount(
            distinct_pairs // max(len(chunk), 1), minlength=len(features)
        )


def _select_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more common in toxic texts and their G statistics."""
    toxic = texts.filter(labels >= 0.5)
    clean = texts.filter(labels < 0.5)
    hashes, counts = map(np.concatenate, zip(*_iter_document_frequencies(toxic)))
    features, inverse = np.unique(hashes, return_inverse=True)
    toxic_freq = np.bincount(inverse, counts)
    # Drop features that occur in only one toxic text, since they would just overfit.
    features = features[toxic_freq > 1]
    toxic_freq = toxic_freq[toxic_freq > 1]
    clean_freq = np.zeros(len(features) + 1)
    for hashes, counts in _iter_document_frequencies(clean):
        np.add.at(clean_freq, _find_feature_indices(features, hashes), counts)
    clean_freq = clean_freq[:-1]

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1)) for n in (hits, total - hits)
        )

    per_class_ll = log_likelihood(toxic_freq, len(toxic)) + log_likelihood(
        clean_freq, len(clean)
    )
    g_stats = 2 * (per_class_ll - log_likelihood(toxic_freq + clean_freq, len(texts)))
    g_stats[toxic_freq * len(clean) <= LEAST_LIFT * clean_freq * len(toxic)] = 0
    top_idx = np.argsort(-g_stats, kind="stable")[:MOST_FEATURES]
    top_idx = top_idx[g_stats[top_idx] >= LEAST_ASSOCIATION]
    return features[top_idx], g_stats[top_idx]


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sentence and feature indices per occurrence, and a doc index per matched sentence."""
    matches, doc_base, sentence_base = [], 0, 0
    for chunk in batches.iter_slices(texts):
        sentences = Sentences.of(chunk)
        vocab_features = _find_feature_indices(
            features, hash_word_features(sentences.vocabulary)
        )
        matched_sentences, words = sentences.mentions((vocab_features >= 0).any(axis=1))
        indices = vocab_features[words]
        sentence_idx = matched_sentences[np.nonzero(indices >= 0)[0]]
        doc_idx = batches.offsets_to_segment_ids(sentences.offsets)[sentence_idx]
        matches.append(
            [sentence_base + sentence_idx, indices[indices >= 0], doc_base + doc_idx]
        )
        doc_base += len(chunk)
        sentence_base += sentences.count
    sentence_idx, feature_idx, doc_idx = np.concatenate(matches, axis=1)
    _, first_idx, sentence_idx = np.unique(
        sentence_idx, return_index=True, return_inverse=True
    )
    return sentence_idx, feature_idx, doc_idx[first_idx]
