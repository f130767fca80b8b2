"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved, max-pooled and
passed through a hidden layer. The activations are then mean- and max-pooled over all chunks to
produce one probability. The model needs no vocabulary, so it accepts any language.

The network is trained on a bounded sample and has a few thousand weights, which are serialized with
the tasks. Scoring requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.llm import batches
from tallybook.llm.carrying import carry, restore_columns
from tallybook.llm.training import Adam, Weights, collect_labelled_sample, sigmoid

CHUNK_BYTES, CHUNK_STRIDE = 128, 120
BYTE_WIDTH = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN = 16
# This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Number of chunks convolved at a time, sized to keep their feature maps in the CPU cache.
CHUNKS_PER_STEP = 48
BATCH_DOCS, LEARNING_RATE = 24, 0.02

PARAM_SHAPES = {
    "embedding": (256, BYTE_WIDTH),
    "filters": (FILTER_BYTES * BYTE_WIDTH, FILTERS),
    "hidden": (FILTERS, HIDDEN),
    "hidden_bias": (HIDDEN,),
    "output": (2, HIDDEN),
    "output_bias": (1,),
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_bytes: int = 32 * 2**20,
    steps: int = 400,
) -> "QualityModel":
    """Train on at most ``max_docs`` untruncated labelled texts, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 means high quality. If there are no
    usable labels, the model scores every text 0.5.
    """
    return QualityModel.fit(
        *collect_labelled_sample(docs, labels, max_docs, max_bytes), steps
    )


def score_quality(
    docs: DataFrame, model: "QualityModel", threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``.

    ``predicted`` is 1 if ``score >= threshold``, else 0. Null and empty texts are scored as a chunk
    of padding. Other columns are passed through and do not affect the score.
    """
    scored = docs.withColumn("score", batches.map_texts(model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: "QualityModel", threshold: float = 0.3
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, unchanged."""
    scored = score_quality(carry(docs, text=col("text")), model, threshold)
    return restore_columns(scored.filter(col("predicted") == 1))


class QualityModel:
    """The network's weights, with its forward and backward pass."""

    def __init__(self, weights: Weights):
        self.weights = weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "QualityModel":
        """Train on random mini-batches of untruncated texts."""
        rng = np.random.default_rng(seed)
        weights = Weights(PARAM_SHAPES)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        for matrix in (weights.filters, weights.hidden):
            matrix[:] = rng.normal(0, len(matrix) ** -0.5, matrix.shape)
        # Max-pooled features are all positive, so zero-centre each hidden unit's initial weights.
        weights.hidden -= weights.hidden.mean(axis=0)
        model = cls(weights)
        optimizer = Adam(weights.flat)
        if len(texts):
            batch_indices = np.resize(rng.permutation(len(texts)), (steps, BATCH_DOCS))
            for step, batch in enumerate(batch_indices):
                gradient = model.gradient(texts.take(batch), labels[batch])
                optimizer.step(
                    gradient.flat, LEARNING_RATE * min(1, 2 * (1 - step / steps))
                )
        return model

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each non-null text is high quality."""
        chunks, offsets = chunk_texts(texts)
        features = np.concatenate(
            [conv_out.max(axis=0) for conv_out in self._responses(chunks)]
        )
        return pa.array(
            sigmoid(self._combine(features, offsets)[-1].astype(np.float64))
        )

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss."""
        weights = self.weights
        gradient = self.weights.zeros()
        chunks, offsets = chunk_texts(texts)
        text_indices = batches.offsets_to_segment_ids(offsets)
        # Max pooling passes the gradient only to the bytes in each filter's argmax window.
        max_positions = np.concatenate(
            [conv_out.argmax(axis=0) for conv_out in self._responses(chunks)]
        )
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        max_windows = windows[np.arange(len(chunks)), max_positions.T]
        inputs = weights.embedding.take(max_windows, axis=0).reshape(
            FILTERS, len(chunks), -1
        )
        features = (inputs @ weights.filters.T[:, :, None])[:, :, 0].T
        activations, mean_pooled, max_pooled, logits = self._combine(features, offsets)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        gradient.output[:] = d_logits @ mean_pooled, d_logits @ max_pooled
        gradient.output_bias[:] = d_logits.sum()
        max_weights = (activations == max_pooled[text_indices]).astype(
            activations.dtype
        )
        max_weights /= np.add.reduceat(max_weights, offsets[:-1])[text_indices]
        mean_weights = (1 / np.diff(offsets))[text_indices, None].astype(
            activations.dtype
        )
        d_activations = (
            weights.output[0] * mean_weights + weights.output[1] * max_weights
        )
        d_hidden = d_logits[text_indices, None] * d_activations * (1 - activations**2)
        gradient.hidden[:] = features.T @ d_hidden
        gradient.hidden_bias[:] = d_hidden.sum(axis=0)
        d_features = weights.hidden @ d_hidden.T
        gradient.filters[:] = (d_features[:, None, :] @ inputs)[:, 0].T
        # Accumulate the gradient by filter, position within the filter and byte value.
        bins = max_windows + 256 * np.arange(FILTERS * FILTER_BYTES).reshape(
            FILTERS, 1, -1
        )
        byte_gradients = np.bincount(
            bins.ravel(), d_features.repeat(FILTER_BYTES), 256 * FILTERS * FILTER_BYTES
        )
        gradient.embedding[:] = byte_gradients.reshape(
            -1, 256
        ).T @ weights.filters.T.reshape(-1, BYTE_WIDTH)
        return gradient

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs per batch of chunks, indexed by position, chunk and filter."""
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            batch = chunks[start : start + CHUNKS_PER_STEP]
            windows = sliding_window_view(batch.T, FILTER_BYTES, axis=0)
            inputs = self.weights.embedding.take(windows, axis=0)
            conv_out = (
                inputs.reshape(-1, FILTER_BYTES * BYTE_WIDTH) @ self.weights.filters
            )
            yield conv_out.reshape(-1, len(batch), FILTERS)

    def _combine(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-chunk hidden activations, their per-text mean and maximum, and the logits."""
        weights = self.weights
        activations = np.tanh(features @ weights.hidden + weights.hidden_bias)
        mean_pooled = np.add.reduceat(activations, offsets[:-1])
        mean_pooled /= np.diff(offsets)[:, None]
        max_pooled = np.maximum.reduceat(activations, offsets[:-1])
        logits = (
            mean_pooled @ weights.output[0]
            + max_pooled @ weights.output[1]
            + weights.output_bias
        )
        return activations, mean_pooled, max_pooled, logits


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping rows of ``CHUNK_BYTES`` and return them with per-text offsets.

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """
    data, byte_offsets = batches.flatten_bytes(texts)
    sizes = np.diff(byte_offsets)
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    offsets = batches.sizes_to_offsets(1 + -(-last_start // CHUNK_STRIDE))
    text_indices = batches.offsets_to_segment_ids(offsets)
    chunk_indices = np.arange(len(text_indices)) - offsets[text_indices]
    starts = np.minimum(chunk_indices * CHUNK_STRIDE, last_start[text_indices])
    padded = np.concatenate([data, np.full(CHUNK_BYTES, PADDING, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK_BYTES)[
        byte_offsets[text_indices] + starts
    ]
    for text_index in np.flatnonzero(sizes < CHUNK_BYTES):
        chunks[offsets[text_index], sizes[text_index] :] = PADDING
    return chunks, offsets
