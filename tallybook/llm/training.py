"""Shared utilities for the NumPy models: flat weights, an optimizer and training data sampling."""

import itertools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from tallybook.llm.batches import sanitized_text
from tallybook.sources.scratch import materialize, release


class Weights:
    """Named arrays that are views of one ``flat`` vector, which is easy to update and average."""

    def __init__(
        self, shapes: Mapping[str, tuple[int, ...]], flat: np.ndarray | None = None
    ):
        sizes = [math.prod(shape) for shape in shapes.values()]
        self.shapes = shapes
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        for (name, shape), size, end in zip(
            shapes.items(), sizes, itertools.accumulate(sizes)
        ):
            setattr(self, name, self.flat[end - size : end].reshape(shape))

    def zeros(self) -> "Weights":
        """Return zeroed weights with the same shapes, for use as a gradient buffer."""
        return Weights(self.shapes, np.zeros_like(self.flat))

    def __reduce__(self):
        return Weights, (self.shapes, self.flat)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``values`` in place."""

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient descent update."""
        self._steps += 1
        # The epsilon stops the moments of inactive weights from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._values -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_docs`` full texts totalling at most ``max_bytes``, with their labels.

    ``labels`` has a ``doc_id`` and a ``label``; rows with a null id or a label other than 0 or 1
    are ignored. Documents are sampled by hash, so the result does not depend on partitioning.
    Identical texts are deduplicated, and conflicting labels are averaged.
    """
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    candidates = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    )
    sizes = candidates.select("draw", "bytes").toArrow().sort_by("draw")
    sample_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else lit(False)
    )
    sample = candidates.filter(within_budget).toArrow().sort_by("draw")
    release(candidates)
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
