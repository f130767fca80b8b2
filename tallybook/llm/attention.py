"""A small causal self-attention language model over subword ids, in NumPy.

A single attention layer with a learned relative position bias and a residual connection runs over
sliding windows. Each window predicts only its last ``STRIDE`` tokens, and the preceding
``CONTEXT`` tokens serve only as context, so every token is scored exactly once.

A full-vocabulary softmax would cost a hundred times more than the rest of the model, so a
hierarchical softmax factors it into a group, a *symbol* within the group, and the id within the
symbol. Each frequent id has its own symbol. Rare ids share symbols and split the symbol's
probability according to their counts. The probabilities sum to 1.

Small matrix multiplications are much faster when both operands have the same memory layout
(row-major or column-major), so some operands are copied first.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from tallybook.llm.training import Adam, Weights

WIDTH, CONTEXT, STRIDE = 16, 8, 16
WINDOW = CONTEXT + STRIDE
GROUPS = MEMBERS = 24
SYMBOLS, SHARED_SYMBOLS = GROUPS * MEMBERS, 64
# Pads the start and end of each text. Padding positions are not predicted.
PAD_ID = SYMBOLS
BATCH_WINDOWS = 256
LEARNING_RATE = 0.01
SMOOTHING = 0.1
# Clipping logits to this magnitude prevents float32 overflow and underflow in the softmax.
LARGEST_LOGIT = 40

PARAM_SHAPES = {
    "embedding": (SYMBOLS + 1, WIDTH),
    # With one head, the key projection folds into "query" and the output projection into "value".
    "query": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "distance": (WINDOW,),
    "group": (GROUPS, WIDTH),
    "member": (GROUPS, MEMBERS, WIDTH),
}
# Relative distance from query back to key, indexed by (key, query). Future keys are masked.
_LAG = CONTEXT + np.arange(STRIDE) - np.arange(WINDOW)[:, None]
# Row indices of the group logit and the member logit for each symbol.
_LOGIT_ROWS = np.stack(np.divmod(np.arange(SYMBOLS), MEMBERS)) + [[0], [GROUPS]]


class _ForwardCache(NamedTuple):
    """Activations for the backward pass. From ``hidden`` on, tokens are permuted by ``order``."""

    embedded: np.ndarray
    attention: np.ndarray
    seen: np.ndarray
    order: np.ndarray
    hidden: np.ndarray
    groups: list[tuple[int, slice]]
    outputs: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    answers: np.ndarray


class AttentionModel:
    """Model weights, plus each token id's symbol and its log probability within that symbol."""

    def __init__(self, weights: Weights, symbols: np.ndarray, log_shares: np.ndarray):
        self.weights = weights
        self.symbols = symbols
        self.log_shares = log_shares

    @classmethod
    def from_counts(cls, id_counts: np.ndarray, seed: int = 0) -> "AttentionModel":
        """Initialize an untrained model that predicts the smoothed unigram distribution."""
        counts = id_counts + SMOOTHING
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        num_frequent = SYMBOLS - SHARED_SYMBOLS
        symbols = np.where(
            ranks < num_frequent, ranks, num_frequent + ranks % SHARED_SYMBOLS
        )
        totals = np.maximum(np.bincount(symbols, counts, SYMBOLS), 1e-9)

        rng = np.random.default_rng(seed)
        weights = Weights(PARAM_SHAPES)
        for matrix, scale in (
            (weights.embedding, 0.3),
            (weights.query, 0.1),
            (weights.value, 0.2),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        weights.distance[:] = -np.log1p(np.arange(WINDOW))
        # The last hidden unit is always 1, so its weights are the biases.
        weights.member[:, :, -1] = np.log(totals).reshape(GROUPS, MEMBERS)
        weights.group[:, -1] = np.log(totals.reshape(GROUPS, MEMBERS).sum(axis=1))
        return cls(weights, symbols.astype(np.int16), np.log(counts / totals[symbols]))

    def with_weights(self, flat_weights: np.ndarray) -> "AttentionModel":
        """Return a model with the same vocabulary and the given weights."""
        return AttentionModel(
            Weights(PARAM_SHAPES, flat_weights), self.symbols, self.log_shares
        )

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of ``WINDOW + 1`` symbols and each window's text index.

        Each of a window's last ``STRIDE`` symbols is predicted from the preceding ones.
        """
        sizes = np.diff(offsets)
        window_offsets = sizes_to_offsets(-(-sizes // STRIDE))
        text_indices = offsets_to_segment_ids(window_offsets)
        starts = STRIDE * window_offsets + (CONTEXT + 1) * np.arange(len(offsets))
        padded = np.full(starts[-1] + WINDOW + 1, PAD_ID, np.int16)
        # Layout per text: left padding, its symbols, then right padding to fill the last window.
        run_lengths = np.column_stack(
            [np.full(len(sizes), CONTEXT + 1), sizes, -sizes % STRIDE]
        )
        is_token = np.tile([False, True, False], len(sizes)).repeat(run_lengths.ravel())
        padded[: starts[-1]][is_token] = self.symbols.take(ids)
        window_starts = (
            STRIDE * np.arange(len(text_indices)) + (CONTEXT + 1) * text_indices
        )
        return sliding_window_view(padded, WINDOW + 1)[window_starts], text_indices

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given concatenated token ids and offsets."""
        windows, text_indices = self.windows(ids, offsets)
        by_window = [
            self.token_logs(batch).sum(axis=1) for batch in _iter_batches(windows)
        ]
        log_probs = np.bincount(
            text_indices, np.concatenate([[], *by_window]), len(offsets) - 1
        )
        log_share_sums = np.zeros(len(log_probs))
        non_empty = np.flatnonzero(np.diff(offsets))
        log_share_sums[non_empty] = np.add.reduceat(
            self.log_shares.take(ids), offsets[non_empty]
        )
        return (log_probs + log_share_sums) / np.log(10)

    def token_logs(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's target symbols; 0 for padding."""
        cache = self._forward(windows)
        log_probs = np.zeros(len(windows) * STRIDE)
        log_probs[cache.order] = np.log(
            cache.odds.take(cache.answers) / cache.totals
        ).sum(axis=0)
        return log_probs.reshape(-1, STRIDE)

    def learn(self, windows: np.ndarray, optimizer: Adam) -> None:
        """Take one optimizer step for each batch of ``windows``."""
        for batch in _iter_batches(windows):
            optimizer.step(self.gradient(batch).flat, LEARNING_RATE)

    def gradient(self, windows: np.ndarray) -> Weights:
        """Compute the gradient of the summed negative log-likelihood of the target symbols."""
        weights = self.weights
        gradient = self.weights.zeros()
        cache = self._forward(windows)
        d_logits = np.multiply(cache.odds, 1 / cache.totals[:, None], out=cache.odds)
        d_logits.reshape(-1)[cache.answers] -= 1
        d_logits = d_logits.reshape(GROUPS + MEMBERS, -1)
        d_hidden = np.empty_like(cache.hidden)
        d_outputs = np.zeros(cache.outputs.shape, d_hidden.dtype)
        for group_id, tokens in cache.groups:
            np.matmul(
                d_logits[:, tokens], cache.hidden[tokens], out=d_outputs[group_id]
            )
            np.matmul(
                d_logits[:, tokens].T, cache.outputs[group_id], out=d_hidden[tokens]
            )
        gradient.group[:] = d_outputs[:, :GROUPS].sum(axis=0)
        gradient.member[:] = d_outputs[:, GROUPS:]
        slope = np.abs(cache.hidden, out=cache.hidden)
        slope -= 1
        d_hidden *= np.square(slope, out=slope)

        d_residual = np.zeros_like(cache.seen)
        _view_as_rows(d_residual).put(cache.order, _view_as_rows(d_hidden))
        gradient.value[:] = _sum_outer_products(cache.seen, d_residual)
        d_context = d_residual @ weights.value.T.copy()
        d_scores = _key_products(cache.embedded, d_context.mT.copy())
        d_scores -= np.einsum("kwq,kwq->wq", d_scores, cache.attention)
        d_scores *= cache.attention
        d_position_bias = np.ones(len(windows), d_scores.dtype) @ d_scores
        gradient.distance[:] = np.bincount(_LAG[_LAG >= 0], d_position_bias[_LAG >= 0])
        d_queries = d_scores.transpose(1, 2, 0) @ cache.embedded
        gradient.query[:] = _sum_outer_products(cache.embedded[:, CONTEXT:], d_queries)
        d_residual += d_queries @ weights.query.T.copy()

        queries = (weights.embedding @ weights.query).take(
            windows[:, CONTEXT:-1], axis=0
        )
        d_embedded = cache.attention.transpose(1, 0, 2) @ d_context
        d_embedded += np.matmul(
            d_scores.transpose(1, 0, 2), queries, out=cache.embedded
        )
        d_embedded[:, CONTEXT:] += d_residual
        _scatter_add_rows(gradient.embedding, windows[:, :-1], d_embedded)
        return gradient

    def _forward(self, windows: np.ndarray) -> _ForwardCache:
        weights = self.weights
        embedded = weights.embedding.take(windows[:, :-1], axis=0)
        residual = embedded[:, CONTEXT:]
        attention = _key_products(embedded, weights.query.T @ residual.mT)
        masked_bias = np.where(_LAG >= 0, weights.distance[_LAG], -np.inf)
        attention += masked_bias[:, None].repeat(len(windows), axis=1)
        attention -= attention.max(axis=0)
        np.exp(attention, out=attention)
        attention *= 1 / attention.sum(axis=0)
        context = attention.transpose(1, 2, 0) @ embedded
        hidden = context @ weights.value
        hidden += residual

        # Sort tokens by target group so each group needs only one matmul. Padding is dropped.
        targets = windows[:, CONTEXT + 1 :].ravel()
        group_ids = (targets // MEMBERS).astype(np.uint8)
        order = group_ids.argsort(kind="stable")
        bounds = (
            group_ids.take(order)
            .searchsorted(np.arange(GROUPS + 1, dtype=np.uint8))
            .tolist()
        )
        spans = enumerate(itertools.pairwise(bounds))
        groups = [
            (group_id, slice(start, end))
            for group_id, (start, end) in spans
            if start < end
        ]
        order = order[: bounds[-1]]
        hidden = hidden.reshape(-1, WIDTH).take(order, axis=0)
        hidden /= np.abs(hidden) + 1
        hidden[:, -1] = 1

        outputs = np.empty((GROUPS, GROUPS + MEMBERS, WIDTH), hidden.dtype)
        outputs[:, :GROUPS], outputs[:, GROUPS:] = weights.group, weights.member
        outputs_col_major = outputs.mT.copy().mT
        logits = np.empty((GROUPS + MEMBERS, len(order)), hidden.dtype)
        for group_id, tokens in groups:
            np.matmul(
                outputs_col_major[group_id], hidden[tokens].T, out=logits[:, tokens]
            )
        logits.clip(-LARGEST_LOGIT, LARGEST_LOGIT, out=logits)
        exps = np.exp(logits, out=logits).reshape(2, GROUPS, -1)
        totals = np.ones(GROUPS, exps.dtype) @ exps
        target_idx = (_LOGIT_ROWS * len(order)).take(targets.take(order), axis=1)
        target_idx += np.arange(len(order))
        attn_state = embedded, attention, context
        return _ForwardCache(
            *attn_state, order, hidden, groups, outputs, exps, totals, target_idx
        )


def _key_products(keys: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return dot products indexed by (key, window, column); keys lead for fast reductions."""
    products = np.empty((WINDOW, len(keys), STRIDE), keys.dtype)
    np.matmul(keys, columns, out=products.transpose(1, 0, 2))
    return products


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of ``left`` and ``right`` over all tokens in all windows."""
    by_window = (left.mT @ right).reshape(len(left), -1)
    return (np.ones(len(left), left.dtype) @ by_window).reshape(WIDTH, WIDTH)


def _view_as_rows(vectors: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per vector, so vectors are copied as a unit."""
    return vectors.view(f"V{WIDTH * vectors.itemsize}").reshape(-1)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each vector to its row in place, using a complex view to add two values at a time."""
    dtype = np.promote_types(table.dtype, np.complex64)
    flat_indices = (
        np.arange(table.size // 2).reshape(len(table), -1).take(row_indices, axis=0)
    )
    np.add.at(
        table.view(dtype).reshape(-1), flat_indices.ravel(), vectors.view(dtype).ravel()
    )


def _iter_batches(windows: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(windows), BATCH_WINDOWS):
        yield windows[start : start + BATCH_WINDOWS]
