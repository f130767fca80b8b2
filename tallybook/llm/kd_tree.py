"""A KD-tree for maximum inner product search over integer vectors."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Floats represent integer sums below these limits exactly, and multiply much faster than int64.
EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: np.inf}
# Upper bounds are padded by this fraction of the maximum score so rounding never prunes a match.
ROUNDING_TOLERANCE = 1e-9


class KdTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node.

    The tree is complete and uses a binary heap layout: the children of node ``n`` are ``2n`` and
    ``2n + 1``, and the second half of the nodes are the leaves. Each node stores its minimum id,
    so nodes that would at best lose a tie-break, as with duplicate vectors, are also pruned.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        num_leaves = 1
        while len(points) > num_leaves * max(leaf_rows, 2):
            num_leaves *= 2
        self._low, self._high = np.zeros((2, 2 * num_leaves, points.shape[1]))
        self._first_ids = np.zeros(2 * num_leaves, np.int64)
        self._leaf_ids = np.zeros((num_leaves, -(-len(points) // num_leaves)), np.int64)
        self._leaf_points = []
        pending_rows = {1: np.arange(len(points))}
        for node in range(1, 2 * num_leaves):
            rows = pending_rows.pop(node)
            node_points = points[rows]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            self._first_ids[node] = ids[rows].min()
            if node < num_leaves:
                split_dim = (self._high[node] - self._low[node]).argmax()
                mid = len(rows) // 2
                rows = rows[np.argpartition(node_points[:, split_dim], mid)]
                pending_rows[2 * node], pending_rows[2 * node + 1] = (
                    rows[:mid],
                    rows[mid:],
                )
            else:
                rows = rows[ids[rows].argsort()]
                self._leaf_ids[node - num_leaves, : len(rows)] = ids[rows]
                self._leaf_points.append(points[rows])
        self.leaves_scanned = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and scores for each query's top ``k`` matches.

        Points that score below the query's minimum or share its id are excluded. Ties go to the
        smaller id. Each query runs an independent best-first search, which stops when no frontier
        node can reach its k-th score. Queries advance in lockstep, so each step is vectorized into
        a few matrix operations.
        """
        max_abs_scores = np.abs(queries) @ np.maximum(-self._low[1], self._high[1])
        corner_scores = (
            np.maximum(queries, 0.0) @ self._high.T
            + np.minimum(queries, 0.0) @ self._low.T
        )
        upper_bounds = np.floor(
            corner_scores + ROUNDING_TOLERANCE * max_abs_scores[:, None]
        )
        dtype = next(
            dtype
            for dtype, limit in EXACT_INTEGER_LIMITS.items()
            if max_abs_scores.max() < limit
        )
        queries = queries.astype(dtype)
        leaf_matrices = [
            points.T.astype(dtype, order="C") for points in self._leaf_points
        ]

        top_k = _Shortlists(query_ids, min_scores, k)
        frontier_bounds = np.full_like(upper_bounds, -np.inf)
        frontier_bounds[:, 1] = upper_bounds[:, 1]
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier_bounds[active].argmax(axis=1)
            unfinished = frontier_bounds[active, nodes] >= top_k.needed(active)
            active = active[unfinished]
            nodes = nodes[unfinished]
            frontier_bounds[active, nodes] = -np.inf

            is_candidate = top_k.would_take(
                active, upper_bounds[active, nodes], self._first_ids[nodes]
            )
            is_internal = is_candidate & (nodes < len(leaf_matrices))
            is_leaf = is_candidate & (nodes >= len(leaf_matrices))
            for child in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                frontier_bounds[active[is_internal], child] = upper_bounds[
                    active[is_internal], child
                ]
            self._scan(
                queries,
                leaf_matrices,
                active[is_leaf],
                nodes[is_leaf] - len(leaf_matrices),
                top_k,
            )
        return top_k.hits()

    def _scan(
        self,
        queries: np.ndarray,
        leaf_matrices: list[np.ndarray],
        query_idx: np.ndarray,
        leaves: np.ndarray,
        top_k: "_Shortlists",
    ) -> None:
        """Insert each query's leaf points into its top-k, best first, until one is rejected."""
        self.leaves_scanned += len(query_idx)
        leaf_order = leaves.argsort()
        query_idx = query_idx[leaf_order]
        leaves = leaves[leaf_order]
        query_vectors = queries[query_idx]
        products = np.full(
            (len(query_idx), self._leaf_ids.shape[1]), NO_SCORE, queries.dtype
        )
        for leaf, start, count in zip(
            *np.unique(leaves, return_index=True, return_counts=True)
        ):
            rows = slice(start, start + count)
            points = leaf_matrices[leaf]
            np.matmul(
                query_vectors[rows], points, out=products[rows, : points.shape[1]]
            )
        while len(query_idx):
            # Leaf points are sorted by id, so argmax breaks ties in favor of the smaller id.
            best_idx = np.arange(len(query_idx)), products.argmax(axis=1)
            scores = products[best_idx].astype(np.int64)
            ids = self._leaf_ids[leaves, best_idx[1]]
            products[best_idx] = NO_SCORE
            accepted = top_k.would_take(query_idx, scores, ids)
            query_idx = query_idx[accepted]
            leaves = leaves[accepted]
            products = products[accepted]
            top_k.insert(query_idx, scores[accepted], ids[accepted])


class _Shortlists:
    """Running top ``k`` matches for each query, sorted by descending score."""

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, k: int):
        self._query_ids = query_ids
        self._floors = min_scores
        self._scores, self._ids = np.full((2, len(query_ids), k), NO_SCORE)

    def needed(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the score threshold below which each given query rejects a point."""
        return np.maximum(self._scores[query_idx, -1], self._floors[query_idx])

    def would_take(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each point meets its query's minimum score and outranks the k-th match."""
        outranks_kth = _ranks_higher(
            scores, ids, self._scores[query_idx, -1], self._ids[query_idx, -1]
        )
        return outranks_kth & (scores >= self._floors[query_idx])

    def insert(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert one point into each given query's list in rank order, skipping self-matches."""
        not_self = ids != self._query_ids[query_idx]
        query_idx = query_idx[not_self]
        scores = scores[not_self, None]
        ids = ids[not_self, None]
        num_outranked = _ranks_higher(
            scores, ids, self._scores[query_idx], self._ids[query_idx]
        ).cumsum(axis=1)
        for buffer, new in ((self._scores, scores), (self._ids, ids)):
            old = buffer[query_idx]
            buffer[query_idx] = np.choose(
                np.minimum(num_outranked, 2), [old, new, np.roll(old, 1, axis=1)]
            )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, point ids and scores of all filled top-k slots."""
        filled = self._scores != NO_SCORE
        return (
            self._query_ids[np.nonzero(filled)[0]],
            self._ids[filled],
            self._scores[filled],
        )


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
