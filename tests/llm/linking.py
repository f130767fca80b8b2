"""Brute-force reference implementation of connected components for small graphs."""

import numpy as np


def min_reachable_ids(ids, adjacency: np.ndarray) -> list:
    """Return the smallest non-null ID reachable from each node of a symmetric adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    return [
        min((ids[n] for n in np.flatnonzero(row) if ids[n] is not None), default=None)
        for row in reachable
    ]
