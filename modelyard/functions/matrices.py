"""Conversions between Arrow list columns and numpy matrices, and row-wise top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# For k up to this value, repeated argmax is faster than partitioning each row.
SMALL_K_THRESHOLD = 16
# Number of scores computed per block, sized to fit in the CPU cache.
BLOCK_CELLS = 1 << 18


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(values: pa.Array | np.ndarray, n_rows: int) -> pa.ListArray:
    """Split a flat array into ``n_rows`` equal-length lists."""
    width = len(values) // max(n_rows, 1)
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, values
    )


def row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split a score matrix into cache-sized blocks."""
    step = max(BLOCK_CELLS // max(n_columns, 1), 16)
    return [slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step)]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, highest first; ties favor lower indices."""
    rows = np.arange(len(scores))
    if k <= SMALL_K_THRESHOLD:
        remaining = scores.copy()
        indices = np.empty((len(scores), k), dtype=np.int64)
        for rank in range(k):
            indices[:, rank] = remaining.argmax(axis=1)
            remaining[rows, indices[:, rank]] = -np.inf
        return indices
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    n_needed = k - above.sum(axis=1, keepdims=True)
    selected = above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_needed))
    indices = np.nonzero(selected)[1].reshape(len(scores), k)
    order = np.argsort(-scores[rows[:, None], indices], axis=1, kind="stable")
    return np.take_along_axis(indices, order, axis=1)
