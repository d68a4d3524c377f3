"""Compact windows: all passages of a text that share a min-hash, represented by one interval.

In the Cartesian tree of the token hashes, each node is the minimum of the interval spanned by its
subtree. Every passage that lies inside the interval and includes that token therefore has the same
min-hash. A text of ``n`` tokens has about ``n * n / 2`` passages, but only about ``2 * n / width``
such windows are at least ``width`` tokens wide. See Peng et al.,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import (
    sizes_to_offsets,
    run_end_mask,
    run_start_mask,
    overlap_counts,
    ranges,
    find_true_runs,
)


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Return one column per window: start, first minimum, last minimum and exclusive end.

    Windows are sorted by the position of their first minimum. The trees for the texts at
    ``lefts[i]:rights[i]`` are built together, breadth-first, pruning nodes narrower than ``width``.
    An interval is split at all tied minima at once, so repetitive text does not produce a deep
    tree. Tied minima within ``width`` of each other are merged into one window.
    """
    levels = [np.zeros((4, 0), np.int64)]
    candidates = _local_minima(hashes, width)
    while (is_wide := rights - lefts >= width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        first_idx = candidates.searchsorted(lefts)
        sizes = candidates.searchsorted(rights) - first_idx
        positions = candidates[ranges(first_idx, sizes)]
        starts = sizes_to_offsets(sizes)[:-1]
        values = hashes[positions]
        hits = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, starts), sizes)
        )
        minima = positions[hits]
        node_ids = np.searchsorted(starts, hits, "right") - 1

        is_first_in_node = run_start_mask(node_ids)
        is_start = is_first_in_node | (np.diff(minima, prepend=0) > width)
        window_nodes = node_ids[is_start]
        levels.append(
            np.stack(
                [
                    lefts[window_nodes],
                    minima[is_start],
                    minima[run_end_mask(is_start)],
                    rights[window_nodes],
                ]
            )
        )

        child_lefts = np.where(
            is_first_in_node, lefts[node_ids], np.roll(minima, 1) + 1
        )
        tail_lefts = minima[run_end_mask(is_first_in_node)] + 1
        lefts = np.concatenate([child_lefts, tail_lefts])
        rights = np.concatenate([minima, rights])
    windows = np.hstack(levels)
    return windows[:, np.argsort(windows[1])]


def _local_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions whose hash is the minimum of some sliding window of size ``width``.

    These include the minimum of every tree node that is at least ``width`` wide.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    minima = np.pad(_sliding_extreme(np.minimum, hashes, width), width - 1, "edge")
    return np.flatnonzero(_sliding_extreme(np.maximum, minima, width) == hashes)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values by doubling the window."""
    window_size = 1
    while step := min(window_size, width - window_size):
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values


def ranges_with_min_coverage(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted ranges covered by at least ``min_coverage`` of the half-open intervals."""
    endpoints, index = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    coverage = overlap_counts(
        index[: len(starts)], index[len(starts) :], len(endpoints)
    )
    run_starts, run_ends = find_true_runs(coverage >= min_coverage)
    return endpoints[run_starts], endpoints[run_ends]


def overlaps_any(
    starts: np.ndarray, ends: np.ndarray, spans: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return a mask of the half-open intervals that overlap any of the sorted, disjoint spans."""
    return np.searchsorted(spans[0], ends) > np.searchsorted(spans[1], starts, "right")
