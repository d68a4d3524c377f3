"""Candidate filtering and verification for the Jaccard join, applied to the sets of two blocks.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each computes an upper bound on a pair's overlap, so none produces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from modelyard.llm.arrays import parent_indices

# Number of parts the suffix filter splits each suffix into, equivalent to two rounds of bisection.
_SUFFIX_PARTS = 4
# Maximum number of 64-bit bitmap words compared at once.
_COMPARED_WORDS = 1 << 19


@dataclass(frozen=True)
class SortedSets:
    """Sets stored as flattened ``tokens``, rarest first within each set, delimited by ``bounds``.

    ``sizes`` also counts tokens that occur in only one set. Those are the rarest and can never
    match, so they are omitted from ``tokens``.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray


def filter_similar_pairs(
    sets: SortedSets, x: np.ndarray, y: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of set indices from ``x`` and ``y`` that meet the similarity threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = sets.sizes
    starts = sets.bounds[:-1]
    ends = sets.bounds[1:]
    vocabulary, ranks = np.unique(sets.tokens, return_inverse=True)
    set_indices = parent_indices(sets.bounds)
    keys = set_indices * len(vocabulary) + ranks

    def min_overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return _ceil_div(numerator * (sizes[x] + sizes[y]), numerator + denominator)

    def find_position(rank: np.ndarray, set_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(keys, set_idx * len(vocabulary) + rank)

    # Length filter: the smaller set must be at least as large as the required overlap.
    x, y = _apply_mask(np.minimum(sizes[x], sizes[y]) >= min_overlap(x, y), x, y)

    # Prefix filter: similar sets must share one of their rarest tokens.
    prefix_ends = ends - _ceil_div(numerator * sizes, denominator) + 1
    in_prefix = np.arange(len(ranks)) < prefix_ends[set_indices]
    overlap = _count_overlaps(
        set_indices[in_prefix], ranks[in_prefix], len(sizes), x, y
    )
    x, y, overlap = _apply_mask(overlap > 0, x, y, overlap)

    # Positional filter: the overlap is exact up to the end of whichever prefix ends first, and any
    # further overlap is bounded by the length of the shorter suffix.
    suffix_rank = np.minimum(ranks[prefix_ends[x] - 1], ranks[prefix_ends[y] - 1]) + 1
    x_pos = find_position(suffix_rank, x)
    y_pos = find_position(suffix_rank, y)
    upper_bound = overlap + np.minimum(ends[x] - x_pos, ends[y] - y_pos)
    x, y, overlap, x_pos, y_pos = _apply_mask(
        upper_bound >= min_overlap(x, y), x, y, overlap, x_pos, y_pos
    )

    # Suffix filter: split both suffixes at the same pivot tokens; matches cannot cross a split.
    x_splits = (
        x_pos
        + (ends[x] - x_pos) * np.arange(1, _SUFFIX_PARTS)[:, None] // _SUFFIX_PARTS
    )
    y_splits = np.maximum(
        find_position(ranks[np.minimum(x_splits, ends[x] - 1)], y), y_pos
    )
    x_part_sizes = np.diff(np.vstack([x_pos, x_splits, ends[x]]), axis=0)
    y_part_sizes = np.diff(np.vstack([y_pos, y_splits, ends[y]]), axis=0)
    x, y = _apply_mask(
        overlap + np.minimum(x_part_sizes, y_part_sizes).sum(axis=0)
        >= min_overlap(x, y),
        x,
        y,
    )

    return _apply_mask(
        _count_overlaps(set_indices, ranks, len(sizes), x, y) >= min_overlap(x, y), x, y
    )


def propagate_min_labels(
    labels: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each set's connected component, given edges (``x``, ``y``)."""
    labels = labels.copy()
    while (labels[x] != labels[y]).any():
        np.minimum.at(labels, x, labels[y])
        np.minimum.at(labels, y, labels[x])
    return labels


def _count_overlaps(
    set_indices: np.ndarray,
    ranks: np.ndarray,
    n_sets: int,
    x: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    """Count each pair's shared tokens using bitmaps of the tokens that occur in multiple sets."""
    is_shared = np.bincount(ranks) > 1
    set_indices, bits = _apply_mask(
        is_shared[ranks], set_indices, np.cumsum(is_shared)[ranks] - 1
    )
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = set_indices * bitmaps.shape[1] + (bits >> 6)
    np.add.at(bitmaps.ravel(), flat_indices, 1 << (bits & 63).astype(np.uint64))
    counts = np.empty(len(x), np.int64)
    batch_size = _COMPARED_WORDS // bitmaps.shape[1] + 1
    for start in range(0, len(x), batch_size):
        pairs = slice(start, start + batch_size)
        counts[pairs] = np.bitwise_count(bitmaps[x[pairs]] & bitmaps[y[pairs]]).sum(
            axis=1
        )
    return counts


def _apply_mask(keep: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(column[keep] for column in columns)


def _ceil_div(dividend: np.ndarray, divisor: int) -> np.ndarray:
    return (dividend + divisor - 1) // divisor
