"""Verify a candidate passage (the query) by aligning it with a possible source document."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from modelyard.llm.arrays import run_start_mask, ranges, find_true_runs

# Prevents floating-point rounding from rejecting a range that is exactly at a threshold.
_TOLERANCE = 1e-7
# Two texts are treated as periodic if they exceed this many matching pairs per shingle.
_PAIRS_PER_SHINGLE = 16


class Excerpt(NamedTuple):
    """Source shingles from position ``start + shift``, aligned with the query at ``start``."""

    shift: int
    start: int
    shingles: np.ndarray


class Alignment(NamedTuple):
    """Half-open shingle ranges in a query and its source, with the number of in-order matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int

    @property
    def similarity(self) -> float:
        """The Jaccard similarity of the two ranges, counting only in-order matches."""
        union_size = (
            self.end - self.start + self.source_end - self.source_start - self.matched
        )
        return self.matched / union_size

    def followed_by(self, other: Alignment) -> Alignment | None:
        """Merge with ``other`` if it extends both ranges, otherwise return None."""
        gaps = (other.start - self.end, other.source_start - self.source_end)
        new_matches = other.matched + min(*gaps, 0)
        if new_matches <= 0:
            return None
        matched = self.matched + new_matches
        return Alignment(
            self.start, other.end, self.source_start, other.source_end, matched
        )


def find_exact_matches(query: np.ndarray, excerpt: Excerpt) -> list[Alignment]:
    """Return the runs where the query shingles equal the excerpt's shingles."""
    shift, start, source = excerpt
    query = query[start : start + len(source)]
    starts, ends = (
        edges + start for edges in find_true_runs(query == source[: len(query)])
    )
    runs = zip(starts.tolist(), ends.tolist(), strict=True)
    return [
        Alignment(first, end, first + shift, end + shift, end - first)
        for first, end in runs
    ]


def find_all_matches(query: np.ndarray, source: np.ndarray) -> list[Alignment]:
    """Return all matching runs between two shingle arrays, at any shift."""
    order = np.argsort(source)
    keys = source[order]
    first_idx = keys.searchsorted(query)
    n_matches = keys.searchsorted(query, "right") - first_idx
    if n_matches.sum() > _PAIRS_PER_SHINGLE * (len(query) + len(source)):
        return _find_periodic_matches(query, source)
    query_pos = np.arange(len(query)).repeat(n_matches)
    stride = len(query) + 1
    # Encode pairs by shift and position so that each match is a run of consecutive integers.
    pairs = np.sort(
        (order[ranges(first_idx, n_matches)] - query_pos) * stride + query_pos
    )
    offsets = np.flatnonzero(run_start_mask(pairs - np.arange(len(pairs))))
    (shift, start), size = np.divmod(pairs[offsets], stride), np.diff(
        offsets, append=len(pairs)
    )
    fields = start, start + size, start + shift, start + shift + size, size
    return list(map(Alignment, *(field.tolist() for field in fields)))


def _find_periodic_matches(query: np.ndarray, source: np.ndarray) -> list[Alignment]:
    keys, first_idx, counts = np.unique(source, return_index=True, return_counts=True)
    index = np.searchsorted(keys[:-1], query)
    n_matches = counts[index] * (keys[index] == query)
    unique_pos = np.flatnonzero(n_matches == 1)
    shifts = set((first_idx[index[unique_pos]] - unique_pos).tolist())
    # Pair repeated shingles only where they start a match, which keeps periodic text cheap.
    positions: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for source_pos in np.flatnonzero(np.isin(source, keys[counts > 1])).tolist():
        positions[source[source_pos]][
            source[source_pos - 1] if source_pos else None
        ].append(source_pos)
    for query_pos in np.flatnonzero(n_matches > 1).tolist():
        for prev_shingle, source_positions in positions[query[query_pos]].items():
            if not query_pos or prev_shingle != query[query_pos - 1]:
                shifts.update(source_pos - query_pos for source_pos in source_positions)
    excerpts = (
        Excerpt(shift, max(-shift, 0), source[max(shift, 0) :])
        for shift in sorted(shifts)
    )
    return [
        match for excerpt in excerpts for match in find_exact_matches(query, excerpt)
    ]


def min_gap_costs(
    positions: np.ndarray, words: np.ndarray, tail_len: int, threshold: float
) -> np.ndarray:
    """Return a lower bound on the source-side cost of the gap before each sorted position.

    Between two runs of matches, the source has ``tail_len`` unmatched shingles, each costing
    ``threshold``. It has fewer only to the extent that the last words of one run are also the first
    words of the next. Dropping a match to create that overlap costs 1, and dropping a whole run
    covers both adjacent gaps. Shingles have ``tail_len + 1`` words. Hash collisions in ``words``
    can only lower a cost.
    """
    costs = np.zeros(len(positions))
    after_gap = np.flatnonzero(np.diff(positions) > 1) + 1
    if not len(after_gap):
        return costs
    run_sizes = np.diff(after_gap, prepend=0, append=len(positions))
    costs[after_gap] = np.minimum(
        np.minimum(run_sizes[:-1], run_sizes[1:]) / 2, threshold * tail_len
    )
    offsets = np.arange(2 * tail_len - 1)
    suffixes = words.take(
        positions[after_gap - 1, None] + tail_len - offsets, mode="clip"
    )
    prefixes = words.take(positions[after_gap, None] + offsets, mode="clip")
    overlaps = suffixes[:, :, None] == prefixes[:, None]
    n_unmatched = tail_len - 1
    while overlaps.any():
        gap_idx, *n_dropped = np.nonzero(overlaps)
        np.minimum.at(
            costs, after_gap[gap_idx], sum(n_dropped) + threshold * max(n_unmatched, 0)
        )
        overlaps = overlaps[:, 1:, :-1] & overlaps[:, :-1, 1:]
        n_unmatched = n_unmatched - 1
    return costs


def find_dense_ranges(
    positions: np.ndarray,
    min_density: float,
    min_width: int,
    costs: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest range from each sorted position to another that meets ``min_density``.

    Ranges are half-open, and those narrower than ``min_width`` are dropped. Each position's entry
    in ``costs`` is subtracted from the count, except for the first position in a range.
    """
    scores = np.arange(len(positions)) - min_density * positions - np.cumsum(costs)
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    ends = (
        positions[
            np.searchsorted(-suffix_max, 1 - min_density - scores + _TOLERANCE, "right")
            - 1
        ]
        + 1
    )
    is_wide_enough = ends - positions >= min_width
    return positions[is_wide_enough], ends[is_wide_enough]


def has_dense_range(
    mask: np.ndarray, min_density: float, min_ends: np.ndarray
) -> np.ndarray:
    """Check each row of ``mask`` for a range bounded by True values that meets ``min_density``.

    A half-open range qualifies only if its end is at least ``min_ends[start]``.
    """
    scores = mask.cumsum(axis=1) - min_density * np.arange(mask.shape[1])
    return _has_nonnegative_range(mask, scores + min_density - 1, scores, min_ends)


def has_similar_range(
    first_pos: np.ndarray, last_pos: np.ndarray, threshold: float, min_ends: np.ndarray
) -> np.ndarray:
    """Like ``has_dense_range``, but also count the source shingles between matches.

    Each row gives the first and last position of every shingle in one source. The last position
    is -1 if the source does not contain the shingle.
    """
    mask = last_pos >= 0
    scores = (1 + threshold) * mask.cumsum(axis=1) - threshold * np.arange(
        mask.shape[1]
    )
    return _has_nonnegative_range(
        mask,
        scores - threshold * last_pos + threshold - 1,
        scores - threshold * first_pos,
        min_ends,
    )


def _has_nonnegative_range(
    mask: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    min_ends: np.ndarray,
) -> np.ndarray:
    """Check each row for a long enough range between True values with end score >= start score."""
    suffix_max = np.maximum.accumulate(
        np.where(mask, end_scores, -np.inf)[:, ::-1], axis=1
    )[:, ::-1]
    starts = np.flatnonzero(min_ends <= mask.shape[1])
    gains = suffix_max[:, min_ends[starts] - 1] - start_scores[:, starts]
    return (mask[:, starts] & (gains >= -_TOLERANCE)).any(axis=1)


def chain_matches(
    matches: Iterable[Alignment], threshold: float, min_width: int = 0
) -> list[Alignment]:
    """Return the longest chains of adjacent matches that meet the similarity threshold.

    Chains may overlap, and those narrower than ``min_width`` may be omitted.
    """
    paths: list[list[Alignment]] = []
    for current in sorted(matches, key=lambda match: (match.start, -match.end)):
        if paths and current.end <= paths[-1][-1].end:
            continue
        if not paths or paths[-1][-1].followed_by(current) is None:
            paths.append([])
        paths[-1].append(current)
    wide_paths = (path for path in paths if path[-1].end - path[0].start >= min_width)
    return [chain for path in wide_paths for chain in _longest_chains(path, threshold)]


def _longest_chains(path: list[Alignment], threshold: float) -> Iterator[Alignment]:
    def score(matched: int, query_pos: int, source_pos: int) -> float:
        """Score an endpoint. A chain meets the threshold if its end score >= its start score."""
        return (1 + threshold) * matched - threshold * (query_pos + source_pos)

    prefixes = list(accumulate(path, Alignment.followed_by))
    end_scores = [
        score(prefix.matched, prefix.end, prefix.source_end) for prefix in prefixes
    ]
    max_from_end = list(accumulate(reversed(end_scores), max))
    last_end = 0
    for first, prefix in zip(path, prefixes, strict=True):
        prior_matches = prefix.matched - first.matched
        min_score = score(prior_matches, first.start, first.source_start) - _TOLERANCE
        _, end, _, source_end, matched = prefixes[
            -1 - bisect_left(max_from_end, min_score)
        ]
        if end > last_end:
            last_end = end
            yield Alignment(
                first.start,
                end,
                first.source_start,
                source_end,
                matched - prior_matches,
            )
