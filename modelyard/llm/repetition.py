"""Repetition quality filters, computed with a word-level suffix array.

Adjacent suffixes that share a prefix form longest common prefix (LCP) intervals. An interval
whose suffixes are not all preceded by the same word is a maximal repeat: it occurs at least twice
and cannot be extended in either direction. The rules limit the fraction of a text covered by such
repeats, and the length of the longest one. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm.arrays import (
    arrow_lists,
    arrow_structs,
    run_end_mask,
    list_sums,
    run_start_mask,
    overlap_counts,
    find_true_runs,
)
from modelyard.llm.frames import apply_text_udf, quoted_col, with_struct_fields
from modelyard.llm.words import Words

# Minimum length of a repeat that counts towards ``n_repeat_words``.
PHRASE_WORDS = 3
# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_maximal_repeats long, longest_repeat long, covered_fraction double,
    repeat_spans array<struct<start: long, end: long>>, too_repetitive boolean
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Per-text repetition thresholds. Repeats shorter than ``min_repeat_words`` are ignored."""

    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 100

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("a repeat has at least one word")


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics for each text, overwriting any columns with the same names.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside any repeat of three or more words.
    - ``n_maximal_repeats``, ``longest_repeat`` (in words): over repeats of at least
      ``min_repeat_words``.
    - ``repeat_spans``: the union of their occurrences, as half-open ranges of word positions.
    - ``covered_fraction``: the fraction of ``word_chars`` inside those spans.
    - ``too_repetitive``: whether a threshold is strictly exceeded.

    Matching is case-sensitive, and occurrences may overlap. Rows are evaluated independently,
    including duplicates. Null or blank texts score 0 on every metric and pass. Long texts are not
    truncated.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_metrics, rules), _METRICS_SCHEMA, quoted_col(text_col)
        ),
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be unique. Uses prefix doubling and re-sorts only the suffixes that are
    still tied, so typical prose finishes in two or three iterations.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, ranks = np.empty(size, np.int32), []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & run_end_mask(is_run_start))]
        keys = (
            rank[order[tied]].astype(np.int64) * size
            + rank[order[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank.copy())

    match_idx = np.flatnonzero(~run_start_mask(symbols[order]))
    prev_pos = order[match_idx - 1]
    curr_pos = order[match_idx]
    for level in reversed(range(len(ranks))):
        step = (ranks[level][prev_pos] == ranks[level][curr_pos]) * 2**level
        prev_pos = prev_pos + step
        curr_pos = curr_pos + step
    lcp = np.zeros(size, np.int64)
    lcp[match_idx] = curr_pos - order[match_idx]
    return order, lcp


def maximal_repeats(symbols: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Return the start, length and repeat ID of each occurrence of a maximal repeat.

    An occurrence that is a prefix of a longer returned one may be omitted. This keeps the output
    size linear in the input without changing the union of the spans.
    """
    order, lcp = suffix_array(symbols)
    meets_min = lcp >= min_length
    in_repeat = meets_min | np.roll(meets_min, -1)
    suffixes = order[in_repeat]
    depth = np.append((lcp * meets_min)[in_repeat], 0)
    lcp_idx = np.flatnonzero(depth)
    first = _previous_smaller(depth, lcp_idx)
    end = len(suffixes) - _previous_smaller(depth[::-1], len(suffixes) - lcp_idx)
    left_changes = np.cumsum(run_start_mask(symbols[suffixes - 1]))
    is_maximal = left_changes[end - 1] > left_changes[first]
    lcp_idx = lcp_idx[is_maximal]
    interval_ids = (first * len(depth) + end)[is_maximal]
    starts = np.concatenate([suffixes[lcp_idx - 1], suffixes[lcp_idx]])
    return starts, np.tile(depth[lcp_idx], 2), np.tile(interval_ids, 2)


def _previous_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each of ``indices``.

    The values at ``indices`` must be positive, and ``values[0]`` must be 0.
    """
    minima = [values]
    while minima[-1].any():
        minima.append(
            np.minimum(minima[-1], np.roll(minima[-1], 2 ** (len(minima) - 1)))
        )
    query_values = values[indices]
    for level in reversed(range(len(minima) - 1)):
        indices = indices - (minima[level][indices] >= query_values) * 2**level
    return indices


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_ids = np.arange(len(texts) + 1)
    # One suffix array covers the batch: each text has its own hash salt and end sentinel.
    symbols = np.insert(
        words.within_text(words.hashes), words.bounds[1:], text_ids[:-1]
    )
    offsets = words.bounds + text_ids
    word_pos = np.arange(len(words.starts)) + words.text_numbers
    starts, lengths, repeat_ids = maximal_repeats(
        symbols, min(PHRASE_WORDS, rules.min_repeat_words)
    )

    def coverage_mask(selected: np.ndarray) -> np.ndarray:
        return (
            overlap_counts(starts[selected], (starts + lengths)[selected], len(symbols))
            > 0
        )

    def to_text_ids(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, "right") - 1

    eligible_idx = np.flatnonzero(lengths >= rules.min_repeat_words)
    unique_idx = eligible_idx[np.unique(repeat_ids[eligible_idx], return_index=True)[1]]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, to_text_ids(starts[unique_idx]), lengths[unique_idx])

    is_covered = coverage_mask(eligible_idx)
    span_starts, span_ends = find_true_runs(is_covered)
    base_offsets = offsets[to_text_ids(span_starts)]
    spans = arrow_structs(
        start=span_starts - base_offsets, end=span_ends - base_offsets
    )
    word_chars = words.per_text(words.n_chars)
    fraction = words.per_text(words.n_chars * is_covered[word_pos]) / np.maximum(
        word_chars, 1
    )
    return arrow_structs(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=list_sums(
            np.isin(np.arange(256), list(SYMBOLS))[words.data], words.text_starts
        ),
        n_dup_lines=words.line_counts()[1],
        n_repeat_words=list_sums(coverage_mask(lengths >= PHRASE_WORDS), offsets),
        n_maximal_repeats=np.bincount(
            to_text_ids(starts[unique_idx]), minlength=len(texts)
        ),
        longest_repeat=longest,
        covered_fraction=fraction,
        repeat_spans=arrow_lists(np.searchsorted(span_starts, offsets), spans),
        too_repetitive=(fraction > rules.max_covered_fraction)
        | (longest > rules.max_repeat_words),
    )
