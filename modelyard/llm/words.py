"""Vectorized word splitting and hashing for batches of texts.

A word is a maximal sequence of characters other than ASCII whitespace (space, tab, and line and
page breaks). A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    chunk_slices,
    list_sums,
    parent_indices,
    ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tasks process this many bytes at a time, so memory usage scales only with the longest text.
CHUNK_BYTES = 1 << 20

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Return the word count as a column expression."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a text column into slices of about ``n_bytes``, keeping each text intact."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, stored in ``data`` as newline-padded UTF-8."""

    texts: list[bytes]
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, fold_case: bool = False) -> Words:
        """Split texts into words. ``fold_case`` lowercases A-Z in ``data`` but not in ``texts``."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that eight-byte reads of the last word stay in bounds.
        joined = b"\n".join([b"", *texts, b"\n" * 7])
        data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            texts, data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of the hashes of its eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._hash_pieces(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * ranges(np.ones_like(long_idx), n_extra)
        extra_hashes = self._hash_pieces(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += list_sums(extra_hashes, sizes_to_offsets(n_extra))
        return hashes

    @cached_property
    def n_chars(self) -> np.ndarray:
        """The number of code points in each word."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        word_idx = np.searchsorted(self.starts, continuations, "right") - 1
        return (
            self.ends - self.starts - np.bincount(word_idx, minlength=len(self.starts))
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        n_words = len(self.hashes)
        positions = np.arange(n_words) + (width - 1) * self.text_numbers
        size = n_words + (width - 1) * len(self.texts)
        padded = np.zeros(size + width, np.uint64)
        padded[positions] = self.hashes
        shingle_hashes = padded[:size].copy()
        for offset in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += padded[offset : size + offset]
        return mix64(shingle_hashes[positions])

    def places(
        self, text_ids: np.ndarray, start: np.ndarray, end: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return list offsets and indices of the words in each range that start a full shingle."""
        sizes = np.maximum(
            np.minimum(end, self.counts[text_ids] - width + 1) - start, 0
        )
        return sizes_to_offsets(sizes), ranges(self.bounds[text_ids] + start, sizes)

    def within_text(self, hashes: np.ndarray) -> np.ndarray:
        """Salt per-word hashes with the text index so they only match within the same text."""
        return hashes + mix64(self.text_numbers.astype(np.uint64))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return list_sums(values, self.bounds)

    def line_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
        text_lines = [
            [line for line in text.split(b"\n") if line.strip()] for text in self.texts
        ]
        n_lines = np.array([len(lines) for lines in text_lines], np.int64)
        return n_lines, n_lines - np.array(
            [len(set(lines)) for lines in text_lines], np.int64
        )

    def _hash_pieces(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = strided_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA)
