"""Text tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# GPT-2 style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE slows down sharply on very long words, so texts are encoded in segments. Splitting before a
# word's leading space does not change the tokens; a hard split is forced only when there is no
# such space within 4,000 characters.
_SEGMENT = re.compile(r".{1,4000}(?= \S|\Z)|.{4000}", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that is serialized with the query, so executors need no vocabulary file.

    The ``end_of_text`` token is appended to every text, except null or empty ones, which produce
    no tokens.
    """

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a BPE ranks file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """The end-of-text token ID, one above the highest ID in the vocabulary."""
        return max(self.ranks.values()) + 1

    def count(self, text: Column) -> Column:
        """Return the token count of each text."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in self._encode(batches):
                yield pa.array(map(len, batch), pa.int64())

        return F.arrow_udf(count_tokens, "long")(text.cast("string"))

    def ids(self, text: Column) -> Column:
        """Return the token IDs of each text."""

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in self._encode(batches):
                yield pa.array(
                    [ids.astype(np.int32) for ids in batch], pa.list_(pa.int32())
                )

        return F.arrow_udf(tokenize, "array<int>")(text.cast("string"))

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        eot_token = np.array([self.end_of_text], np.uint32)

        def encode(text: pa.Scalar) -> np.ndarray:
            parts = [
                encoding.encode_to_numpy(s)
                for s in _SEGMENT.findall(text.as_py() or "")
            ]
            return np.concatenate([*parts, eot_token]) if parts else eot_token[:0]

        return (map(encode, batch) for batch in batches)
