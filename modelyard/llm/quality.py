"""A weakly supervised text quality classifier that needs no labelled data.

Heuristic labelling functions vote on every text, a label model weights their votes, and its
posterior labels train a linear scorer on hashed features. The scorer generalises to texts where the
heuristics abstain or disagree, and is the only model used at inference. Only sampled texts are
shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    GOLDEN_GAMMA,
    arrow_structs,
    list_sums,
    run_start_mask,
    mix64,
)
from modelyard.llm.frames import (
    apply_text_udf,
    quoted_col,
    sample_texts,
    settle,
    with_struct_fields,
)
from modelyard.llm.linear import Ftrl, SparseRows, softmax, sparse_column
from modelyard.llm.weak_labels import BAD, GOOD, LabelModel, votes
from modelyard.llm.words import Words

# A word's shape is a bitmask: one bit per character class it contains, and one for a trailing newline.
_LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _SHOUT, _NON_ASCII, _LINE_END = (
    2**n for n in range(8)
)
_BYTES_BY_CHAR_CLASS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _SYMBOL: rb"#$%&*+<=>@[\]^{|}~",
    _STOP: b".?",
    _SHOUT: b"!",
    _NON_ASCII: bytes(range(128, 256)),
    _LINE_END: b"\n",
}
_CHAR_CLASS_FLAGS = sum(
    bit * np.isin(np.arange(256), list(chars))
    for bit, chars in _BYTES_BY_CHAR_CLASS.items()
)
_LETTERS = _LOWER | _UPPER | _NON_ASCII

# Signals available to labellers. All but the first two are fractions of a text's words, bytes or lines.
SIGNALS = (
    "n_words",
    "word_length",
    "letters",
    "symbol_words",
    "letterless_words",
    "capital_words",
    "exclaimed_words",
    "doubled_words",
    "echoed_words",
    "repeated_lines",
    "plain_words",
    "sentence_ends",
)


def default_labellers() -> dict[str, Column]:
    """Return overlapping heuristics over ``SIGNALS`` that need no language-specific word lists."""
    rules = {
        "many_symbols": (BAD, "symbol_words > 0.15"),
        "few_letters": (BAD, "n_words >= 20 AND letters < 0.88"),
        "few_real_words": (BAD, "letterless_words > 0.3"),
        "shouting": (BAD, "n_words >= 5 AND capital_words > 0.4"),
        "exclaiming": (BAD, "n_words >= 5 AND exclaimed_words > 0.2"),
        "stuttering": (BAD, "doubled_words > 0.2"),
        "repeated_phrases": (BAD, "echoed_words > 0.3"),
        "repeated_lines": (BAD, "repeated_lines > 0.4"),
        "odd_word_length": (BAD, "n_words >= 20 AND word_length NOT BETWEEN 3 AND 12"),
        "little_prose": (BAD, "n_words >= 10 AND plain_words < 0.55"),
        "mostly_prose": (GOOD, "plain_words > 0.7"),
        "whole_sentences": (GOOD, "sentence_ends > 0.02 AND plain_words > 0.6"),
        "varied_lettering": (
            GOOD,
            "letters > 0.9 AND echoed_words < 0.1 AND capital_words < 0.2",
        ),
    }
    return {
        name: F.when(F.expr(condition), vote)
        for name, (vote, condition) in rules.items()
    }


@dataclass(frozen=True)
class QualitySettings:
    """Classifier configuration. ``sample_rows`` caps the feature rows collected to fit the scorer."""

    feature_bits: int = 18
    sample_rows: int = 5_000
    min_score: float = 0.5
    optimizer: Ftrl = Ftrl(learning_rate=1.0, smoothing=1.0, l1=0.05)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, as returned by ``fit_quality_model``."""

    settings: QualitySettings
    labels: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``quality_score`` (0 to 1) and ``kept`` columns.

        Each text is scored independently and in full, so duplicate rows get the same score. The
        ``min_score`` threshold is inclusive. A null or blank text scores 0 and is never kept.
        """
        schema = "quality_score double, kept boolean"
        return with_struct_fields(
            docs, apply_text_udf(self._score, schema, quoted_col(text))
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        vectors = _hashed_features(self.settings.feature_bits, texts)
        has_words = np.diff(vectors.bounds) > 0
        scores = softmax(vectors.logits(self.weights))[:, 1] * has_words
        keep_mask = has_words & (scores >= self.settings.min_score)
        return arrow_structs(quality_score=scores, kept=keep_mask)


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    settings: QualitySettings = QualitySettings(),
    text: str = "text",
) -> QualityModel:
    """Estimate labeller accuracies on all texts, then train the scorer on a sample.

    A labeller is an expression over ``text`` and ``SIGNALS`` that returns 1 or -1 to vote, or 0 or
    null to abstain. Texts with no votes are excluded from training; if no text has a vote, every
    non-blank text scores 0.5.
    """
    labellers = labellers or default_labellers()
    texts = docs.select(quoted_col(text).cast("string").alias("text"))
    label_model = LabelModel.fit(_with_signals(texts), labellers)

    bits = settings.feature_bits
    sample_fraction = F.lit(settings.sample_rows / max(label_model.n_rows, 1))
    vector = sparse_column(partial(_hashed_features, bits), F.col("text"))
    sample = _with_signals(sample_texts(texts, sample_fraction, settings.sample_rows))
    # Materialize here: two Python UDF steps in one stage would double the workers each executor keeps.
    sample = settle(sample.select("text", votes(labellers).alias("votes")))
    sample = sample.select(
        F.xxhash64("text").alias("hash"), "votes", vector.alias("vector")
    )
    sample = sample.toArrow().sort_by("hash")

    vote_matrix = np.array(sample["votes"].to_pylist()).reshape(-1, len(labellers))
    prob_good = label_model.chance_good(vote_matrix)
    labelled_indices = np.flatnonzero(vote_matrix.any(axis=1))
    vectors = SparseRows.from_arrow(sample["vector"])
    targets = np.column_stack([1 - prob_good, prob_good])
    return QualityModel(
        settings,
        label_model,
        settings.optimizer.fit(vectors, targets, 2**bits, labelled_indices),
    )


def _with_signals(texts: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in SIGNALS)
    return with_struct_fields(
        texts, apply_text_udf(_compute_signals, schema, F.col("text"))
    )


@dataclass(frozen=True)
class _WordFeatures:
    """Each word's shape, and whether it equals the previous word or starts a repeated trigram."""

    byte_kinds: np.ndarray
    shape: np.ndarray
    doubled: np.ndarray
    echoed: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _WordFeatures:
        byte_flags = _CHAR_CLASS_FLAGS.astype(np.uint8)[words.data]
        trigrams = words.within_text(words.shingles(3))
        order = np.argsort(trigrams)
        is_repeated_trigram = np.ones(len(order), bool)
        is_repeated_trigram[
            np.minimum.reduceat(order, np.flatnonzero(run_start_mask(trigrams[order])))
        ] = False
        equals_previous = ~run_start_mask(words.hashes, words.text_numbers)
        return cls(
            byte_flags,
            np.bitwise_or.reduceat(byte_flags, words.starts),
            equals_previous,
            is_repeated_trigram,
        )

    def has(self, flags: int) -> np.ndarray:
        return self.shape & flags > 0


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    features = _WordFeatures.of(words)
    is_plain = (
        features.has(_LOWER | _NON_ASCII)
        & ~features.has(_SYMBOL | _SHOUT)
        & ~features.echoed
    )
    letter_bytes = list_sums(features.byte_kinds & _LETTERS > 0, words.text_starts)
    n_lines, n_repeated_lines = words.line_counts()

    def mean(per_word: np.ndarray) -> np.ndarray:
        return words.per_text(per_word) / np.maximum(words.counts, 1)

    return arrow_structs(
        n_words=words.counts.astype(float),
        word_length=mean(words.n_chars),
        letters=letter_bytes / np.maximum(words.per_text(words.ends - words.starts), 1),
        symbol_words=mean(features.has(_SYMBOL)),
        letterless_words=mean(~features.has(_LETTERS)),
        capital_words=mean(features.has(_UPPER) & ~features.has(_LOWER)),
        exclaimed_words=mean(features.has(_SHOUT)),
        doubled_words=mean(features.doubled),
        echoed_words=mean(features.echoed),
        repeated_lines=n_repeated_lines / np.maximum(n_lines, 1),
        plain_words=mean(is_plain),
        sentence_ends=mean(is_plain & features.has(_STOP)),
    )


def _hashed_features(bits: int, texts: pa.Array) -> SparseRows:
    """Hash words, shapes, (length, shape) pairs and repetition flags into sparse feature vectors.

    Each value is the square root of the feature's relative frequency in the text.
    """
    words = Words.of(texts)
    features = _WordFeatures.of(words)
    feature_groups = (
        words.hashes,
        features.shape,
        np.minimum(words.n_chars, 20) * 256 + features.shape,
        features.doubled * 2 + features.echoed,
    )
    namespaced = np.stack(
        [
            group.astype(np.uint64) * GOLDEN_GAMMA + n
            for n, group in enumerate(feature_groups)
        ]
    )
    feature_indices = (mix64(namespaced) >> (64 - bits)).astype(np.int64)
    keys, counts = np.unique(
        (words.text_numbers << bits) + feature_indices, return_counts=True
    )
    offsets = np.searchsorted(keys >> bits, np.arange(len(texts) + 1))
    return SparseRows(
        offsets, keys & (2**bits - 1), np.sqrt(counts / words.counts[keys >> bits])
    )
