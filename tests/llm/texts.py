"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from modelyard.runtime import create_literal_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "su",
    "ta",
    "vo",
    "wen",
    "yel",
    "zor",
    "né",
    "bru",
)


def make_random_words(n_words, seed):
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_prose(n_words, seed):
    """Generate random text with a full stop after every tenth word."""
    words = make_random_words(n_words, seed)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").encode().lower().decode())


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


# (doc_id, text, lang, source): nulls in every column, blank and very long texts, a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c\n", "en", None),
    (4, make_prose(80, 4), "en", "a"),
    (4, make_prose(80, 4), "en", "a"),
    (5, make_prose(80, 4), "en", None),
    (None, make_prose(70, 6), "de", "b"),
    (7, make_prose(60_000, 7), "de", "b"),
    (8, "x" * 100_000, None, "b"),
    (9, "again " * 5_000, "en", "c"),
    (-(2**62), "\U0001f600 \x00 12   ", "fr", "c"),
    (2**62, "Été", "fr", ""),
]


def make_documents_df(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )


def make_documents_from_texts(spark, texts):
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})
