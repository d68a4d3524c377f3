"""Test vectorized tokenization and shingling against a per-text reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.words import Words, text_chunks
from tests.llm.texts import words_of

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "\x00",
    " ",
    "\U0001f600",
    "abcdefgh",
    " ",
    "\n",
    "\x0b",
    "\x1c",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


def is_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    words_by_text = [words_of(text) for text in texts]
    words = [word for text_words in words_by_text for word in text_words]
    shingles = [
        tuple(text_words[start : start + 3])
        for text_words in words_by_text
        for start in range(len(text_words))
    ]
    assert tokenized.counts.tolist() == [
        len(text_words) for text_words in words_by_text
    ]
    assert tokenized.n_chars.tolist() == [len(word) for word in words]
    assert is_one_to_one(words, tokenized.hashes.tolist())
    assert is_one_to_one(shingles, tokenized.shingles(3).tolist())


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * 6, None, "x" * 50, "x", "x" * 9])
    assert text_chunks(texts, 10) == [slice(0, 3), slice(3, 5)]
