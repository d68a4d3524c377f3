"""Test suffix-array repetition metrics against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import queries
from modelyard.llm.repetition import RepetitionRules, measure_repetition, suffix_array
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_random_words,
    make_documents_from_texts,
    get_ngrams,
    add_conflicting_columns,
    words_of,
)


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def find_maximal_repeats(words, min_length):
    """Map each maximal repeat of at least `min_length` words to its start positions.

    A repeat is maximal if both the preceding and the following word vary across its occurrences.
    """
    padded = ["^", *words, "$"]
    starts_by_ngram = defaultdict(list)
    for length in range(min_length, len(words)):
        for start, ngram in enumerate(get_ngrams(words, length)):
            starts_by_ngram[ngram].append(start)
    return {
        ngram: starts
        for ngram, starts in starts_by_ngram.items()
        if len({padded[s] for s in starts}) > 1
        and len({padded[s + len(ngram) + 1] for s in starts}) > 1
    }


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None, database=None)
def test_suffix_array_order_and_lcp_lengths(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols, np.uint64))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for a, b, length in zip(order[:-1], order[1:], lcp[1:], strict=True):
        assert symbols[a : a + length] == symbols[b : b + length]
        assert symbols[a + length] != symbols[b + length]


@pytest.mark.parametrize("min_length", [2, 5])
def test_maximal_repeats_match_brute_force(spark, min_length):
    rng = random.Random(0)
    vocabulary = ["a ", "bb ", "é#\n", "A\t"]
    texts = [
        "".join(rng.choices(vocabulary[: rng.randint(1, 4)], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    for row in measure_repetition(
        make_documents_from_texts(spark, texts), RepetitionRules(min_length)
    ).collect():
        words = words_of(row.text)
        repeats = find_maximal_repeats(words, min_length)
        covered = {
            s + i
            for ngram, starts in repeats.items()
            for s in starts
            for i in range(len(ngram))
        }
        assert compute_base_metrics(row.text).items() <= row.asDict().items()
        assert row.n_maximal_repeats == len(repeats)
        assert row.longest_repeat == max(map(len, repeats), default=0)
        assert [
            position for span in row.repeat_spans for position in range(*span)
        ] == sorted(covered)
        assert row.covered_fraction == sum(len(words[p]) for p in covered) / max(
            row.word_chars, 1
        )


def test_flags_documents_only_when_either_threshold_is_exceeded(spark):
    def make_text_with_repeat(n_repeated, n_unique):
        repeated = [f"r{i:04}" for i in range(n_repeated)]
        return " ".join([*repeated, *(f"o{i:04}" for i in range(n_unique)), *repeated])

    texts = [
        make_text_with_repeat(100, 2_000),
        make_text_with_repeat(101, 2_000),
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
    ]
    rows = measure_repetition(
        make_documents_from_texts(spark, [*texts, " ".join(make_random_words(99, 0))])
    ).collect()
    assert [row.too_repetitive for row in rows] == [False, True, False, True, False]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    rows = measure_repetition(
        add_conflicting_columns(odd_docs, "n_words", "_fields")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert compute_base_metrics(row.text).items() <= row.asDict().items()
        assert row["_fields"] == row["a.b"] == "mine"
        assert row.too_repetitive == (row.doc_id == 9)
    assert measure_repetition(no_docs).collect() == []


def test_repetition_rules_on_sample_corpus(spark, data_dir, corpus, quality_labels):
    result = queries.repetition_rules(spark, data_dir).toPandas().set_index("doc_id")
    for doc_id, text in corpus.text.items():
        expected = compute_base_metrics(text)
        row = result.loc[doc_id]
        should_fail = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert expected.items() <= row.to_dict().items()
        assert row.base_failed == should_fail and not (should_fail and row.kept)
    high_quality = result.loc[quality_labels.index[quality_labels == 1]]
    assert high_quality[~high_quality.base_failed].kept.mean() > 0.99
