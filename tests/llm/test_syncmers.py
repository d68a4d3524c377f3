"""Test closed syncmers against a brute-force reference and check shared-passage guarantees."""

import pytest
from pyspark.sql import functions as F

from modelyard.llm import syncmers
from modelyard.runtime import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_random_words,
    make_documents_from_texts,
    get_ngrams,
    add_conflicting_columns,
)


def compare_pairs(spark, pairs):
    texts = [(" ".join(a), " ".join(b)) for a, b in pairs]
    df = create_literal_df(spark, texts, "a string, b string")
    df = df.select(*(syncmers.fingerprint(F.col(name)) for name in "ab")).toDF("x", "y")
    df = df.select(
        syncmers.fingerprint_similarity(df.x, df.y), syncmers.match_anchors(df.x, df.y)
    )
    return df.collect()


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 1)])
def test_anchors_match_brute_force(spark, k, s):
    words = make_random_words(300, 0) + ["tie"] * 12 + make_random_words(40, 0)
    smers_df = create_literal_df(
        spark, get_ngrams(words, s), ", ".join(f"w{n} string" for n in range(s))
    )
    hashes = [
        row[0]
        for row in smers_df.select(
            F.xxhash64(*map(F.xxhash64, smers_df.columns))
        ).collect()
    ]
    first_positions = {}
    for start, (kmer, smer_hashes) in enumerate(
        zip(get_ngrams(words, k), get_ngrams(hashes, k - s + 1))
    ):
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            first_positions.setdefault(kmer, start)
    df = syncmers.with_fingerprints(
        make_documents_from_texts(spark, [" ".join(words)]), k, s
    )
    positions = df.select(F.transform("fingerprint", syncmers.anchor_position)).first()[
        0
    ]
    assert sorted(positions) == sorted(first_positions.values())


def test_seven_word_shared_passage_always_matches_at_correct_offset(spark):
    pairs = [
        (make_random_words(n, 1) + passage, make_random_words(30, 2) + passage)
        for n, passage in enumerate(make_random_words(7, seed) for seed in range(9, 69))
    ]
    for n, (_, matches) in enumerate(compare_pairs(spark, pairs)):
        assert matches and all(right - left == 30 - n for left, right in matches)


def test_similarity_reflects_overlap_and_word_order(spark):
    words = make_random_words(2_000, 1)
    other_words = make_random_words(2_000, 2)
    reordered = [
        word for start in range(1_990, -1, -10) for word in words[start : start + 10]
    ]
    variants = [words, words[:1_500] + other_words[:500], reordered, other_words]
    identical, edited, shuffled, unrelated = (
        r[0] for r in compare_pairs(spark, [(words, v) for v in variants])
    )
    assert (identical, unrelated) == (1, 0)
    assert edited == pytest.approx(0.6, abs=0.05)
    assert 0 < shuffled < 0.3


def test_text_without_spaces_has_anchors(spark):
    text = "".join(chr(0x4E00 + 7 * i) for i in range(400))
    assert compare_pairs(spark, [([text], [text[:300]])])[0][0] == pytest.approx(
        0.75, abs=0.08
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    df = syncmers.with_fingerprints(
        add_conflicting_columns(odd_docs, "fingerprint", "x")
    )
    fingerprint_col = F.col("fingerprint")
    result = df.select(
        "doc_id",
        syncmers.fingerprint_to_hex(fingerprint_col),
        syncmers.fingerprint_similarity(fingerprint_col, fingerprint_col),
    ).collect()
    hex_by_id = {doc_id: fingerprint_hex for doc_id, fingerprint_hex, _ in result}
    assert [row[2] for row in result] == [1] * len(EDGE_CASE_ROWS)
    assert hex_by_id[1] == hex_by_id[2] == hex_by_id[3] and hex_by_id[4] == hex_by_id[5]
    assert len(set(hex_by_id.values())) == len(hex_by_id) - 3
    assert syncmers.with_fingerprints(no_docs).collect() == []
