"""Tests for compact window invariants and for passage deduplication against brute-force search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm import alignment, holders, queries, tallies
from modelyard.llm.alignment import (
    find_all_matches,
    min_gap_costs,
    chain_matches,
    find_dense_ranges,
    has_dense_range,
)
from modelyard.llm.arrays import ranges
from modelyard.llm.excerpts import SHINGLES_PER_PAGE
from modelyard.llm.passages import PassageRule, remove_repeated_passages
from modelyard.llm.windows import compact_windows
from modelyard.sources.workspace import Workspace
from tests.helpers import list_shared_dir
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    split_lowercase_words,
    make_random_words,
    make_documents_from_texts,
    get_ngrams,
    add_conflicting_columns,
    words_of,
)


def assert_complete_and_sound(rows, texts):
    """Assert that all exact 50-word duplicates are removed and every removal is a near-duplicate."""
    words = {doc_id: split_lowercase_words(text) for doc_id, text in texts.items()}
    seen = set()
    assert len(rows) == len(texts)
    for row in sorted(rows, key=lambda row: row.doc_id):
        doc_words = words[row.doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        ngram_hashes = list(map(hash, get_ngrams(doc_words, 50)))
        assert all(
            removed >= {*range(s, s + 50)}
            for s, h in enumerate(ngram_hashes)
            if h in seen
        )
        seen.update(ngram_hashes)
        for passage in row.passages:
            source = words[passage.source_id][passage.source_start : passage.source_end]
            ngrams = Counter(get_ngrams(doc_words[passage.start : passage.end], 5))
            source_ngrams = Counter(get_ngrams(source, 5))
            assert passage.source_id < row.doc_id and passage.end - passage.start >= 50
            assert (
                (ngrams & source_ngrams).total() / (ngrams | source_ngrams).total()
                >= passage.similarity
                >= 0.8
            )
        remaining = [
            word
            for n, word in enumerate(words_of(texts[row.doc_id]))
            if n not in removed
        ]
        assert words_of(row.text) == remaining and row.n_removed_words == len(removed)
        assert removed or row.text == texts[row.doc_id]


def get_removed_word_counts(spark, word_lists):
    texts = [" ".join(words) for words in word_lists]
    rows = (
        remove_repeated_passages(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert_complete_and_sound(rows, dict(enumerate(texts)))
    return [row.n_removed_words for row in rows]


def wrap_passage(passage, index):
    return [
        *make_random_words(index % 40, 1_000 + index),
        f"<{index}",
        *passage,
        f"{index}>",
    ]


@given(st.lists(st.integers(0, 12), max_size=50), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_compact_windows_cover_each_long_passage_with_its_min_hash(hashes, width):
    windows = compact_windows(
        np.array(hashes), np.array([0]), np.array([len(hashes)]), width
    ).T
    for length in range(width, len(hashes) + 1):
        for start, passage in enumerate(get_ngrams(hashes, length)):
            minima = [
                hashes[first]
                for left, first, last, right in windows
                if left <= start <= last and first < start + length <= right
            ]
            assert set(minima) == {min(passage)}
            assert len(minima) == 1 or length > width


def test_minimum_passage_length_is_50_words(spark):
    passages = [
        make_random_words(n_words, n_words)
        for n_words in (49, 50, 51)
        for _ in range(2)
    ]
    texts = [wrap_passage(words, i) for i, words in enumerate(passages)]
    assert get_removed_word_counts(spark, texts) == [0, 0, 0, 50, 0, 51]


def test_removes_entire_near_duplicates_and_keeps_passages_below_threshold(spark):
    passage = make_random_words(180, 0)
    replaced = [
        f"new{n}" if n in (45, 90, 135) else word for n, word in enumerate(passage)
    ]
    shifted = [
        *passage[:45],
        "Extra",
        *passage[45:90],
        *passage[91:135],
        "more",
        *passage[135:],
    ]
    below_threshold = [
        f"other{n}" if n % 15 == 7 else word for n, word in enumerate(passage)
    ]
    capitalized = [word.capitalize() for word in passage]
    variants = [passage, replaced, shifted, below_threshold, capitalized]
    texts = [wrap_passage(words, i) for i, words in enumerate(variants)]
    assert get_removed_word_counts(spark, texts) == [0, 180, 181, 0, 180]


def test_finds_frequent_passage_despite_earlier_partial_matches(spark, as_if_large):
    passage = make_random_words(52, 0)
    variants = [passage[start : start + 49] for start in range(4)] + [passage] * 150
    texts = [wrap_passage(words, i) for i, words in enumerate(variants)]
    assert get_removed_word_counts(spark, texts) == [0] * 5 + [52] * 149


def replace_words(passage, positions, prefix):
    return [
        f"{prefix}-{n}" if n in positions else word for n, word in enumerate(passage)
    ]


def count_repeated_words(words, earlier_variants):
    """Count duplicated words by comparing every range with every earlier variant of the same length."""
    removed = set()
    for variant in earlier_variants:
        is_match = [
            a == b
            for a, b in zip(get_ngrams(words, 5), get_ngrams(variant, 5), strict=True)
        ]
        for (i, first), (j, last) in combinations(
            enumerate(np.flatnonzero(is_match).tolist()), 2
        ):
            matched, size = j - i + 1, last - first + 1
            if size >= 46 and matched / (2 * size - matched) >= 0.8:
                removed.update(range(first, last + 5))
    return len(removed)


def test_finds_near_duplicate_despite_earlier_partial_matches(spark, either_size):
    variants = []
    for seed in range(10):
        passage = make_random_words(60, seed)
        variants += [passage[start : start + 49] for start in range(12)]
        variants += [passage, replace_words(passage, [30], "new")]
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert removed == ([0] * 13 + [60]) * 10


def test_clusters_of_edited_copies_match_brute_force(spark):
    variants, expected = [], []
    for seed in range(8):
        passage, rng = make_random_words(70, seed), random.Random(seed)
        edit_counts = [6] * 12 + [rng.randint(0, 3) for _ in range(15)]
        cluster = [
            replace_words(passage, rng.sample(range(70), k), n)
            for n, k in enumerate(edit_counts)
        ]
        variants += cluster
        expected += [
            count_repeated_words(words, cluster[:n]) for n, words in enumerate(cluster)
        ]
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert sum(removed) == sum(expected) > 0 and removed == expected


def test_full_candidate_search_cleans_up_intermediate_files(spark):
    passage = make_random_words(60, 0)
    variants = [passage[start : start + 49] for start in range(12)]
    variants += [passage, replace_words(passage, [30], "new")]
    entries_before = list_shared_dir(spark)
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert removed == [0] * 13 + [60]
    assert len(list_shared_dir(spark) - entries_before) <= 1


@given(st.lists(st.booleans(), min_size=1, max_size=30), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_has_dense_range_matches_find_dense_ranges_per_row(flags, width):
    masks = np.array([flags, np.logical_not(flags)])
    expected = [
        len(find_dense_ranges(np.flatnonzero(row), 0.8, width)[0]) > 0 for row in masks
    ]
    assert (
        has_dense_range(masks, 0.8, np.arange(len(flags)) + width).tolist() == expected
    )


def test_gap_cost_pruning_has_no_false_negatives():
    rng, n_passages = random.Random(0), 0
    for _ in range(3_000):
        size, vocab_size = rng.randint(1, 5), rng.choice([2, 3, 6, 50])
        threshold = rng.choice([0.5, 0.65, 0.8])
        target_words = rng.choices(range(vocab_size), k=50)
        source_words = list(target_words)
        for pos in rng.sample(range(40), rng.randint(1, 4)):
            inserted = rng.choices(range(vocab_size), k=rng.randint(0, 1))
            source_words[pos : pos + rng.randint(0, 5)] = inserted
        target, source = (
            np.array(
                [hash(tuple(words[n : n + size])) for n in range(len(words) - size + 1)]
            )
            for words in (target_words, source_words)
        )
        in_other_docs = np.array([rng.random() < 0.1 for _ in target])
        positions = np.flatnonzero(np.isin(target, source) | in_other_docs)
        costs = min_gap_costs(positions, np.array(target_words), size - 1, threshold)
        ends = dict(
            zip(*find_dense_ranges(positions, threshold, 1, costs), strict=True)
        )
        for passage in chain_matches(find_all_matches(target, source), threshold):
            assert ends[passage.start] >= passage.end
            n_passages += 1
    assert n_passages > 3_000


def test_combinations_of_common_lines_skip_pairwise_comparison(spark, monkeypatch):
    lines = [make_random_words(22, seed) for seed in range(13)]
    line_orders = [
        (n, n + step, n + 2 * step) for n in range(13) for step in range(1, 13)
    ]
    variants = [
        [*lines[a % 13], f"first-{n}", *lines[b % 13], f"second-{n}", *lines[c % 13]]
        for n, (a, b, c) in enumerate(line_orders)
    ]
    calls, original_requests = [], holders._requests
    monkeypatch.setattr(
        holders, "_requests", lambda *args: calls.append(1) or original_requests(*args)
    )
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert not any(removed) and not calls


def test_later_documents_do_not_trigger_extra_search_rounds(spark, monkeypatch):
    passage = make_random_words(200, 0)
    variants = [passage[start : start + 49] for start in range(0, 152, 15)]
    variants += [passage, *(replace_words(passage, [20 + 2 * n], n) for n in range(80))]
    calls, original_requests = [], holders._requests
    monkeypatch.setattr(
        holders, "_requests", lambda *args: calls.append(1) or original_requests(*args)
    )
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert removed == [0] * 12 + [200] * 80 and len(calls) == 1


def shingles_of(words, size=5):
    return np.array([hash(ngram) for ngram in get_ngrams(words, size)])


def test_window_tree_is_built_from_subset_of_hashes(monkeypatch):
    read_counts = []

    def ranges_spy(starts, sizes):
        read_counts.append(sizes.sum())
        return ranges(starts, sizes)

    monkeypatch.setattr("modelyard.llm.windows.ranges", ranges_spy)
    hashes = np.random.default_rng(0).integers(2**63, size=10_000)
    assert compact_windows(hashes, np.array([0]), np.array([10_000]), 46).size
    assert sum(read_counts) < 10_000


def test_prefilter_skips_candidates_edited_below_threshold():
    passage = make_random_words(52, 0)
    variants = [replace_words(passage, [25], n) for n in range(20)] + [
        passage[:25] + passage[26:]
    ]
    shingles = holders._TileShingles(pa.array(list(map(shingles_of, variants))))
    assert shingles.may_cut(0, np.arange(1, 21), 0.82, np.arange(48) + 46) == [20]


def test_prefilter_has_no_false_negatives():
    rng, n_verified = random.Random(0), 0
    for _ in range(2_000):
        size = rng.randint(1, 5)
        vocab_size = rng.choice([2, 3, 6, 50])
        threshold, width = rng.choice([0.5, 0.65, 0.8]), rng.randint(10, 45)
        target_words = rng.choices(range(vocab_size), k=50)
        source_words = list(target_words)
        for pos in rng.sample(range(40), rng.randint(1, 4)):
            inserted = rng.choices(range(vocab_size), k=rng.randint(0, 3))
            source_words[pos : pos + rng.randint(0, 3)] = inserted
        target, source = shingles_of(target_words, size), shingles_of(
            source_words, size
        )
        if any(
            end - start >= width
            for start, end, *_ in chain_matches(
                find_all_matches(target, source), threshold
            )
        ):
            shingles = holders._TileShingles(pa.array([target, source]))
            assert shingles.may_cut(
                0, np.array([1]), threshold, np.arange(len(target)) + width
            ) == [1]
            n_verified += 1
    assert n_verified > 500


def test_duplicate_with_few_candidates_uses_few_probe_shingles():
    match_counts = np.full(200, 3)
    words = np.arange(204)
    uncut = np.arange(205)
    assert (
        0
        < len(
            holders._select_rarest_shingles(
                PassageRule(), match_counts, 0, words, uncut
            )
        )
        <= 200 / 3 + 1
    )


def test_large_cluster_is_compared_without_materializing_all_pairs(spark):
    shingles = shingles_of(make_random_words(60, 0)).tolist()
    segments_df = spark.range(200).selectExpr("id AS doc_id", "0L AS origin")
    segments_df = segments_df.withColumn("shingles", F.lit(shingles))
    empty_ranges = F.array().cast(holders.RANGES_SCHEMA)
    probes_df = segments_df.withColumns(
        {"cut": empty_ranges, "probes": F.slice("shingles", 1, 1)}
    )
    ranked_df = segments_df.selectExpr(
        "doc_id", "origin", "shingles[0] AS key", "doc_id + 1 AS rank"
    )
    batch = holders._batch(ranked_df, 0, 256)
    with Workspace(spark) as workspace:
        requests_df = holders._requests(probes_df, batch, 256, workspace)
        members_df = workspace.store(
            holders._build_tile_members(requests_df, probes_df, batch)
        )
        matches_df = holders._compare_segments(
            members_df, segments_df, PassageRule()
        ).select("doc_id", "source")
        assert (requests_df.count(), members_df.count()) == (199, 200)
        assert sorted(matches_df.collect()) == [(n, 0) for n in range(1, 200)]


def test_shared_shingle_counts_match_naive_count(spark, monkeypatch):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    rows = [(n // 2, n % 2, rng.choices(keys, k=20), n) for n in range(30)]
    counts = Counter(key for row in rows for key in row[2])
    first_doc_ids = {key: row[0] for row in reversed(rows) for key in row[2]}
    occurrences = [
        (*row[:2], pos, key) for row in rows for pos, key in enumerate(row[2])
    ]
    lookup_keys = [key for key in keys[:50] if counts[key] > 1]
    schema = "doc_id long, origin long, shingles array<long>"
    monkeypatch.setattr(tallies, "CHUNK_SHINGLES", 100)
    with Workspace(spark) as workspace:
        shared = tallies.SharedShingles(
            spark.createDataFrame(rows, f"{schema}, serial long"), workspace
        )
        counted = shared.map_counted(
            lambda rows: rows, f"{schema}, shared {holders._SHARED_SHINGLES_SCHEMA}"
        )
        counted = counted.selectExpr("doc_id", "origin", "inline(shared)").collect()
        postings = shared.holders_of(
            spark.createDataFrame(zip(lookup_keys), "key long")
        ).collect()
    assert sorted(counted) == [
        (*loc, counts[key] - 1)
        for *loc, key in occurrences
        if first_doc_ids[key] < loc[0]
    ]
    assert sorted(postings) == sorted(
        {(*loc, key) for *loc, _, key in occurrences if key in lookup_keys}
    )


@given(*[st.lists(st.integers(0, 5), min_size=1, max_size=30).map(np.array)] * 2)
@settings(deadline=None, database=None)
def test_pairwise_and_periodic_matching_agree(target, source):
    assert find_all_matches(target, source) == alignment._find_periodic_matches(
        target, source
    )


def test_removes_only_repeated_text_when_doc_ids_collide(spark):
    passage, other = (" ".join(make_random_words(60, seed)) for seed in range(2))
    rows = [(0, passage), (1, passage), (1, other)]
    result = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        (0, passage),
        (1, ""),
        (1, other),
    ]


def test_edit_length_is_limited_only_by_similarity_threshold(spark):
    variants = []
    for seed, n_inserted in enumerate((11, 14, 15)):
        passage = make_random_words(98, seed)
        variants += [
            passage,
            [*passage[:49], *make_random_words(n_inserted, 9 + seed), *passage[49:]],
        ]
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert removed == [0, 109, 0, 112, 0, 0]


def test_recall_of_near_duplicates_just_above_threshold(spark):
    variants = []
    for seed in range(200):
        passage, edit_positions = make_random_words(100, seed), random.Random(
            seed
        ).sample(range(5, 95), 2)
        variants += [
            passage,
            [f"new{n}" if n in edit_positions else w for n, w in enumerate(passage)],
        ]
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert not any(removed[0::2]) and removed[1::2].count(100) >= 190


def test_removes_quotations_spanning_page_boundaries(spark, as_if_large):
    long_doc = make_random_words(20 * SHINGLES_PER_PAGE + 4, 0)
    quotations = [long_doc[n * (SHINGLES_PER_PAGE - 5) :][:50] for n in range(12)]
    quotations += [
        long_doc[14 * SHINGLES_PER_PAGE : 17 * SHINGLES_PER_PAGE + 5],
        long_doc[-50:],
    ]
    texts = [long_doc, *(wrap_passage(words, i) for i, words in enumerate(quotations))]
    assert get_removed_word_counts(spark, texts) == [0, *map(len, quotations)]


def test_deduplicates_periodic_texts(spark):
    phrase = make_random_words(7, 0)
    variants = [["same"] * 60, ["same"] * 300, phrase * 9, phrase[3:] + phrase * 30]
    removed = get_removed_word_counts(
        spark, [wrap_passage(words, i) for i, words in enumerate(variants)]
    )
    assert removed[0] == removed[2] == 0 and removed[1] >= 300 and removed[3] >= 214


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    rows = remove_repeated_passages(
        add_conflicting_columns(odd_docs, "passages", "key", "_repeats")
    ).collect()
    expected = Counter(
        (row[0], "" if row[0] == 5 else row[1]) for row in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert all(row.n_removed_words == 80 * (row.doc_id == 5) for row in rows)
    assert all(row.key == row["_repeats"] == "mine" for row in rows)
    assert remove_repeated_passages(no_docs).collect() == []


def test_sample_corpus_deduplication_is_complete_and_sound(spark, data_dir, corpus):
    rows = queries.passage_dedup(spark, data_dir).collect()
    assert_complete_and_sound(rows, corpus.text.to_dict())
