"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import blocks, postings, queries
from modelyard.llm.arrays import sizes_to_offsets
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join
from modelyard.llm.overlaps import SortedSets, filter_similar_pairs
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import (
    split_lowercase_words,
    make_random_words,
    make_documents_from_texts,
    get_ngrams,
    add_conflicting_columns,
)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(texts, width, percent):
    words = {doc_id: split_lowercase_words(text) for doc_id, text in texts.items()}
    sets = {
        i: set(get_ngrams(doc_words, min(width, len(doc_words)))) - {()}
        for i, doc_words in words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    labels = find_connected_components(sets, edges)
    return [
        (i, len(sets[i]), labels[i], sum(i in edge for edge in edges))
        for i in sorted(sets)
    ]


def make_near_duplicate_texts(seed):
    """Generate lightly edited copies of a few base texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        make_random_words(n_words, n_words)
        for n_words in (2, 7, 30, 60, 90, 90, 90, 150)
    ]
    for i in range(400):
        words = list(rng.choice(texts[:8] if i % 2 else texts))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = make_random_words(rng.randint(0, 2), -i)
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n "]).join(words).capitalize() for words in texts]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.integers(0, 2)),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_filter_similar_pairs_matches_brute_force(samples, threshold):
    sets = [sorted(tokens) for tokens, _ in samples]
    sizes = [
        min(len(tokens) + n_unique, int(len(tokens) / threshold))
        for tokens, n_unique in samples
    ]
    packed = SortedSets(
        np.array(sizes), sizes_to_offsets(list(map(len, sets))), np.concatenate(sets)
    )
    x, y = filter_similar_pairs(packed, *np.triu_indices(len(sets), 1), threshold)
    overlaps = {
        (a, b): len({*sets[a]} & {*sets[b]})
        for a, b in combinations(range(len(sets)), 2)
    }
    unions = {
        (a, b): sizes[a] + sizes[b] - overlap for (a, b), overlap in overlaps.items()
    }
    expected = [
        pair
        for pair, overlap in overlaps.items()
        if overlap >= threshold * unions[pair]
    ]
    assert list(zip(x.tolist(), y.tolist(), strict=True)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, True), (5, 80, False)]
)
def test_large_clusters_in_small_blocks_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent, count_links
):
    monkeypatch.setattr(blocks, "BLOCK_SETS", 6)
    monkeypatch.setattr(postings, "BUCKET_POSTINGS", 3_000)
    texts = make_near_duplicate_texts(width)
    result = jaccard_join(
        make_documents_from_texts(spark, texts),
        Similarity(width, percent / 100),
        count_links,
    )
    expected = brute_force_clusters(dict(enumerate(texts)), width, percent)
    assert collect_sorted_tuples(result) == [row[: 3 + count_links] for row in expected]


@pytest.mark.parametrize("count_links", [True, False])
def test_verification_scales_linearly_on_near_duplicate_cluster(
    spark, monkeypatch, count_links
):
    words = make_random_words(200, 0)
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(3_000)
    ]
    pair_counts = []
    original_verify = blocks._verified

    def verify_spy(contents, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_verify(contents, pairs, threshold)

    monkeypatch.setattr(blocks, "BLOCK_SETS", 10)
    monkeypatch.setattr(blocks, "_verified", verify_spy)
    result = jaccard_join(
        make_documents_from_texts(spark, texts + texts[:5]), count_links=count_links
    )
    assert set(collect_sorted_tuples(result.drop("doc_id"))) == {
        (196, 0, 3_004)[: 2 + count_links]
    }
    assert sum(pair_counts) < 3 * len(texts) / blocks.BLOCK_SETS


def test_similarity_threshold_is_inclusive(spark):
    first = make_random_words(23, 1)
    second = make_random_words(22, 2)
    texts = [" ".join(words) for words in (first, first[:20], second, second[:19])]
    result = jaccard_join(make_documents_from_texts(spark, texts), Similarity(4, 0.85))
    assert collect_sorted_tuples(result) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 19, 2, 0),
        (3, 16, 3, 0),
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(3_000), 3_000)
    edges = [*zip(nodes, nodes[1:]), *((leaf, 9_000) for leaf in range(5_000, 6_000))]
    edges_df = create_literal_df(
        spark, [*edges, *edges[:5], (7, 7), (None, 3)], "a long, b long"
    )
    expected = {node: 0 if node < 3_000 else 5_000 for edge in edges for node in edge}
    assert dict(connected_components(edges_df).collect()) == expected


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    docs = add_conflicting_columns(odd_docs, "size", "owner", "component_id", "_first")
    rows = {row[0]: row[1:] for row in collect_sorted_tuples(jaccard_join(docs))}
    assert all(rows[n] == (0, n, 0) for n in (1, 2, 3)) and rows[4] == rows[5] == (
        76,
        4,
        1,
    )
    assert (rows[None], rows[7], rows[9]) == ((66, None, 0), (59_996, 7, 0), (1, 9, 0))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")]
    assert ids == [None, -(2**62), 1, 2, 3, 4, 7, 8, 9, 2**62]


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir, corpus):
    expected = brute_force_clusters(corpus.text.to_dict(), 4, 85)
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, data_dir))
        == expected
    )
