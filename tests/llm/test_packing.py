"""Tests for variable-capacity sequence packing, using a naive best fit and a token round trip."""

import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm import queries
from modelyard.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from modelyard.llm.tokens import SPLIT_PATTERN, Tokenizer
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, add_conflicting_columns

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


@pytest.fixture(scope="module")
def encoding():
    ranks = Tokenizer.load().ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_valid(chunks, lengths, capacities):
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == lengths
    assert (chunks.doc_offset % max(capacities) == 0).all()
    for _, group in chunks.sort_values("sequence_offset").groupby("sequence_id"):
        n_filled = group.n_tokens.sum()
        assert (
            group.sequence_offset.tolist()
            == (group.n_tokens.cumsum() - group.n_tokens).tolist()
        )
        assert set(group.n_filled) == {n_filled}
        assert set(group.capacity) == {
            min(size for size in capacities if size >= n_filled)
        }


@given(st.lists(st.integers(1, 32), max_size=40))
@settings(deadline=None, database=None)
def test_best_fit_matches_linear_scan_of_open_sequences(sizes):
    free_space, expected = [], {}
    for chunk in sorted(range(len(sizes)), key=lambda chunk: -sizes[chunk]):
        if max(free_space, default=0) < sizes[chunk]:
            free_space.append(16 if sizes[chunk] <= 16 else 32)
        expected[chunk] = min(
            (free, n) for n, free in enumerate(free_space) if free >= sizes[chunk]
        )[1]
        free_space[expected[chunk]] -= sizes[chunk]
    assert (
        dict(enumerate(pack_best_fit(np.array(sizes, np.int64), COSTS)[0].tolist()))
        == expected
    )


def test_shards_follow_sort_order_regardless_of_partitioning(spark, either_size):
    rng = random.Random(0)
    lengths = {doc_id: rng.choice([rng.randint(1, 20), 8, 70]) for doc_id in range(300)}
    rows = [(doc_id, length, -doc_id) for doc_id, length in lengths.items()]
    docs = create_literal_df(spark, rows, "doc_id long, n int, place long")
    packing_settings = PackingSettings(COSTS, shard_pieces=50)
    packed_df = pack_documents(docs, "n", packing_settings, order=["place"])
    chunks = packed_df.toPandas()
    assert_valid(chunks, lengths, COSTS)
    assert set(chunks.capacity) == set(COSTS)
    assert chunks.doc_id.corr(chunks.sequence_id) < -0.98
    repacked_df = pack_documents(
        docs.repartition(3), "n", packing_settings, order=["place"]
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_docs, no_docs, encoding
):
    tokenizer = Tokenizer.load()
    docs = add_conflicting_columns(odd_docs, "length", "shard", "place", "sequence_id")
    docs = docs.withColumns(
        {"ids": tokenizer.ids(docs.text), "n": tokenizer.count(docs.text)}
    )
    chunks = pack_documents(docs, "n")
    sequences = {
        s.sequence_id: s for s in assemble_sequences(chunks, docs, "ids", -1).collect()
    }
    tokens_by_doc = {}
    for chunk in chunks.where("n_tokens > 0").orderBy("doc_offset").collect():
        tokens = sequences[chunk.sequence_id].tokens
        assert (
            len(tokens) == chunk.capacity
            and tokens.count(-1) == chunk.capacity - chunk.n_filled
        )
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            tokens[chunk.sequence_offset :][: chunk.n_tokens]
        )
    assert {ids.pop() for ids in tokens_by_doc.values()} == {tokenizer.end_of_text}
    texts = {doc_id: encoding.decode(ids) for doc_id, ids in tokens_by_doc.items()}
    assert texts == {row[0]: row[1] for row in EDGE_CASE_ROWS if row[1]}
    assert collect_sorted_tuples(
        chunks.where("n_tokens = 0"), "doc_id", "sequence_id"
    ) == [(1, None), (2, None)]
    assert pack_documents(no_docs.withColumn("n", F.lit(1)), "n").collect() == []


def test_sample_corpus_packing_is_valid_and_efficient(
    spark, data_dir, corpus, encoding
):
    chunks = queries.sequence_packing(spark, data_dir).toPandas()
    lengths = {
        i: len(encoding.encode_ordinary(text)) + 1 for i, text in corpus.text.items()
    }
    costs = PackingSettings().costs
    assert_valid(chunks, lengths, costs)
    capacities = chunks.drop_duplicates("sequence_id").capacity
    assert chunks.n_tokens.sum() / capacities.sum() > 0.99
    assert capacities.map(costs).sum() < chunks.n_tokens.sum() / 8192 * costs[8192]
