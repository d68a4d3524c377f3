"""Tests for Pfair source mixing against a sequential reference scheduler and the Pfair lag bound."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from modelyard.llm import queries
from modelyard.llm.mixing import MixSettings, capped_weights, mix_sources
from modelyard.llm.words import word_count
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, add_conflicting_columns, words_of


def make_doc_sizes_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, source string, n long")


def earliest_deadline_first(shares, n_slots):
    served = Counter()
    for slot in range(n_slots):
        released = [
            name
            for name, share in shares.items()
            if floor(served[name] / share) <= slot
        ]
        next_source = min(
            released, key=lambda name: (ceil((served[name] + 1) / shares[name]), name)
        )
        yield slot, next_source, served[next_source]
        served[next_source] += 1


def assert_fair(schedule, shares):
    served = Counter()
    for n_slots, source in enumerate(schedule, 1):
        served[source] += 1
        assert all(
            abs(served[name] - share * n_slots) < 1 for name, share in shares.items()
        )


def test_schedule_matches_reference_scheduler(spark, either_size):
    # With one high-weight source and many low-weight ones, sorting by deadline alone lets it exceed its share.
    weights = {"heavy": 29, "medium": 11, **{f"light{n}": 2 for n in range(10)}}
    shares = {name: Fraction(weight, 60) for name, weight in weights.items()}
    names = [name for name, weight in weights.items() for _ in range(weight * 12)]
    docs = make_doc_sizes_df(
        spark, [(n, name, 1 + n * 37 % 250) for n, name in enumerate(names)]
    )
    parts = mix_sources(
        docs, weights, "n", MixSettings(block_size=100, resolution=120)
    ).toPandas()

    selected = parts[parts.selected]
    schedule = sorted(
        set(zip(selected.slot, selected.source, selected.block, strict=True))
    )
    *expected, (_, exhausted_source, missing_block) = earliest_deadline_first(
        shares, len(schedule) + 1
    )
    assert len(schedule) > 500 and schedule == expected
    assert parts[parts.source == exhausted_source].block.max() == missing_block - 1
    assert_fair([source for _, source, _ in schedule], shares)
    assert ((parts.release <= parts.slot) & (parts.slot < parts.deadline)).all()
    assert parts.groupby("doc_id").length.sum().tolist() == [
        row.n for row in docs.collect()
    ]
    for _, block in parts.sort_values("block_offset").groupby("slot"):
        assert (
            block.block_offset.tolist()
            == (block.length.cumsum() - block.length).tolist()
        )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_doc_sizes_df(spark, [(n, "ab"[n % 2], 700) for n in range(40)])
    baseline = collect_sorted_tuples(mix_sources(docs, {"a": 1, "b": 2}, "n"))
    assert (
        collect_sorted_tuples(mix_sources(docs.repartition(3), {"a": 1, "b": 2}, "n"))
        == baseline
    )
    assert (
        collect_sorted_tuples(
            mix_sources(docs, {"a": 1, "b": 2}, "n", MixSettings(seed=1))
        )
        != baseline
    )


def test_unweighted_empty_and_tiny_sources_do_not_stop_mixing_early(spark):
    docs = make_doc_sizes_df(
        spark, [(1, "big", 500), (2, "tiny", 1), (3, "off", 9), (4, "unlisted", 9)]
    )
    weights = {"big": 1, "tiny": 1e-6, "off": 0, "absent": 5}
    parts = mix_sources(docs, weights, "n", MixSettings(block_size=1, resolution=10))
    counts = collect_sorted_tuples(parts.groupBy("source", "selected").count())
    assert counts[0::2] == [("big", True, 500), ("tiny", True, 1)]
    assert counts[1::2] == [("off", False, 1), ("unlisted", False, 1)]


def test_small_sources_share_one_stream_when_sources_exceed_slots(spark):
    docs = make_doc_sizes_df(
        spark, [(0, "big", 100), *((n, f"small{n}", 2) for n in range(1, 51))]
    )
    weights = {"big": 50, **{f"small{n}": 1 for n in range(1, 51)}}
    parts = mix_sources(docs, weights, "n", MixSettings(block_size=1, resolution=10))
    schedule = [
        source == "big"
        for _, source in collect_sorted_tuples(
            parts.where("selected"), "slot", "source"
        )
    ]
    assert schedule == [True, False] * 100


def test_every_source_is_scheduled_by_its_unrounded_share(spark, either_size):
    weights = {"a": 101, "b": 37, "c": 29, "d": 19, "e": 7, "f": 3, "g": 1}
    shares = {name: Fraction(weight, 197) for name, weight in weights.items()}
    docs = make_doc_sizes_df(
        spark,
        [(n, name, 230 if name == "a" else 100) for n, name in enumerate(weights)],
    )
    parts = mix_sources(
        docs, weights, "n", MixSettings(block_size=1, resolution=10)
    ).toPandas()
    selected = parts[parts.selected]
    schedule = sorted(zip(selected.slot, selected.source, selected.block, strict=True))
    expected = list(earliest_deadline_first(shares, 500))
    n_slots = next(slot for slot, *block in expected if block == ["a", 230])
    assert schedule[:n_slots] == expected[:n_slots]
    assert ((parts.release <= parts.slot) & (parts.slot < parts.deadline)).all()
    assert parts.slot.is_unique
    for name, group in selected.groupby("source"):
        assert group.target_share.tolist() == pytest.approx(
            [float(shares[name])] * len(group)
        )
        assert abs(len(group) - shares[name] * n_slots) < 1


@pytest.mark.parametrize(
    "sizes, block_size",
    [
        ([21, 39] * 1_200, 3),
        ([400_000, *(1 + n * 37 % 150 for n in range(5_000))], 100),
    ],
)
def test_size_weighted_long_tail_is_fully_selected(spark, sizes, block_size):
    docs = make_doc_sizes_df(
        spark, [(n, f"site{n}", size) for n, size in enumerate(sizes)]
    )
    parts = mix_sources(
        docs, capped_weights(docs, "n", 1), "n", MixSettings(block_size)
    ).toPandas()
    assert parts[parts.selected].length.sum() == sum(sizes)
    shares = parts.groupby("doc_id").target_share.first().tolist()
    assert shares == pytest.approx([size / sum(sizes) for size in sizes])


def test_only_large_sources_are_capped(spark):
    docs = make_doc_sizes_df(
        spark, [(1, "a", 70), (2, "b", 20), (3, None, 10), (4, "b", None)]
    )
    assert collect_sorted_tuples(capped_weights(docs, "n", 0.25)) == [
        (None, 10.0),
        ("a", 25.0),
        ("b", 20.0),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    docs = add_conflicting_columns(odd_docs, "slot", "length", "weight").withColumn(
        "n", word_count("text")
    )
    parts = mix_sources(docs, {"a": 1, "b": 1, "c": 1, "": 1, None: 1}, "n")
    lengths = dict(parts.groupBy("doc_id").sum("length").collect())
    assert lengths == {row[0]: len(words_of(row[1])) for row in EDGE_CASE_ROWS}
    assert collect_sorted_tuples(
        parts.where("slot IS NULL AND NOT selected"), "doc_id"
    ) == [(1,), (2,), (3,)]
    assert parts.where("selected").select("source").distinct().count() == 5
    assert queries.mix_by_words(no_docs).collect() == []


def test_sample_corpus_mix_is_complete_and_fair(spark, data_dir, corpus):
    parts = queries.source_mix(spark, data_dir).toPandas()
    assert (
        parts.groupby("doc_id").length.sum().equals(corpus.text.map(words_of).map(len))
    )
    blocks = parts[parts.selected].drop_duplicates("slot").sort_values("slot")
    assert blocks.slot.tolist() == list(range(len(blocks)))
    assert_fair(
        blocks.source, dict(zip(blocks.source, blocks.target_share, strict=True))
    )
    assert 0.8 < parts.selected.mean() < 1
