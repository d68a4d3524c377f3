"""Find near-duplicate passages by matching each text segment against all earlier source segments.

Identical segments are deduplicated. The sources containing each shingle are searched earliest
first, in batches of increasing size. A segment is resolved only when no unsearched source could cut
another of its words: such a source can match only shingles that still have unsearched sources, and
those shingles must be dense enough to form a passage, including the minimum cost of each gap on the
source side. This avoids pairwise comparison for common lines, combinations of common lines and
large clusters of near duplicates. Sources are looked up only by the rarest shingles (probes); any
source that cuts additional words must contain at least one of them.

Segments with the same sources are compared in one tile, which receives each segment's shingles once
and generates candidate pairs from the probes. Pairs that cut nothing produce no rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.llm.alignment import (
    find_all_matches,
    min_gap_costs,
    chain_matches,
    find_dense_ranges,
    has_dense_range,
    has_similar_range,
)
from modelyard.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    overlap_counts,
    parent_indices,
    ranges,
    unpack_lists,
)
from modelyard.llm.frames import settle
from modelyard.llm.postings import Batches
from modelyard.llm.tallies import SharedShingles
from modelyard.operators.ordered import OrderedGroups
from modelyard.operators.skew import fits_broadcast, skew_aware_left_join
from modelyard.sources.workspace import Workspace

if TYPE_CHECKING:
    from modelyard.llm.passages import PassageRule

RANGES_SCHEMA = "array<struct<start: long, end: long>>"
_ARROW_RANGES = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_LEADS_SCHEMA = "array<struct<shift: long, start: long, end: long>>"
_ARROW_LEADS = pa.list_(pa.struct(dict.fromkeys(("shift", "start", "end"), pa.int64())))
_SHARED_SHINGLES_SCHEMA = "array<struct<place: long, n_others: long>>"
_SEGMENT_KEY = ("doc_id", "origin")
_ARROW_MATCH_RESULT = pa.struct(
    dict.fromkeys((*_SEGMENT_KEY, "source"), pa.int64())
    | {"cut": _ARROW_RANGES, "leads": _ARROW_LEADS}
)
# Each batch multiplies the number of sources searched per shingle by this factor.
_GROWTH_FACTOR = 8
# Approximate number of query segments per tile, and of sources per shingle they are compared with.
_TILE_SIZE = 256
# Number of shingles a task looks up at a time.
_CHUNK_SHINGLES = 1 << 17
# Strides for subsampling rare shingles; a stride is used only if it is provably sufficient.
_PROBE_STRIDES = (7, 3)


def find_source_matches(
    stretches: DataFrame, rule: PassageRule, output_workspace: Workspace
) -> list[DataFrame]:
    """Return DataFrames of matches (doc_id, source, shift, start, end) that cut additional words.

    Each input segment has a ``doc_id``, its ``shingles`` starting at word offset ``origin``, one
    hash byte per word in ``words``, and the word ranges already marked as duplicates in ``cut``.
    """
    with Workspace(stretches.sparkSession) as work:
        first = F.min(F.struct(*_SEGMENT_KEY, "cut", "words")).alias("first")
        deduplicated = (
            stretches.groupBy("shingles").agg(first).select("first.*", "shingles")
        )
        stretches = settle(
            deduplicated.withColumn("serial", F.monotonically_increasing_id()), work
        )
        shared = SharedShingles(stretches, work)
        schema = f"{stretches.drop('serial').schema.toDDL()}, shared {_SHARED_SHINGLES_SCHEMA}, probes array<long>"
        queries = settle(
            shared.map_counted(partial(_initial_probes, rule), schema), work
        )
        if queries.isEmpty():
            return []
        ranked_sources = _rank_sources(shared, queries, work)
        work.discard(shared.tallies)
        match_dfs, n_tried = [], 0
        while not queries.isEmpty():
            rank_limit = _next_rank_limit(n_tried)
            batch = _batch(ranked_sources, n_tried, rank_limit)
            requests = _requests(queries, batch, rank_limit, work)
            members = settle(_build_tile_members(requests, queries, batch), work)
            matches = settle(
                _compare_segments(members, stretches, rule), output_workspace
            )
            match_dfs.append(matches.select("doc_id", "source", F.inline("leads")))
            unfinished = queries.join(
                requests.filter("unfinished"), [*_SEGMENT_KEY], "left_semi"
            )
            unresolved = _unresolved_segments(
                _merge_cut_ranges(unfinished, matches), rank_limit, rule, work
            )
            work.discard(requests, members, queries)
            queries, n_tried = unresolved, rank_limit
        return match_dfs


def _next_rank_limit(n_tried: int) -> int:
    return max(n_tried, 1) * _GROWTH_FACTOR


def _initial_probes(rule: PassageRule, counted: pa.Table) -> pa.Table:
    schema = counted.schema.append(pa.field("probes", pa.list_(pa.int64())))
    return pa.Table.from_batches(
        _add_probes(rule, 0, filter(len, counted.to_batches())), schema
    )


def _unresolved_segments(
    seekers: DataFrame, n_tried: int, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return the segments an unsearched source could cut, with lookup shingles in ``probes``."""
    schema = f"{seekers.schema.toDDL()}, probes array<long>"
    return settle(seekers.mapInArrow(partial(_add_probes, rule, n_tried), schema), work)


def _merge_cut_ranges(seekers: DataFrame, matches: DataFrame) -> DataFrame:
    new_ranges = matches.select(*_SEGMENT_KEY, F.explode("cut").alias("range")).groupBy(
        *_SEGMENT_KEY
    )
    seekers = seekers.join(
        new_ranges.agg(F.collect_set("range").alias("more")), [*_SEGMENT_KEY], "left"
    )
    seekers = seekers.withColumn("cut", F.expr("concat(cut, coalesce(more, array()))"))
    return seekers.drop("more", "probes")


def _rank_sources(
    shared: SharedShingles, seekers: DataFrame, output_workspace: Workspace
) -> DataFrame:
    """Assign a ``rank`` to the segments containing each probed ``key``, earliest first."""
    with Workspace(seekers.sparkSession) as work:
        postings = settle(
            shared.holders_of(seekers.select(F.explode("probes").alias("key"))), work
        )
        materialize = partial(settle, workspace=work)
        ordered = OrderedGroups.of(
            postings, ["key"], _SEGMENT_KEY, n_rows=postings.count(), keep=materialize
        )
        work.discard(postings)
        return settle(ordered.accumulate("rank").rows, output_workspace)


def _batch(ranked_sources: DataFrame, n_tried: int, reach: int) -> DataFrame:
    """Select the next sources of each key and hash them into tile-sized ``piece`` buckets."""
    bucket = F.pmod(
        F.xxhash64("doc_id"), F.lit(math.ceil((reach - n_tried) / _TILE_SIZE))
    )
    return ranked_sources.filter(F.col("rank").between(n_tried + 1, reach)).withColumn(
        "piece", bucket
    )


def _requests(
    seekers: DataFrame, batch: DataFrame, reach: int, work: Workspace
) -> DataFrame:
    """Per segment and ``piece``, collect the ``probes`` with earlier sources and assign a ``tile``.

    A segment is ``unfinished`` if one of those sources has rank ``reach``, since only then can a
    later batch contain more.
    """
    key_stats = batch.groupBy("key").agg(
        F.min("doc_id").alias("first"),
        F.min(F.when(F.col("rank") == reach, F.col("doc_id"))).alias("last"),
        F.min("piece").alias("low"),
        F.max("piece").alias("high"),
    )
    key_stats = settle(key_stats, work)
    probes = skew_aware_left_join(
        seekers.select(*_SEGMENT_KEY, F.explode("probes").alias("key")),
        key_stats,
        "key",
    )
    segment_requests = (
        probes.filter("first < doc_id")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.collect_list("key").alias("probes"),
            F.min("first").alias("first"),
            F.expr("bool_or(last < doc_id) AS unfinished"),
            F.expr("sequence(min(low), max(high)) AS piece"),
        )
    )
    bucket_requests = settle(
        segment_requests.withColumn("piece", F.explode("piece")), work
    )
    n_tiles = max(math.ceil(bucket_requests.count() / _TILE_SIZE), 1)
    partitioned = bucket_requests.repartitionByRange(
        n_tiles, "piece", "first", *_SEGMENT_KEY
    )
    requests = settle(
        partitioned.withColumn("tile", F.xxhash64(F.spark_partition_id(), "piece")),
        work,
    )
    work.discard(key_stats, bucket_requests)
    return requests


def _build_tile_members(
    requests: DataFrame, seekers: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return each tile's segments with ``cut``, ``probes`` and their source keys (``held``)."""
    requested_keys = requests.select(
        "tile", "piece", F.explode("probes").alias("key")
    ).distinct()
    sources = requested_keys.join(batch.hint("merge"), ["key", "piece"]).groupBy(
        "tile", *_SEGMENT_KEY
    )
    sources = sources.agg(F.collect_list("key").alias("held"))
    queries = requests.select("tile", *_SEGMENT_KEY, "probes")
    queries = queries.join(
        seekers.select(*_SEGMENT_KEY, "cut"), [*_SEGMENT_KEY], "left"
    )
    return queries.join(sources, ["tile", *_SEGMENT_KEY], "full")


def _compare_segments(
    members: DataFrame, stretches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return ``cut`` ranges and ``leads`` per segment and earlier source that cuts more of it.

    If the member keys fit in a broadcast, filter first to avoid shuffling the other segments.
    """
    if fits_broadcast(member_keys := members.select(*_SEGMENT_KEY)):
        stretches = stretches.join(
            F.broadcast(member_keys), [*_SEGMENT_KEY], "left_semi"
        )
    members = members.join(
        stretches.select(*_SEGMENT_KEY, "shingles").hint("merge"), [*_SEGMENT_KEY]
    )
    schema = f"doc_id long, origin long, source long, cut {RANGES_SCHEMA}, leads {_LEADS_SCHEMA}"

    def align(tile: pa.Table) -> pa.Table:
        return _align_tile(rule, tile)

    return (
        runtime.repartition_for_parallelism(members, "tile")
        .groupBy("tile")
        .applyInArrow(align, schema)
    )


def _add_probes(rule: PassageRule, n_tried: int, batches: Batches) -> Batches:
    for batch in batches:
        probes = []
        columns = (batch[name] for name in ("shingles", "words", "cut", "shared"))
        for shingles, words, cut, shared in zip(*columns, strict=True):
            shingles = shingles.values.to_numpy()
            words = np.frombuffer(words.as_py(), np.uint8)
            positions, counts = (
                column.to_numpy() for column in shared.values.flatten()
            )
            n_others = np.zeros(len(shingles), np.int64)
            n_others[positions] = counts
            uncut_sums = _uncut_prefix_sums(rule, len(shingles), cut)
            probes.append(
                np.unique(
                    shingles[
                        _select_rarest_shingles(
                            rule, n_others, n_tried, words, uncut_sums
                        )
                    ]
                )
            )
        batch = batch.append_column("probes", pa.array(probes, pa.list_(pa.int64())))
        yield batch.filter(batch["probes"].value_lengths().to_numpy() > 0)


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each segment with probes and the sorted indices of its earlier sources."""
    offsets, source_keys = unpack_lists(tile["held"].combine_chunks())
    order = np.argsort(source_keys.to_numpy())
    doc_ids = tile["doc_id"].to_numpy()
    source_keys = source_keys.to_numpy()[order]
    row_indices = parent_indices(offsets)[order]
    offsets, probes = unpack_lists(tile["probes"].combine_chunks())
    starts = source_keys.searchsorted(probes.to_numpy())
    sizes = source_keys.searchsorted(probes.to_numpy(), "right") - starts
    for query_idx in np.flatnonzero(np.diff(offsets)).tolist():
        probe_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        source_indices = np.unique(
            row_indices[ranges(starts[probe_slice], sizes[probe_slice])]
        )
        yield query_idx, source_indices[doc_ids[source_indices] < doc_ids[query_idx]]


def _align_tile(rule: PassageRule, tile: pa.Table) -> pa.Table:
    """Align a tile's candidate pairs, keeping the earliest of sources that cut the same words."""
    tail = rule.shingle_words - 1
    tile = tile.sort_by([(name, "ascending") for name in _SEGMENT_KEY])
    segment_keys = list(
        zip(*(tile[name].to_pylist() for name in _SEGMENT_KEY), strict=True)
    )
    shingles = _TileShingles(tile["shingles"].combine_chunks())
    results = []
    for query_idx, source_indices in _iter_candidate_pairs(tile):
        (doc_id, origin), query_shingles = segment_keys[query_idx], shingles.of(
            query_idx
        )
        uncut_sums = _uncut_prefix_sums(
            rule, len(query_shingles), tile["cut"][query_idx]
        )
        # A passage starting at a shingle must meet the minimum width and reach the next uncut word.
        past_uncut = (
            np.searchsorted(uncut_sums, uncut_sums[: len(query_shingles)], "right")
            - tail
        )
        min_ends = np.maximum(np.arange(len(query_shingles)) + rule.width, past_uncut)
        covered = np.zeros(len(query_shingles) + tail, bool)
        for source_idx in shingles.may_cut(
            query_idx, source_indices, rule.threshold, min_ends
        ):
            source_id, source_origin = segment_keys[source_idx]
            matches = find_all_matches(query_shingles, shingles.of(source_idx))
            chains = chain_matches(matches, rule.threshold, rule.width)
            cuts = [
                (start, end + tail)
                for start, end, *_ in chains
                if end - start >= rule.width
            ]
            new_cuts = [
                (start, end) for start, end in cuts if end - tail >= min_ends[start]
            ]
            if not new_cuts or all(covered[start:end].all() for start, end in cuts):
                continue
            for start, end in cuts:
                covered[start:end] = True
            absolute_matches = [
                (
                    source_origin + source_start - origin - start,
                    origin + start,
                    origin + end,
                )
                for start, end, source_start, *_ in matches
            ]
            results.append((doc_id, origin, source_id, new_cuts, absolute_matches))
    return pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(results, _ARROW_MATCH_RESULT))]
    )


class _TileShingles:
    """The shingles of a tile's segments, dictionary-encoded for use as array indices."""

    def __init__(self, shingle_lists: pa.Array) -> None:
        self._bounds, shingles = unpack_lists(shingle_lists)
        encoded = shingles.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._places = np.full(len(encoded.dictionary), -1)

    def of(self, segment_idx: int) -> np.ndarray:
        return self._codes[self._bounds[segment_idx] : self._bounds[segment_idx + 1]]

    def may_cut(
        self,
        query_idx: int,
        source_indices: np.ndarray,
        threshold: float,
        min_ends: np.ndarray,
    ) -> list[int]:
        """Return the sources that would cut more words if all shared shingles were in order."""
        query_codes = self.of(query_idx)
        sizes = self._bounds[source_indices + 1] - self._bounds[source_indices]
        self._places[query_codes] = np.arange(len(query_codes))
        candidates = []
        for chunk in chunk_slices(sizes + len(query_codes), _CHUNK_SHINGLES):
            sources = source_indices[chunk]
            source_pos = ranges(self._bounds[sources], sizes[chunk])
            query_pos = self._places[self._codes[source_pos]]
            hits = np.flatnonzero(query_pos >= 0)
            flat_indices = (
                np.repeat(np.arange(len(sources)) * len(query_codes), sizes[chunk])[
                    hits
                ]
                + query_pos[hits]
            )
            first_pos, last_pos = (
                np.full(len(sources) * len(query_codes), n)
                for n in (len(self._codes), -1)
            )
            np.minimum.at(first_pos, flat_indices, source_pos[hits])
            np.maximum.at(last_pos, flat_indices, source_pos[hits])
            last_pos = last_pos.reshape(len(sources), -1)[:, self._places[query_codes]]
            if (is_dense := has_dense_range(last_pos >= 0, threshold, min_ends)).any():
                first_pos = first_pos.reshape(len(sources), -1)[is_dense][
                    :, self._places[query_codes]
                ]
                is_similar = has_similar_range(
                    first_pos, last_pos[is_dense], threshold, min_ends
                )
                candidates += sources[is_dense][is_similar].tolist()
        self._places[query_codes] = -1
        return candidates


def _select_rarest_shingles(
    rule: PassageRule,
    n_others: np.ndarray,
    n_tried: int,
    words: np.ndarray,
    uncut_sums: np.ndarray,
) -> np.ndarray:
    """Return the positions of the rarest shingles an unsearched source needs to cut more words."""
    positions = np.flatnonzero(n_others > n_tried)
    start, end = _candidate_ranges(rule, positions, uncut_sums)
    if len(start):
        start, end = _candidate_ranges(rule, positions, uncut_sums, words)
    if not len(start):
        return start
    positions = positions[overlap_counts(start, end, len(n_others))[positions] > 0]
    counts = n_others[positions]

    def is_sufficient(probed: np.ndarray) -> bool:
        return not len(
            _candidate_ranges(rule, np.delete(positions, probed), uncut_sums, words)[0]
        )

    cutoffs = np.unique(counts)
    cutoff = cutoffs[
        bisect_left(
            cutoffs[:-1], True, key=lambda count: is_sufficient(counts <= count)
        )
    ]
    rare = np.flatnonzero(counts <= cutoff)
    # Later batches assume every rare shingle was probed, so only the last batch may skip any.
    strides = _PROBE_STRIDES if cutoff <= _next_rank_limit(n_tried) else ()
    return positions[
        next(filter(is_sufficient, (rare[::stride] for stride in strides)), rare)
    ]


def _candidate_ranges(
    rule: PassageRule,
    positions: np.ndarray,
    uncut_sums: np.ndarray,
    words: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges with an uncut word where matches at ``positions`` could form a passage.

    Omitting ``words`` makes the check faster but less selective.
    """
    tail = rule.shingle_words - 1
    gap_costs = (
        0.0 if words is None else min_gap_costs(positions, words, tail, rule.threshold)
    )
    start, end = find_dense_ranges(positions, rule.threshold, rule.width, gap_costs)
    has_uncut = uncut_sums[end + tail] > uncut_sums[start]
    return start[has_uncut], end[has_uncut]


def _uncut_prefix_sums(
    rule: PassageRule, n_shingles: int, cut: pa.ListScalar
) -> np.ndarray:
    """Count the uncut words before each word position of a segment, including the end position."""
    n_words = n_shingles + rule.shingle_words - 1
    start, end = (column.to_numpy() for column in cut.values.flatten())
    return sizes_to_offsets(overlap_counts(start, end, n_words) == 0)
