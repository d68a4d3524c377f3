"""Removing passages that repeat, exactly or nearly, a passage of an earlier document.

1. Under each of several hash functions, a text's shingles are reduced to compact windows.
2. Windows with the same min-hash collide. Each is matched to the earliest one with its min-hash,
   so a passage that a million documents share makes a million matches and no pairs.
3. An interval join keeps the matches where the windows of enough hash functions overlap.
4. Where every min-hash of a stretch has three holders or more, the earliest of them might hold
   only a part of it. The passages there are matched by a hash of all their words as well. So no
   exact repeat is missed; a near repeat is found with high probability.
5. Where those matches leave words uncut and a min-hash has further holders, the stretch is compared
   with the other earlier holders of its shingles, until none is left that could cut more.
6. Each match is verified on the shingles of both texts, and what passes is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.alignment import Excerpt, chain_matches, find_exact_matches
from modelyard.llm.arrays import (
    GOLDEN_GAMMA,
    arrow_lists,
    arrow_structs,
    sizes_to_offsets,
    chunk_slices,
    run_start_mask,
    overlap_counts,
    parent_indices,
    mix64,
    find_true_runs,
    unpack_lists,
)
from modelyard.llm.excerpts import excerpts_by_source, fetch_excerpts, truncate_hashes
from modelyard.llm.frames import (
    attach,
    apply_text_udf,
    select_id_and_text,
    quoted_col,
    settle,
    unique_column_name,
)
from modelyard.llm.holders import RANGES_SCHEMA, find_source_matches
from modelyard.llm.postings import Batches, Postings, find_repeated_postings
from modelyard.llm.windows import (
    compact_windows,
    ranges_with_min_coverage,
    overlaps_any,
)
from modelyard.llm.words import Words
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import union_all
from modelyard.sources.workspace import Workspace

# A window stands for the shortest passages that start at ``start`` and before ``end``.
_WINDOW_FIELDS = {"centre": "int", "start": "int", "end": "int", "tied": "boolean"}
# A lead says that such passages may also stand in ``source``, ``shift`` words further on.
# Without a source it marks a stretch with many holders: of all min-hashes, or ``partly`` of some.
_LEAD_SCHEMA = (
    "doc_id long, source long, shift long, start long, end long, partly boolean"
)
_PASSAGE_FIELDS = ("start", "end", "source_id", "source_start", "source_end")
_PASSAGES_SCHEMA = (
    f"array<struct<{': long, '.join(_PASSAGE_FIELDS)}: long, similarity: double>>"
)
# The bytes of a short word with its space, by which the number of windows is estimated.
_WORD_BYTES = 4
# The windows that a task joins at a time.
_CHUNK_WINDOWS = 200_000


@dataclass(frozen=True)
class PassageRule:
    """Which passages are repeats, and how hard near repeats are looked for.

    A passage has ``min_words`` or more, and its shingles have a Jaccard similarity of at least
    ``threshold`` with the earlier one's, however long a single edit in it is.
    It is verified if ``min_collisions`` of its ``n_hashes`` min-hashes occur earlier.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold at least one shingle")
        if not 0 < self.min_collisions <= self.n_hashes:
            raise ValueError("min_collisions must lie between 1 and n_hashes")

    @property
    def width(self) -> int:
        """The number of shingles in a shortest passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut out the passages that repeat one in a document with a smaller integer id.

    Adds or replaces ``n_removed_words`` and ``passages``. Each passage gives its half-open range
    of words, the ``source_id`` and range that it was verified against, and their ``similarity``.
    Of several sources the earliest is listed. A to Z are compared without case and white space is
    ignored; the white space around a cut stays.

    Every row and column stays. Null, empty and short texts and rows without an id are unchanged.
    Rows with the same id are copies of one document and do not repeat each other. Long texts are
    read whole.
    """
    texts = select_id_and_text(docs, doc_id, text).dropna()
    with Workspace(docs.sparkSession) as work:
        marks = _find_window_leads(texts, rule, work)
        spans = _candidate_spans(texts, marks, rule, work)
        repeats = settle(
            _find_repeated_passages(texts, spans, marks.filter("partly"), rule, work)
        )

    name = unique_column_name(docs, "_repeats")
    found = F.col(name)
    schema = f"text string, n_removed_words long, passages {_PASSAGES_SCHEMA}"
    # Only texts with something to cut are handed to Python.
    cut = apply_text_udf(
        _remove_passages, schema, F.when(found.isNotNull(), quoted_col(text)), found
    )
    rows = attach(
        docs, _text_key(quoted_col(doc_id), quoted_col(text)), repeats, name
    ).withColumn(name, cut)
    changes = {
        text: F.coalesce(found["text"], quoted_col(text)),
        "n_removed_words": found["n_removed_words"],
        "passages": found["passages"],
    }
    return rows.withColumns(changes).drop(name)


def _find_window_leads(
    texts: DataFrame, rule: PassageRule, results: Workspace
) -> DataFrame:
    """Leads from colliding windows, and with a null source the stretches that are crowded."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_windows = n_bytes // _WORD_BYTES * 2 * rule.n_hashes // (rule.width + 1)
    shared = find_repeated_postings(
        texts, partial(_window_postings, rule), n_windows, "doc_id long", _WINDOW_FIELDS
    )
    with Workspace(texts.sparkSession) as work:
        windows = settle(shared, work).select(
            "doc_id", F.inline(F.arrays_zip("key", *_WINDOW_FIELDS))
        )
        # Tied minima leave the alignment open, so such a window is a crowd by itself.
        matched = _with_earliest_source(
            windows, work, crowded="count(*) > 2 OR bool_or(tied)"
        )
        own = F.collect_list(F.struct("source", "shift", "start", "end", "crowded"))
        by_document = matched.groupBy("doc_id").agg(own.alias("windows"))
        return settle(
            by_document.mapInArrow(partial(_join_intervals, rule), _LEAD_SCHEMA),
            results,
        )


def _candidate_spans(
    texts: DataFrame, marks: DataFrame, rule: PassageRule, results: Workspace
) -> DataFrame:
    """The ranges of shingles to compare with the earliest holders."""
    with Workspace(texts.sparkSession) as work:
        exact = _find_exact_leads(
            texts, marks.filter("source IS NULL AND NOT partly"), rule, work
        )
        leads = marks.filter("source IS NOT NULL").drop("partly").unionByName(exact)
        return settle(
            _bounding_spans(leads.withColumn("end", F.col("end") + rule.width - 1)),
            results,
        )


def _find_exact_leads(
    texts: DataFrame, crowded: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Leads from the hashes of all shortest passages that start in a crowded stretch."""
    stretches = crowded.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("own")
    )
    schema = "key array<long>, centre array<int>"
    hashed = apply_text_udf(
        partial(_hash_passages, rule), schema, F.col("text"), F.col("own")
    )
    rows = skew_aware_left_join(texts, settle(stretches, work), "doc_id").filter(
        "own IS NOT NULL"
    )
    rows = settle(
        rows.select("doc_id", hashed.alias("hashed")).select("doc_id", "hashed.*"), work
    )
    matched = _with_earliest_source(
        rows.select("doc_id", F.inline(F.arrays_zip("key", "centre"))), work
    )
    later = matched.filter("source < doc_id")
    return later.selectExpr(
        "doc_id", "source", "shift", "centre AS start", "centre + 1 AS end"
    )


def _with_earliest_source(
    places: DataFrame, work: Workspace, **totals: str
) -> DataFrame:
    """The places whose key several documents hold, with ``source`` and ``shift`` to the first."""
    # One number in place of the pair (doc_id, centre) keeps this a hash aggregate.
    packed = f"cast(doc_id AS decimal(19)) * {2**31} + centre"
    keys = places.groupBy("key").agg(
        F.min("doc_id").alias("source"),
        F.expr(f"int(pmod(min({packed}), {2**31})) AS anchor"),
        F.max("doc_id").alias("latest"),
        *(F.expr(total).alias(name) for name, total in totals.items()),
    )
    keys = settle(keys.filter("latest > source").drop("latest"), work)
    matched = skew_aware_left_join(places, keys, "key").filter("source IS NOT NULL")
    return matched.withColumn("shift", F.col("anchor") - F.col("centre"))


def _bounding_spans(spans: DataFrame) -> DataFrame:
    """One range of shingles per document, source and shift."""
    hull = F.min("start").alias("start"), F.max("end").alias("end")
    return spans.groupBy("doc_id", "source", "shift").agg(*hull)


def _text_key(doc_id: Column, text: Column) -> Column:
    """Passages are cut only from the text that they were verified on, even if an id repeats."""
    return F.struct(
        doc_id.cast("long").alias("id"), F.xxhash64(text.cast("string")).alias("hash")
    )


def _find_repeated_passages(
    texts: DataFrame,
    spans: DataFrame,
    crowded: DataFrame,
    rule: PassageRule,
    work: Workspace,
) -> DataFrame:
    """Per ``key`` of a text, its passages: by its spans, and by the holders that cut more."""
    verified = _verify_passages(texts, spans, crowded, rule, work)
    if found := find_source_matches(
        verified.select("doc_id", F.inline("stretches")), rule, work
    ):
        more = union_all(found)
        changed = settle(
            more.select("doc_id", F.lit(True).alias("changed")).distinct(), work
        )
        spans = (
            skew_aware_left_join(spans, changed, "doc_id")
            .filter("changed")
            .drop("changed")
            .unionByName(more)
        )
        unchanged = (
            skew_aware_left_join(verified, changed, "doc_id")
            .filter("changed IS NULL")
            .drop("changed")
        )
        verified = unchanged.union(
            _verify_passages(
                texts, _bounding_spans(spans), crowded.limit(0), rule, work
            )
        )
    return verified.select("key", "passages").filter("size(passages) > 0").distinct()


def _verify_passages(
    texts: DataFrame,
    spans: DataFrame,
    crowded: DataFrame,
    rule: PassageRule,
    results: Workspace,
) -> DataFrame:
    """Each text's ``passages``, and its crowded ``stretches`` with the ranges that those cut."""
    fields = f"origin: long, shingles: array<long>, words: binary, cut: {RANGES_SCHEMA}"
    schema = f"passages {_PASSAGES_SCHEMA}, stretches array<struct<{fields}>>"
    stretches = crowded.select("doc_id", F.struct("start", "end").alias("own"))
    with Workspace(texts.sparkSession) as work:
        evidence = fetch_excerpts(texts, spans, rule.shingle_words, work)
        suspects = union_all([stretches, evidence.select("doc_id")]).groupBy("doc_id")
        own = settle(suspects.agg(F.collect_list("own").alias("own")), work)
        rows = skew_aware_left_join(texts, own, "doc_id").filter("own IS NOT NULL")
        rows = attach(rows, F.col("doc_id"), evidence, "evidence")
        columns = map(F.col, ("text", "own", "evidence"))
        found = apply_text_udf(
            partial(_build_passages_and_segments, rule), schema, *columns
        ).alias("found")
        rows = rows.select(
            "doc_id", _text_key(F.col("doc_id"), F.col("text")).alias("key"), found
        )
        return settle(rows.select("doc_id", "key", "found.*"), results)


def _window_postings(rule: PassageRule, batch: pa.RecordBatch) -> Postings:
    words = Words.of(batch["text"], fold_case=True)
    shingles = words.shingles(rule.shingle_words)
    spans = words.bounds[:-1], words.bounds[1:] - rule.shingle_words + 1
    factors = mix64(np.arange(1, rule.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    found = [
        compact_windows(shingles * factor, *spans, rule.width) for factor in factors
    ]
    windows = np.hstack(found)
    factor = np.repeat(factors, [own.shape[1] for own in found])
    order = np.argsort(windows[1], kind="stable")
    left, first, last, right = windows[:, order]
    origin = words.bounds[words.text_numbers[first]]
    values = {
        "key": (shingles[first] * factor[order]).view(np.int64),
        "centre": (first - origin).astype(np.int32),
        "start": (np.maximum(left, first - rule.width + 1) - origin).astype(np.int32),
        "end": (np.minimum(last, right - rule.width) + 1 - origin).astype(np.int32),
        "tied": last > first,
    }
    owners = arrow_structs(doc_id=batch["doc_id"])
    return Postings(owners, np.searchsorted(first, words.bounds), values)


def _join_intervals(rule: PassageRule, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_slices(
            batch["windows"].value_lengths().to_numpy(), _CHUNK_WINDOWS
        ):
            yield from _leads_from_windows(
                rule, batch["doc_id"][chunk].to_numpy(), batch["windows"][chunk]
            )


def _leads_from_windows(rule: PassageRule, ids: np.ndarray, lists: pa.Array) -> Batches:
    bounds, windows = unpack_lists(lists)
    source, shift, start, end, crowded = (
        np.asarray(c, np.int64) for c in windows.flatten()
    )
    # Each document gets its own stretch of one axis, so that a single sweep serves them all.
    number = parent_indices(bounds)
    start, end = (number << 32) + start, (number << 32) + end

    def leads(
        source: Any,
        shift: Any,
        start: np.ndarray,
        end: np.ndarray,
        partly: bool = False,
    ) -> pa.RecordBatch:
        columns = [
            ids[start >> 32],
            source,
            shift,
            start & 0xFFFFFFFF,
            end & 0xFFFFFFFF,
        ]
        columns.append(np.full(len(start), partly))
        return pa.record_batch(
            columns, ["doc_id", "source", "shift", "start", "end", "partly"]
        )

    def marks(start: np.ndarray, end: np.ndarray, partly: bool) -> pa.RecordBatch:
        unknown = pa.nulls(len(start), pa.int64())
        return leads(unknown, unknown, start, end, partly)

    yield marks(
        *ranges_with_min_coverage(start[crowded > 0], end[crowded > 0], rule.n_hashes),
        partly=False,
    )

    # Windows whose passages overlap make one stretch, so that a repeat is compared as a whole.
    shared = overlaps_any(
        start, end, ranges_with_min_coverage(start, end, rule.min_collisions)
    )
    first, last = ranges_with_min_coverage(
        start[shared], end[shared] + rule.width - 1, 1
    )
    contested = shared & (crowded > 0)
    wanted = overlaps_any(
        first, last, ranges_with_min_coverage(start[contested], end[contested], 1)
    )
    yield marks(first[wanted], last[wanted] - rule.width + 1, partly=True)

    later = np.flatnonzero(source < ids[number])
    agreed = ranges_with_min_coverage(start[later], end[later], rule.min_collisions)
    kept = later[overlaps_any(start[later], end[later], agreed)]
    kept = kept[np.lexsort([shift[kept], source[kept], number[kept]])]
    firsts = np.flatnonzero(run_start_mask(number[kept], source[kept], shift[kept]))
    hull = np.minimum.reduceat(start[kept], firsts), np.maximum.reduceat(
        end[kept], firsts
    )
    yield leads(source[kept][firsts], shift[kept][firsts], *hull)


def _hash_passages(rule: PassageRule, texts: pa.Array, stretches: pa.Array) -> pa.Array:
    words = Words.of(texts, fold_case=True)
    by_text, stretches = unpack_lists(stretches)
    start, end = (column.to_numpy() for column in stretches.flatten())
    by_stretch, places = words.places(
        parent_indices(by_text), start, end, rule.min_words
    )
    in_text = places - words.bounds[words.text_numbers[places]]
    return arrow_structs(
        key=arrow_lists(
            by_stretch[by_text], words.shingles(rule.min_words)[places].view(np.int64)
        ),
        centre=arrow_lists(by_stretch[by_text], in_text.astype(np.int32)),
    )


def _build_passages_and_segments(
    rule: PassageRule, texts: pa.Array, stretches: pa.Array, evidence: pa.Array
) -> pa.Array:
    words = Words.of(texts, fold_case=True)
    shingles = words.shingles(rule.shingle_words)
    removed, passages = _repeats(rule, words, shingles, evidence)
    by_text, stretches = unpack_lists(stretches)
    start, end = (column.to_numpy() for column in stretches.flatten())
    number = parent_indices(by_text)
    by_stretch, places = words.places(
        number, start, end + rule.width - 1, rule.shingle_words
    )
    firsts = words.bounds[number] + start
    sizes = np.diff(by_stretch) + rule.shingle_words - 1
    extents = list(map(slice, firsts, firsts + sizes))
    word_bytes = words.hashes.astype(np.uint8).tobytes()
    runs = [np.stack(find_true_runs(removed[extent])) for extent in extents]
    opens, closes = np.hstack([np.zeros((2, 0), np.int64), *runs])
    by_run = sizes_to_offsets([own.shape[1] for own in runs])
    hashed = arrow_structs(
        origin=start,
        shingles=arrow_lists(by_stretch, shingles[places].view(np.int64)),
        words=pa.array([word_bytes[extent] for extent in extents], pa.binary()),
        cut=arrow_lists(by_run, arrow_structs(start=opens, end=closes)),
    )
    return arrow_structs(passages=passages, stretches=arrow_lists(by_text, hashed))


def _repeats(
    rule: PassageRule, words: Words, shingles: np.ndarray, evidence: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Which words the evidence shows to be repeats, and each text's passages."""
    shingles = truncate_hashes(shingles)
    removed = np.zeros(len(shingles), bool)
    found: list[list[tuple]] = [[] for _ in words.texts]
    for number, source, excerpts in excerpts_by_source(evidence):
        own = slice(words.bounds[number], words.bounds[number + 1])
        found[number] += _verified(rule, shingles[own], removed[own], source, excerpts)
    layout = [
        *((name, np.int64) for name in _PASSAGE_FIELDS),
        ("similarity", np.float64),
    ]
    passages = np.array([passage for own in found for passage in sorted(own)], layout)
    passages = arrow_structs(**{name: passages[name] for name, _ in layout})
    return removed, arrow_lists(sizes_to_offsets([len(own) for own in found]), passages)


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words = Words.of(texts)
    by_text, passages = unpack_lists(passages)
    origins = words.bounds[parent_indices(by_text)]
    start, end = (origins + column.to_numpy() for column in passages.flatten()[:2])
    removed = overlap_counts(start, end, len(words.starts)) > 0
    rest = [
        _remove_words(words, n, removed) if own else None
        for n, own in enumerate(np.diff(by_text))
    ]
    return arrow_structs(
        text=pa.array(rest, pa.string()),
        n_removed_words=words.per_text(removed),
        passages=arrow_lists(by_text, passages),
    )


def _verified(
    rule: PassageRule,
    ours: np.ndarray,
    removed: np.ndarray,
    source: int,
    excerpts: list[Excerpt],
) -> Iterator[tuple]:
    """The passages that add words to a text's ``removed`` ones, as fields of ``_PASSAGES``."""
    tail = rule.shingle_words - 1
    if all(
        removed[start : start + len(theirs) + tail].all()
        for _, start, theirs in excerpts
    ):
        return
    whole = ours[: max(len(ours) - tail, 0)]
    matches = (
        match for excerpt in excerpts for match in find_exact_matches(whole, excerpt)
    )
    for match in chain_matches(matches, rule.threshold, rule.width):
        start, end = match.start, match.end + tail
        if end - start >= rule.min_words and not removed[start:end].all():
            removed[start:end] = True
            yield start, end, source, match.source_start, match.source_end + tail, match.similarity


def _remove_words(words: Words, number: int, removed: np.ndarray) -> bytes:
    own = slice(words.bounds[number], words.bounds[number + 1])
    opens, closes = find_true_runs(removed[own])
    cuts = np.column_stack([words.starts[own][opens], words.ends[own][closes - 1]])
    borders = [0, *(cuts.ravel() - words.text_starts[number]).tolist(), None]
    kept = zip(borders[0::2], borders[1::2], strict=True)
    return b"".join(words.texts[number][start:end] for start, end in kept)
