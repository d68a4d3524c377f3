"""Fetch shingle spans from source documents, at a cost proportional to the requested spans.

Each source is hashed once and split into pages, and each span is joined only to the pages it
overlaps. This avoids reading or shuffling a whole source for every document that quotes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.alignment import Excerpt
from modelyard.llm.arrays import (
    arrow_lists,
    arrow_structs,
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    unpack_lists,
)
from modelyard.llm.frames import apply_text_udf, settle
from modelyard.llm.words import Words
from modelyard.operators.skew import skew_aware_left_join
from modelyard.sources.workspace import Workspace

SHINGLES_PER_PAGE = 1_024

# Spark only slices and shuffles the shingles, which is much cheaper for binary than for arrays.
_PAGES_SCHEMA = "pages array<struct<page: long, shingles: binary>>"
_SHINGLE_BYTES = 4


def truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    """Truncate hashes to the low 32 bits for excerpts, as bytes that sort like signed integers."""
    return (shingles + 2**31).astype(">u4").view(np.int32)


def fetch_excerpts(
    texts: DataFrame, spans: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Collect the requested source shingles per ``doc_id``, as input to ``excerpts_by_source``.

    A span requests the shingles of ``source`` in ``[start + shift, end + shift)``, clipped to the
    source's bounds. A document must have at most one span per source and shift.
    """
    source_bounds = "greatest(start + shift, 0) AS low", "end + shift AS high"
    spans = spans.selectExpr("doc_id", "source", "shift", *source_bounds).filter(
        "low < high"
    )
    page_ids = F.expr(
        f"sequence(low div {SHINGLES_PER_PAGE}, (high - 1) div {SHINGLES_PER_PAGE})"
    )
    requests = settle(spans.withColumn("page", F.explode(page_ids)), workspace)

    page_start = F.col("page") * SHINGLES_PER_PAGE
    low = F.greatest("low", page_start)
    extent = low - page_start, F.least(F.col("high") - low, F.lit(SHINGLES_PER_PAGE))
    byte_offset, byte_length = (
        (n_shingles * _SHINGLE_BYTES).cast("int") for n_shingles in extent
    )
    piece = F.struct(
        "source",
        "shift",
        (low - F.col("shift")).alias("start"),
        F.substring("shingles", byte_offset + 1, byte_length).alias("shingles"),
    )
    pages = _fetch_pages(texts, requests, shingle_words, workspace)
    matched = skew_aware_left_join(requests, pages, "source", "page").filter(
        "shingles IS NOT NULL"
    )
    excerpts = settle(
        matched.groupBy("doc_id").agg(F.collect_list(piece).alias("pieces")), workspace
    )
    workspace.discard(requests, pages)
    return excerpts


def excerpts_by_source(
    piece_lists: pa.Array,
) -> Iterator[tuple[int, int, list[Excerpt]]]:
    """Yield (text index, source id, excerpts) tuples, ordered by text index and source id."""
    text_offsets, pieces = unpack_lists(piece_lists)
    *scalars, shingles = pieces.flatten()
    keys = np.stack(
        [parent_indices(text_offsets), *(column.to_numpy() for column in scalars)]
    )
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    shingles = shingles.take(order)
    offsets = sizes_to_offsets(pc.binary_length(shingles).to_numpy() // _SHINGLE_BYTES)
    # Pieces with the same text, source and shift are consecutive pages of one excerpt.
    starts = np.flatnonzero(run_start_mask(*keys[:3]))
    merged = np.split(
        np.frombuffer(b"".join(shingles.to_pylist()), np.int32), offsets[starts]
    )[1:]
    excerpts = zip(*keys[:, starts].tolist(), merged, strict=True)
    for (text_idx, source), group in groupby(excerpts, itemgetter(0, 1)):
        yield text_idx, source, [Excerpt(*excerpt[2:]) for excerpt in group]


def _fetch_pages(
    texts: DataFrame, requests: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return one row of ``shingles`` for each requested ``source`` and ``page``."""
    by_source = requests.groupBy(F.col("source").alias("doc_id"))
    requested_pages = settle(
        by_source.agg(F.collect_set("page").alias("pages")), workspace
    )
    sources = skew_aware_left_join(texts, requested_pages, "doc_id").filter(
        "pages IS NOT NULL"
    )
    hashed = apply_text_udf(
        partial(_hash_pages, shingle_words),
        _PAGES_SCHEMA,
        F.col("text"),
        F.col("pages"),
    )
    sources = sources.select(F.col("doc_id").alias("source"), hashed.alias("hashed"))
    pages = sources.select("source", F.inline("hashed.pages")).groupBy("source", "page")
    return settle(pages.agg(F.min("shingles").alias("shingles")), workspace)


def _hash_pages(shingle_words: int, texts: pa.Array, pages: pa.Array) -> pa.Array:
    words = Words.of(texts, fold_case=True)
    text_offsets, pages = unpack_lists(pages)
    start = pages.to_numpy() * SHINGLES_PER_PAGE
    page_offsets, positions = words.places(
        parent_indices(text_offsets), start, start + SHINGLES_PER_PAGE, shingle_words
    )
    hashes = truncate_hashes(words.shingles(shingle_words)[positions])
    shingles = pa.array(
        [hashes[slice(*bounds)].tobytes() for bounds in pairwise(page_offsets)],
        pa.binary(),
    )
    return arrow_structs(
        pages=arrow_lists(text_offsets, arrow_structs(page=pages, shingles=shingles))
    )
