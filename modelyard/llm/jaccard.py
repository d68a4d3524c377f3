"""Exact Jaccard self-join on word shingles using rarest-first prefix filtering.

1. Documents with identical shingles collapse into one set, so exact duplicates are never compared.
2. Shingles that occur only once count towards the set size but are dropped. This prunes most sets,
   because they have too few shingles left to reach the threshold.
3. The remaining sets' shingles are sorted by ascending frequency. Two similar sets must share a
   shingle in their prefixes.
4. ``crowds`` resolves the pairs within large near-duplicate clusters without comparing them.
5. ``blocks`` joins on prefix shingles, then filters and verifies each remaining pair once.

Shingles and sets are identified by 57-bit and 64-bit hashes, respectively.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import blocks
from modelyard.llm.arrays import (
    arrow_structs,
    sizes_to_offsets,
    list_sums,
    run_start_mask,
    ranges,
)
from modelyard.llm.components import connected_components
from modelyard.llm.crowds import resolve_dense_clusters
from modelyard.llm.frames import (
    apply_text_udf,
    select_id_and_text,
    quoted_col,
    settle,
    unique_column_name,
    with_struct_fields,
)
from modelyard.llm.postings import Postings, find_repeated_postings
from modelyard.llm.words import Words
from modelyard.operators.skew import skew_aware_left_join

# A set's id is the sum of its shingle hashes.
_SET_SCHEMA = "set_id long, size long"


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their shingles' Jaccard similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so rounding cannot drop pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6)


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked documents. In a large cluster where only some pairs meet the threshold, counting
    links requires verifying every pair; otherwise only connectivity has to be established.

    Ids must be integers. ASCII letters are lowercased, and a text shorter than one shingle becomes
    a single shingle. Null and blank texts have no shingles or links. Long texts are not truncated.
    Duplicate rows count once. A row with a null id has no links and a null component.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, doc_id, text)
    threshold = similarity.fraction
    summarize = partial(_summarize_sets, similarity.shingle_words)
    members = with_struct_fields(
        texts, apply_text_udf(summarize, _SET_SCHEMA, F.col("text"))
    ).drop("text")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    members = settle(
        members.withColumn("set_id", F.when(is_eligible, F.col("set_id"))).distinct()
    )
    sets = members.dropna().groupBy("set_id", "size")
    sets = settle(sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))

    records = _sort_tokens_by_frequency(
        _shared_shingles(texts, sets, similarity), sets, threshold
    )
    records, cluster_links = resolve_dense_clusters(records, threshold, count_links)
    links = blocks.find_links(records, threshold).union(cluster_links)

    components = skew_aware_left_join(
        sets.drop("size"), connected_components(links.select("node", "root")), "node"
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, node, doc_id) AS component_id",
    ]
    if count_links:
        link_counts = settle(
            links.groupBy("node").agg(F.sum("partners").alias("partners"))
        )
        components = skew_aware_left_join(components, link_counts, "node")
        columns.append("coalesce(partners, 0) + coalesce(copies - 1, 0) AS n_links")
    return skew_aware_left_join(members, settle(components), "set_id").selectExpr(
        *columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest document id in each component.

    Unlinked rows, such as those with no words or a null id, are all retained.
    """
    components = jaccard_join(
        docs, similarity, count_links=False, doc_id=doc_id, text=text
    )
    join_key = unique_column_name(docs, "_first")
    canonical_ids = settle(
        components.filter("doc_id = component_id").select(
            F.col("doc_id").alias(join_key)
        )
    )
    deduplicated = docs.join(
        canonical_ids, quoted_col(doc_id) == F.col(join_key), "left_semi"
    ).dropDuplicates([doc_id])
    return deduplicated.union(docs.filter(quoted_col(doc_id).isNull()))


def _shared_shingles(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the shared shingles, as ``tokens``, of sets with enough to reach the threshold."""
    n_postings = sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    extract = partial(_set_postings, similarity.shingle_words)
    shared = find_repeated_postings(
        texts.dropna().select("text"), extract, n_postings, _SET_SCHEMA
    )
    shared = shared.filter(F.size("key") >= _min_overlap(similarity.fraction))
    return settle(shared.groupBy("set_id").agg(F.first("key").alias("tokens")))


def _sort_tokens_by_frequency(
    shared: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sort each set's ``tokens`` by frequency across these sets and compute its prefix length."""
    postings = shared.select("set_id", F.explode("tokens").alias("token"))
    token_counts = settle(postings.groupBy("token").count().filter("count > 1"))
    ranked_tokens = F.collect_list(blocks.ranked_token(F.col("token"), F.col("count")))
    records = skew_aware_left_join(postings, token_counts, "token").groupBy("set_id")
    records = records.agg(F.sort_array(ranked_tokens).alias("tokens")).join(
        sets, "set_id"
    )
    n_prefix = (F.size("tokens") - _min_overlap(threshold) + 1).cast("int")
    return settle(
        blocks.with_blocking_keys(
            records.withColumn("n_prefix", n_prefix).filter("n_prefix > 0")
        )
    )


def _min_overlap(threshold: Fraction) -> Column:
    return F.expr(f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1")


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as offsets and values."""
    words = Words.of(texts, fold_case=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = words.shingles(width)[ranges(words.bounds[:-1], counts)].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return sizes_to_offsets(list_sums(is_first, offsets)), shingles[is_first]


def _summarize_sets(width: int, texts: pa.Array) -> pa.Array:
    offsets, shingles = _shingle_sets(width, texts)
    return arrow_structs(set_id=list_sums(shingles, offsets), size=np.diff(offsets))


def _set_postings(width: int, batch: pa.RecordBatch) -> Postings:
    offsets, shingles = _shingle_sets(width, batch["text"])
    set_ids, first_indices = np.unique(list_sums(shingles, offsets), return_index=True)
    sizes = np.diff(offsets)[first_indices]
    keys = shingles[ranges(offsets[first_indices], sizes)]
    return Postings(
        arrow_structs(set_id=set_ids, size=sizes),
        sizes_to_offsets(sizes),
        {"key": keys},
    )
