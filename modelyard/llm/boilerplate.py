"""Remove boilerplate lines shared by many sites, using only Spark SQL.

Lines are counted by the number of distinct sites they appear on, so a site-specific footer is kept
however often it occurs, while a common cookie notice is removed. The count for each line hash is
estimated with a HyperLogLog sketch, whose size is bounded regardless of cardinality. Only lines
whose estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import attach, let, quoted_col, settle, unique_column_name
from modelyard.operators.skew import skew_aware_left_join

_WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateRule:
    """Settings that classify a line as boilerplate if it appears on at least ``min_sites`` sites.

    Each sketch has 2^sketch_bits buckets. With ``keep_first``, the line is kept in the document
    with the smallest id, so one copy of a widely syndicated article remains in the corpus.
    """

    min_sites: int = 10
    sketch_bits: int = 12
    keep_first: bool = False

    @property
    def margin(self) -> int:
        """The margin around the threshold (six standard errors) that triggers an exact count."""
        return math.ceil(6 * 1.04 / math.sqrt(2**self.sketch_bits) * self.min_sites)


def find_boilerplate_lines(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_sites``, ``is_exact`` and ``first_id`` for each boilerplate ``line_hash``."""
    site_docs = docs.select(
        quoted_col(id_col), F.xxhash64(quoted_col(site_col)), quoted_col(text_col)
    )
    lines = _explode_line_hashes(site_docs.toDF("doc_id", "site", "text"))
    first_id = F.min("doc_id").alias("first_id")
    # Each task builds partial sketches, which are merged after the shuffle.
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", rule.sketch_bits))
    estimates = lines.groupBy("line_hash").agg(estimate.alias("n_sites"), first_id)
    candidates = settle(
        estimates.filter(F.col("n_sites") >= rule.min_sites - rule.margin)
    )
    is_borderline = F.col("n_sites") <= rule.min_sites + rule.margin

    borderline = candidates.filter(is_borderline).select(
        "line_hash", F.lit(True).alias("is_exact")
    )
    exact = (
        skew_aware_left_join(lines, borderline, "line_hash")
        .filter("is_exact")
        .groupBy("line_hash", "is_exact")
    )
    exact = exact.agg(F.count_distinct("site").alias("n_sites"), first_id)
    approximate = candidates.filter(~is_borderline).withColumn("is_exact", F.lit(False))
    return settle(
        approximate.unionByName(exact.filter(F.col("n_sites") >= rule.min_sites))
    )


def remove_boilerplate(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from each text, and add or replace ``n_removed_lines``.

    Lines are split on ``\\n`` and compared after trimming whitespace. Blank lines and line order
    are preserved, and a text with all its lines removed becomes empty. The ``min_sites`` threshold
    is inclusive. All rows and columns are kept. Null and empty texts are unchanged, duplicate rows
    get the same result and do not raise the site count, all null sites count as one site, and a
    row with a null id is never treated as the first occurrence.
    """
    boilerplate = find_boilerplate_lines(docs, rule, site_col, id_col, text_col)
    boilerplate = boilerplate.select("line_hash", "n_sites", "first_id")
    row_key = F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("text_hash"),
    )
    lines = _explode_line_hashes(
        docs.select(row_key, quoted_col(text_col)).toDF("row", "text")
    )
    lines_to_remove = skew_aware_left_join(lines, boilerplate, "line_hash").filter(
        "n_sites IS NOT NULL"
    )
    if rule.keep_first:
        lines_to_remove = lines_to_remove.filter("row.id IS NULL OR row.id != first_id")
    removals = settle(lines_to_remove.groupBy("row").agg(F.collect_set("position")))

    temp_col = unique_column_name(docs, "_cuts")
    positions = F.col(temp_col)
    updates = {
        text_col: F.when(positions.isNull(), quoted_col(text_col)).otherwise(
            _remove_lines(quoted_col(text_col), positions)
        ),
        "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
    }
    return attach(docs, row_key, removals, temp_col).withColumns(updates).drop(temp_col)


def _explode_line_hashes(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into the ``position`` and ``line_hash`` of each non-blank line."""
    lines = rows.select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    hashed = lines.filter(trimmed != "").withColumn("line_hash", F.xxhash64(trimmed))
    return hashed.drop("text", "line")


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(remaining, lambda position: F.get(lines, position)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
