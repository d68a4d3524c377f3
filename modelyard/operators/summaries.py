"""Numeric drift estimation between any two days, using bounded-size summaries (sketches).

Each summary stores knots of the day's distribution: values with their exact dense rank and exact
cumulative count. The trimmed range depends on the union of both days' distinct values, so a summary
also stores the distinct values with the smallest hashes (a bottom-k sample). Intersecting two such
samples gives an estimate of how many values the days have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import deterministic_uniform
from modelyard.operators.comparison import Comparison
from modelyard.operators.distances import DECIMALS, TRIM_PERCENTILES, rank_values
from modelyard.runtime import create_literal_df

# A summary holds at most three times this many knots and four times this many sampled values.
RESOLUTION = 1024

_SUMMARY_ARRAY_COLUMNS = ("knots", "ranks", "counts", "draws", "sampled")


def summarize(comparison: Comparison, resolution: int = RESOLUTION) -> DataFrame:
    """Build one summary row per day and feature from a comparison created by ``days_alone``."""
    weight = F.expr("if(value IS NULL, 0, p)")
    ranked = rank_values(comparison).accumulate(
        running={"so_far": weight}, totals={"n_values": (F.sum, weight)}
    )
    crosses_quantile_sql = (
        f"position * {resolution} DIV n_distinct > (position - 1) * {resolution} DIV n_distinct OR "
        f"so_far * {resolution} DIV n_values > (so_far - p) * {resolution} DIV n_values"
    )
    is_knot = F.expr(
        f"if(value IS NULL, false, position = 1 OR {crosses_quantile_sql})"
    )
    sample_size = 4 * resolution
    uniform_hash = deterministic_uniform(0, "summary", "value").alias("draw")
    is_sampled = F.col("value").isNotNull() & (
        uniform_hash * F.col("n_distinct") < sample_size
    )
    knots = F.collect_list(F.when(is_knot, F.struct("value", "position", "so_far")))
    sample = F.collect_list(F.when(is_sampled, F.struct(uniform_hash, "value")))
    return (
        ranked.rows.groupBy(*comparison.feature_keys)
        .agg(
            F.max("n_values").alias("n_values"),
            F.sort_array(knots).alias("knot"),
            F.slice(F.sort_array(sample), 1, sample_size).alias("sample"),
        )
        .select(
            *comparison.feature_keys,
            "n_values",
            "knot.value",
            "knot.position",
            "knot.so_far",
            "sample.draw",
            "sample.value",
        )
        .toDF(*comparison.feature_keys, "n_values", *_SUMMARY_ARRAY_COLUMNS)
    )


def _cumulative_value_at(
    summary: Mapping[str, np.ndarray], field: str, points: np.ndarray
) -> np.ndarray:
    """Return the rank or cumulative count at the last knot less than or equal to each point."""
    return np.append(0, summary[field])[
        np.searchsorted(summary["knots"], points, side="right")
    ]


def _estimate_earth_mover(
    p: Mapping[str, np.ndarray], q: Mapping[str, np.ndarray]
) -> float | None:
    if not len(p["knots"]) or not len(q["knots"]):
        return None
    if p["knots"][0] > q["knots"][-1] or q["knots"][0] > p["knots"][-1]:
        return 1.0
    grid = np.union1d(p["knots"], q["knots"])
    sampling_rate = min(
        1.0 if len(s["draws"]) == s["ranks"][-1] else s["draws"][-1] for s in (p, q)
    )
    sample_overlap = np.searchsorted(
        np.intersect1d(p["sampled"], q["sampled"]), grid, side="right"
    )
    p_ranks = _cumulative_value_at(p, "ranks", grid)
    q_ranks = _cumulative_value_at(q, "ranks", grid)
    estimated_overlap = np.minimum(
        sample_overlap / sampling_rate, np.minimum(p_ranks, q_ranks)
    )
    pooled_ranks = np.maximum.accumulate(p_ranks + q_ranks - estimated_overlap)
    trim_ranks = [
        pooled_ranks[-1] * percentile // 100 for percentile in TRIM_PERCENTILES
    ]
    first, last = np.searchsorted(pooled_ranks, trim_ranks, side="right")
    if first == last:
        return 0.0
    cdfs = []
    for summary in (p, q):
        mass = np.diff(_cumulative_value_at(summary, "counts", grid), prepend=0)[
            first : last + 1
        ]
        if not mass.any():
            return None
        cdfs.append(mass.cumsum()[:-1] / mass.sum())
    widths = np.diff(grid[first : last + 1])
    return round(float(np.abs(cdfs[0] - cdfs[1]) @ widths / widths.sum()), DECIMALS)


def _estimate_drift_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_numpy_arrays(summary: pa.StructScalar) -> dict[str, np.ndarray]:
        return {
            name: summary[name].values.to_numpy() for name in _SUMMARY_ARRAY_COLUMNS
        }

    for batch in batches:
        drifts = [
            _estimate_earth_mover(to_numpy_arrays(p), to_numpy_arrays(q))
            for p, q in zip(batch["p"], batch["q"])
        ]
        yield batch.drop_columns(["p", "q"]).append_column(
            "drift", pa.array(drifts, pa.float64())
        )


def estimate_drift(
    summaries: DataFrame, date_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Estimate each feature's earth mover's distance for the given (``dt``, ``base_dt``) pairs."""
    packed = summaries.select(
        "dt", "feature", "n_values", F.struct(*_SUMMARY_ARRAY_COLUMNS)
    )
    paired = (
        create_literal_df(
            summaries.sparkSession, date_pairs, "dt string, base_dt string"
        )
        .join(packed.toDF("dt", "feature", "n_values", "p"), "dt")
        .join(
            packed.toDF("base_dt", "feature", "n_base_values", "q"),
            ["base_dt", "feature"],
        )
        .select("dt", "base_dt", "feature", "n_values", "n_base_values", "p", "q")
    )
    return paired.mapInArrow(
        _estimate_drift_batches, paired.drop("p", "q").schema.add("drift", "double")
    )
