"""Data quality and drift reports that are updated incrementally from a stream.

Rows count towards their own ``dt`` however late they arrive, so there is no watermark. State holds
daily counts, so it grows with the number of days and categories rather than rows. Each micro-batch
overwrites only the daily partitions it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.functions.columns import is_finite
from modelyard.operators.comparison import describe
from modelyard.operators.distances import (
    count_overlap,
    hellinger,
    histogram_bin,
    trim_bounds,
)
from modelyard.operators.quality import missing_value_counts
from modelyard.runtime import materialize
from modelyard.sources.store import Table
from modelyard.streaming.inbox import build_foreach_batch_writer
from modelyard.streaming.sinks import upsert_counts, overwrite_days

QUALITY_SCHEMA = (
    "dt string, n_rows bigint, n_missing bigint, n_bad_rows bigint, passed boolean"
)
DRIFT_SCHEMA = "dt string, feature string, n_values bigint, drift double, alert boolean"
HISTOGRAM_SCHEMA = "dt string, feature string, bin int, n_values bigint"


def monitor_quality(
    stream: DataFrame, columns: Sequence[str], report: Table
) -> DataStreamWriter:
    """Maintain daily row and missing-value counts in ``report``. A null ``dt`` is treated as ''."""
    counts = missing_value_counts(stream.fillna({"dt": ""}), ["dt"], columns)
    return build_foreach_batch_writer(
        counts, report, lambda batch_df, _: overwrite_days(report, batch_df), "update"
    )


def monitor_categories(
    stream: DataFrame, baseline: DataFrame, threshold: float, report: Table
) -> DataStreamWriter:
    """Maintain the daily Hellinger distance from each baseline column in ``report``."""
    baseline_counts = describe(baseline).text_counts().filter("value IS NOT NULL")
    baseline_counts = materialize(
        baseline_counts.select("feature", "value", F.col("p").alias("q"))
    )
    baseline_totals = materialize(
        baseline_counts.groupBy("feature").agg(F.sum("q").alias("q_values"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        counts = upsert_counts(
            replace(report, path=f"{report.path}/counts"), batch_df, "p"
        )
        drift = hellinger(F.col("overlap"), F.col("n_values"), F.col("q_values"))
        overwrite_days(
            report,
            counts.join(baseline_counts, ["feature", "value"], "left")
            .fillna({"q": 0})
            .groupBy("dt", "feature")
            .agg(count_overlap(), F.expr("sum(if(value IS NULL, 0, p)) AS n_values"))
            .join(baseline_totals, "feature", "left")
            .select("dt", "feature", "n_values", drift.alias("drift"))
            .withColumn("alert", F.coalesce(F.col("drift") >= threshold, F.lit(False))),
        )

    string_columns = [
        F.col(name).cast("string").alias(name) for name in baseline.columns
    ]
    unpivoted_df = stream.filter("dt IS NOT NULL").unpivot(
        "dt", string_columns, "feature", "value"
    )
    counts = unpivoted_df.groupBy("dt", "feature", "value").agg(F.count("*").alias("p"))
    return build_foreach_batch_writer(counts, report, write_batch, "update")


def monitor_histograms(
    stream: DataFrame, baseline: DataFrame, report: Table
) -> DataStreamWriter:
    """Maintain daily histograms in ``report``, using the baseline's columns and bins.

    Columns that are constant in the baseline have no bins and are excluded.
    """
    bounds = materialize(trim_bounds(describe(baseline)).filter("lo < hi"))
    bin_number = histogram_bin(F.col("value"), F.col("lo"), F.col("hi")).alias("bin")
    # The bounds are small enough to broadcast: one row per baseline column.
    counts = (
        stream.unpivot("dt", baseline.columns, "feature", "value")
        .filter(F.col("dt").isNotNull() & is_finite("value"))
        .join(F.broadcast(bounds), "feature")
        .groupBy("dt", "feature", bin_number)
        .agg(F.count("*").alias("n_values"))
    )
    return build_foreach_batch_writer(
        counts,
        report,
        lambda batch_df, _: upsert_counts(report, batch_df, "n_values"),
        "update",
    )
