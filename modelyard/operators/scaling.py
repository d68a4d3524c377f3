"""Standard scaling of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import finite_number_sql


def standard_scale(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale the columns to mean 0 and population standard deviation 1.

    Missing values are excluded from the statistics and left unchanged. A constant column becomes 0.
    """
    if not columns:
        return rows
    finite_exprs = [finite_number_sql(name) for name in columns]
    stats = rows.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))" for x in finite_exprs)
    ).first()
    scaled = {}
    for name, (mean, stddev, min_value, max_value) in zip(columns, stats):
        if min_value == max_value:
            mean = min_value
            stddev = 1.0
        scaled[name] = (F.col(name) - F.lit(mean).cast("double")) / stddev
    return rows.withColumns(scaled)
