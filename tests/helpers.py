"""Test helpers for comparing results."""

from __future__ import annotations

import math
import os
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd

from modelyard.runtime import get_shared_dir
from modelyard.sources.tables import SCHEMAS

# Rounded values can differ by one in the last digit, depending on summation order.
COLUMN_TOLERANCES = {"drift": 1e-6, "mape": 0.01, "best_error": 0.01}


def list_shared_dir(spark):
    """Return the entry names in the session's shared directory."""
    return set(os.listdir(urlparse(get_shared_dir(spark)).path))


def collect_sorted_tuples(rows, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=_order)


def read_pandas(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_to_pandas(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result_df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = collect_sorted_tuples(result_df)
    assert len(actual) == len(expected)
    tolerances = [
        next(
            (
                1.01 * tol
                for substring, tol in COLUMN_TOLERANCES.items()
                if substring in c
            ),
            1e-9,
        )
        for c in columns
    ]
    for actual_row, expected_row in zip(actual, sorted(expected, key=_order)):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores):
    """Compute the AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (margins > 0).mean() + (margins == 0).mean() / 2


def _values_match(got, wanted, slack):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=slack)
    return got == wanted and type(got) is type(wanted)


def _order(row):
    """Return a sort key with non-floats first, so floating-point error does not reorder rows."""
    exact = [
        (1, v) if v is not None and not isinstance(v, float) else (0,) for v in row
    ]
    floats = [
        ((2,) if math.isnan(v) else (1, v)) if isinstance(v, float) else (0,)
        for v in row
    ]
    return exact, floats
