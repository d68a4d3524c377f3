"""Copies of the sample tables with the worst edge cases their data contracts allow.

All injected values, including the malformed names, timestamps and JSON, are synthetic test data.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.tables import SCHEMAS

# Rows with the same key are duplicates, so they are corrupted identically. Key columns are
# excluded from the generic per-column corruption.
KEY_COLUMNS = {
    "card_transactions": ["txn_id"],
    "income_records": ["record_id"],
    "category_codes": ["feature", "category", "code"],
    "classifier_registry": [
        "project_name",
        "src_run_dt",
        "tag",
        "model_path",
        "train_job_id",
    ],
    "validation_scores": ["score_id", "project_name", "run_stamp"],
    "table_snapshots": ["loaded_at"],
    "series_forecasts": ["table_name", "model", "snapshot_date"],
    "series_registry": ["sku", "src_run_dt", "tag", "model", "job_id"],
    "movie_ratings": ["rating_id"],
    "movie_catalog": ["movie_id"],
    "user_vectors": ["user_id", "model"],
    "title_vectors": ["movie_title", "model"],
}
UNIQUE_KEY_TABLES = ("category_codes", "user_vectors", "title_vectors")

EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "<unknown>",
    'a "b", c\r\nd\\ ',
    "it's",
    "～",
    "\U0001f600",
    "12345678\n",
]
EDGE_CASE_JSON = [
    "[1]",
    '["a", null]',
    '["b"] x',
    "['a']",
    '{"a": "b"}',
    '"a"',
    '[ "b", "\\u00e9" ]',
]
EDGE_CASE_TIMESTAMPS = [
    "2022-02-30T02_00_00",
    "2022-7-9T2_00_00",
    "2022-07-09T02:00:00",
    "soon",
]


def _get_edge_case_values(field):
    if field.name in ("pred_bq_paths", "pred_job_ids"):
        return EDGE_CASE_JSON
    if field.name.endswith("bq_path"):
        return [
            "card_transactions/dt=",
            "card_transactions/dt=it's",
            "income_records/dt=None",
        ]
    if pa.types.is_string(field.type):
        return EDGE_CASE_STRINGS
    if pa.types.is_floating(field.type):
        return [math.nan, math.inf, -math.inf, 0.0, -0.0, 0.9, -7.5]
    if pa.types.is_integer(field.type):
        return [0, -1, 2]
    if pa.types.is_list(field.type):
        return [[], [1.0] * 31, [math.nan] * 32, [None] + [1.0] * 31]
    return []


def _inject_edge_cases(name, table):
    edge_cases = {field.name: _get_edge_case_values(field) for field in table.schema}
    for column in set(edge_cases) - {"embedding"}:
        edge_cases[column] = [None, *edge_cases[column]]
    corruption_rate = 0.3 if name == "classifier_registry" else 0.3 / len(edge_cases)
    rows = []
    for row in table.to_pylist():
        rng = random.Random(repr([row[column] for column in KEY_COLUMNS[name]]))
        for column in row:
            if column not in KEY_COLUMNS[name] and rng.random() < corruption_rate:
                row[column] = rng.choice(edge_cases[column])
        if name == "validation_scores" and rng.random() < 0.03:
            row["run_stamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
        if name == "series_forecasts" and rng.random() < 0.05:
            row["table_name"] = (
                rng.choice(EDGE_CASE_STRINGS)
                + row["table_name"]
                + rng.choice(EDGE_CASE_STRINGS)
            )
        rows += [row] * (
            1 if name in UNIQUE_KEY_TABLES else rng.choice([1, 1, 1, 1, 2, 5])
        )
    return rows


def _inject_missing_days(rows, missing_day, null_day, null_columns):
    """Drop all rows for ``missing_day`` and set ``null_columns`` to null on ``null_day``."""
    nulls = dict.fromkeys(null_columns)
    return [
        r | nulls if r["dt"] == null_day else r for r in rows if r["dt"] != missing_day
    ]


def write_edge_case_tables(source_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = _inject_edge_cases(
            name, table.slice(0, 150) if name == "movie_catalog" else table
        )
        if name == "card_transactions":
            rows = _inject_missing_days(rows, "2022-06-14", "2022-06-16", ["v14"])
        if name == "income_records":
            rows = _inject_missing_days(
                rows, "2022-07-06", "2022-07-05", ["age", "race"]
            )
        if name == "title_vectors":
            rows = [
                r
                for r in rows
                if (r["movie_title"], r["model"]) != ("<unknown>", "champion")
            ]
        schema = pa.schema([field.with_nullable(True) for field in table.schema])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), f"{target_dir}/{name}.parquet")
    return str(target_dir)
