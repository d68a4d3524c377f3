"""Tests that each query with a reference SQL implementation returns the same result."""

from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql

QUERY_MODULES = (
    "classification",
    "datasets",
    "features",
    "forecasting",
    "monitoring",
    "recommendation",
    "registry",
    "streams",
)
# Queries that choose their execution plan based on input size.
SIZE_AWARE_QUERIES = (
    "auc_gini",
    "category_codes_backfill",
    "category_encode",
    "drift_histogram",
    "drift_quadrants",
    "numeric_drift",
    "retrieval_hit_rates",
    "roc_curve",
    "score_drift",
    "stream_user_candidates",
    "top_candidates",
    "vocabulary_lookup",
)


def _discover_cases():
    for module_name in QUERY_MODULES:
        queries = import_module(f"modelyard.queries.{module_name}")
        for name, sql in vars(
            import_module(f"modelyard.queries.{module_name}_sql")
        ).items():
            query = getattr(queries, name.lower(), None)
            if (
                name[0].isupper()
                and getattr(query, "__module__", None) == queries.__name__
            ):
                yield name.lower(), (query, sql)


CASES = dict(_discover_cases())


def check(spark, name, data_dir):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    check(spark, name, data_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_with_large_input_plans(spark, awkward_dir, as_if_large, name):
    check(spark, name, awkward_dir)
