"""Fixtures for the sample corpus and edge-case documents."""

import pandas as pd
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def corpus(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def quality_labels(data_dir):
    return pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id").quality


@pytest.fixture
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
