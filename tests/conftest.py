"""Fixtures for the shared Spark session, sample tables and forcing large-data query plans."""

from __future__ import annotations

import os

import pytest

from modelyard import runtime
from modelyard.sources.store import Store
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = runtime.build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs to use the sliced, salted and sharded plans meant for large inputs."""
    monkeypatch.setattr(runtime, "TASK_ROWS", 20)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 2_000)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
