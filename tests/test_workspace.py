"""Test that a workspace cleans up only the data it created."""

import pytest

from modelyard.runtime import materialize
from modelyard.sources.workspace import Workspace
from tests.helpers import list_shared_dir, collect_sorted_tuples


def test_cleanup_removes_only_workspace_data(spark):
    external_df = materialize(spark.range(3))
    entries_before = list_shared_dir(spark)
    with Workspace(spark) as workspace:
        assert collect_sorted_tuples(workspace.store(external_df)) == [(0,), (1,), (2,)]
        assert workspace.store(external_df.limit(0)).isEmpty()
        with pytest.raises(KeyError):
            workspace.discard(external_df)
    assert list_shared_dir(spark) <= entries_before and external_df.count() == 3
