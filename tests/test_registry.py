"""Test model registry transitions against a reference that applies runs sequentially."""

import itertools
from datetime import datetime

from pyspark.sql import functions as F

from modelyard.operators import registry
from modelyard.runtime import create_literal_df, materialize
from tests.helpers import collect_sorted_tuples

ENTRY_SCHEMA = "project_name string, src_run_dt timestamp_ntz, train_job_id string"


def test_apply_training_runs_is_chronological_and_idempotent(spark):
    entries, runs, expected = [], [], []
    initial_tags = (
        [],
        ["archived"],
        ["production"],
        ["production", "production", "Production"],
    )
    outcomes = itertools.product((0, 1), repeat=3)
    for case_id, (tags, wins) in enumerate(itertools.product(initial_tags, outcomes)):
        project = f"p{case_id}"
        state = {f"old{i}": tag for i, tag in enumerate(tags)}
        entries += [
            (project, datetime(2021, 1, 1), job_id, tag, ["x"])
            for job_id, tag in state.items()
        ]
        for day, won in enumerate(wins, start=1):
            runs.append((project, datetime(2022, 1, day), f"new{day}", bool(won)))
            tag = "production" if won or not state else "archived"
            state = (dict.fromkeys(state, "archived") if won else state) | {
                f"new{day}": tag
            }
        expected += [
            (project, job_id, tag, ["x"] * ("old" in job_id))
            for job_id, tag in state.items()
        ]

    before_df = create_literal_df(
        spark, entries, f"{ENTRY_SCHEMA}, tag string, pred_job_ids array<string>"
    )
    runs_df = create_literal_df(spark, reversed(runs), f"{ENTRY_SCHEMA}, won boolean")
    after_df = materialize(registry.apply_training_runs(before_df, runs_df))
    assert collect_sorted_tuples(after_df.drop("src_run_dt")) == sorted(expected)
    assert collect_sorted_tuples(
        registry.apply_training_runs(after_df, runs_df)
    ) == collect_sorted_tuples(after_df)


def test_record_prediction_is_idempotent_and_updates_only_production(spark):
    columns = ("tag", "pred_bq_path", "pred_bq_paths", "pred_job_id", "pred_job_ids")
    schema = ", ".join(f"{name} string" for name in columns)
    rows = [
        ("production", "z", '["z", "z"]', None, None),
        ("archived", "b", '["b", "a"]', "j", "["),
    ]
    entries_df = registry.parse_histories(create_literal_df(spark, rows, schema))
    for _ in range(2):
        entries_df = registry.record_prediction(entries_df, F.lit("new"), F.lit("job"))
        assert collect_sorted_tuples(entries_df) == [
            ("archived", "b", ["a", "b"], "j", []),
            ("production", "new", ["new", "z"], "job", ["job"]),
        ]


def test_apply_series_winners_archives_and_prunes_idempotently(spark):
    days = [datetime(2022, 1, day) for day in range(1, 5)]
    rows = [("won", day, "production") for day in days[:3]] + [
        ("idle", days[0], "production")
    ]
    entries_df = create_literal_df(
        spark, rows, "sku string, src_run_dt timestamp_ntz, tag string"
    )
    winners_df = create_literal_df(
        spark, [("won", days[3]), ("new", days[3])], entries_df.drop("tag").schema
    )
    for _ in range(2):
        entries_df = materialize(
            registry.apply_series_winners(entries_df, winners_df, keep=2)
        )
        assert collect_sorted_tuples(entries_df) == [
            ("idle", days[0], "production"),
            ("new", days[3], "production"),
            ("won", days[2], "archived"),
            ("won", days[3], "production"),
        ]
