"""Test that streaming jobs do not lose or duplicate rows on restart or batch replay."""

from datetime import date

import pytest

from modelyard.operators.series import SeriesLayout
from modelyard.plans.projects import INCOME
from modelyard.queries import streams
from modelyard.queries.features_sql import CATEGORY_CODES_EXTEND
from modelyard.queries.recovery import with_commit_failure
from modelyard.runtime import create_literal_df
from modelyard.streaming import monitors, serving, sinks, upkeep
from modelyard.streaming.inbox import (
    run_available_now,
    build_foreach_batch_writer,
    read_inbox,
)
from tests.helpers import (
    pairwise_auc,
    read_pandas,
    run_sql_to_pandas,
    collect_sorted_tuples,
)

SCHEMA = "dt string, colour string"


def run_with_commit_failure(spark, store, build_writer, table_name):
    """Stream two batches, fail the second commit, then restart and return the table's rows."""
    inbox = store.new_folder("inbox")
    create_literal_df(spark, [("d1", "red"), (None, None)], SCHEMA).write.parquet(
        f"{inbox}/1"
    )
    run_available_now(build_writer(read_inbox(spark, inbox, SCHEMA), store))
    first_batch_rows = collect_sorted_tuples(store.table(table_name).read())
    create_literal_df(spark, [("d1", "blue"), ("d2", "red")], SCHEMA).write.parquet(
        f"{inbox}/2"
    )
    with pytest.raises(Exception, match="Stopped"):
        run_available_now(
            build_writer(
                read_inbox(spark, inbox, SCHEMA),
                with_commit_failure(store, table_name, 2),
            )
        )
    assert collect_sorted_tuples(store.table(table_name).read()) == first_batch_rows
    run_available_now(build_writer(read_inbox(spark, inbox, SCHEMA), store))
    return collect_sorted_tuples(store.table(table_name).read())


def test_quality_monitor_recovers_from_commit_failure(spark, store):
    def build_writer(stream_df, target_store):
        return monitors.monitor_quality(
            stream_df, ["colour"], target_store.table("report")
        )

    expected = [("", 1, 1, 1, False), ("d1", 2, 0, 0, True), ("d2", 1, 0, 0, True)]
    assert run_with_commit_failure(spark, store, build_writer, "report") == expected


def test_category_encoding_recovers_from_commit_failure(spark, store):
    def build_writer(stream_df, target_store):
        mapping_table = target_store.table("codes")
        encoded_table = target_store.table("rows")
        return upkeep.encode_stream(stream_df, ["colour"], mapping_table, encoded_table)

    expected = [(None, 0), ("d1", 1), ("d1", 2), ("d2", 1)]
    assert run_with_commit_failure(spark, store, build_writer, "rows") == expected
    codes = collect_sorted_tuples(store.table("codes").read(), "code", "category")
    assert codes == [(0, "None"), (1, "red"), (2, "blue")]


def test_deduplication_recovers_from_commit_failure(spark, store):
    def build_writer(stream_df, target_store):
        table = target_store.table("seen")
        deduped_df = serving.deduplicate_stream(stream_df.dropna(), ["colour"])
        return build_foreach_batch_writer(
            deduped_df,
            table,
            lambda df, batch_id: table.append(df, str(batch_id)),
            "update",
        )

    assert run_with_commit_failure(spark, store, build_writer, "seen") == [
        ("blue", "d1"),
        ("red", "d1"),
    ]


def test_upsert_ignores_stale_and_replayed_batches_and_writes_only_deltas(spark, store):
    table = upkeep.LatestValueTable(
        store.table("current"), SeriesLayout("k", "t", "v"), ["loaded"]
    )
    schema = "k string, t date, v bigint, loaded int"
    day = date(2022, 3, 5)
    table.upsert(
        create_literal_df(spark, [(f"k{n}", day, 2, 1) for n in range(500)], schema), 0
    )
    for batch_id, (value, loaded_at) in enumerate(
        [(3, 5), (9, 4), (3, 5), (None, 9)], start=1
    ):
        updates_df = create_literal_df(spark, [("k0", day, value, loaded_at)], schema)
        table.upsert(updates_df, batch_id)
        table.upsert(updates_df, batch_id)
        assert table.deltas.read(parts=[str(batch_id)]).count() == (value is not None)
    assert table.deltas.version().number == 5
    assert collect_sorted_tuples(table.read(schema).groupBy("v").count()) == [
        (2, 499),
        (3, 1),
    ]


def test_append_batch_compacts_parts_and_skips_replayed_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sinks, "FAN_IN", 3)
    table, part_counts = store.table("numbers"), []
    for batch_id in range(10):
        sinks.append_batch(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        sinks.append_batch(table, spark.range(99), batch_id // 2)
        part_counts.append(len(table.version().parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(10)]


def test_upsert_counts_rewrites_only_affected_date_partitions(spark, store):
    table = store.table("counts")
    schema = "dt string, bin int, n bigint"
    initial_df = create_literal_df(
        spark, [("a/", 1, 1), ("a/", 2, 1), ("", 1, 4)], schema
    )
    sinks.upsert_counts(table, initial_df, "n")
    parts_before = table.version().parts
    day_counts_df = sinks.upsert_counts(
        table, create_literal_df(spark, [("a/", 2, 7)], schema), "n"
    )
    assert collect_sorted_tuples(day_counts_df) == [("a/", 1, 1), ("a/", 2, 7)]
    assert (
        len(parts_before.items() & table.version().parts.items()) == 1
        and table.read().count() == 3
    )


def test_streamed_category_codes_extend_stored_mapping_without_gaps(spark, awkward_dir):
    result = streams.stream_category_codes(spark, awkward_dir).toPandas()
    expected = run_sql_to_pandas(awkward_dir, CATEGORY_CODES_EXTEND)
    for join_keys in (["feature", "category"], ["feature", "code"]):
        assert len(result.merge(expected, on=join_keys)) == len(result) == len(expected)
    existing = result.dropna(subset="stored_code")
    assert (
        len(existing) == (~expected["is_new"]).sum()
        and (existing["code"] == existing["stored_code"]).all()
    )
    records = read_pandas(awkward_dir, "income_records")
    assert result["n_rows"].sum() == len(records) * len(INCOME.categorical)
    race_counts = result[result["feature"] == "race"].set_index("category")["n_rows"]
    assert (
        race_counts.to_dict() == records["race"].fillna("None").value_counts().to_dict()
    )


def test_each_transaction_is_scored_exactly_once(spark, data_dir):
    scored = streams.stream_fraud_scoring(spark, data_dir).toPandas()
    transactions = read_pandas(data_dir, "card_transactions")
    assert sorted(scored["txn_id"]) == sorted(set(transactions["txn_id"]))
    assert (scored["flagged"] == (scored["pred_score"] >= 0.9)).all()
    holdout = scored[scored["dt"] != "2022-06-13"]
    assert pairwise_auc(holdout["class_label"], holdout["pred_score"]) > 0.8
