"""Test versioned tables, publishing, imports and exports."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from modelyard import runtime
from modelyard.functions.dates import Period, same_day
from modelyard.queries.recovery import Stopped, with_commit_failure
from modelyard.runtime import create_literal_df
from modelyard.sources import imports
from modelyard.sources.exports import FORMAT_OPTIONS, FileExport
from modelyard.sources.folders import Folder
from modelyard.sources.store import Store
from tests.helpers import collect_sorted_tuples

DAY = date(2022, 6, 18)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_table_update_reads_current_data_and_retains_version_history(spark, store):
    table = store.table("numbers")
    assert not table.exists()
    table.replace(spark.range(2))
    for _ in range(5):
        table.update(lambda df: df.selectExpr("id + 10 AS id"), "id bigint")
    table.update(lambda df: df, "id bigint")
    assert table.version().number == 6
    assert collect_sorted_tuples(table.read()) == [(50,), (51,)]
    assert collect_sorted_tuples(table.read(2)) == [(10,), (11,)]


def test_failed_commit_preserves_previous_version(spark, store):
    store.table("numbers").replace(spark.range(2))
    with pytest.raises(Stopped):
        with_commit_failure(store, "numbers", 2).table("numbers").replace(
            spark.range(9)
        )
    assert store.table("numbers").read().count() == 2


def test_conflicting_update_fails_and_preserves_concurrent_write(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))

    def transform_with_concurrent_write(df):
        table.replace(spark.range(3))
        return df.union(df)

    with pytest.raises(FileExistsError):
        table.update(transform_with_concurrent_write, "id bigint")
    assert table.read().count() == 3


def test_append_is_idempotent_per_part(spark, store):
    table = store.table("numbers")
    for part in ("a", "b", "a"):
        table.append(spark.range(2), part)
    assert table.read().count() == 4


def test_reading_missing_table_raises_descriptive_error(store):
    with pytest.raises(FileNotFoundError, match="no committed table"):
        store.table("missing").read()
    assert store.table("missing").read_or_empty("id bigint").dtypes == [
        ("id", "bigint")
    ]


def test_published_aliases_share_files_and_are_replaced_independently(spark, store):
    store.publish(spark.range(2), "set_2022-07-05T02_00_00", "set")
    extra_column_df = spark.range(3).selectExpr("id", "'new' AS extra")
    store.publish(extra_column_df, "set_2022-07-06T02_00_00", "set")
    latest_df = store.published("set")
    snapshot_df = store.published("set_2022-07-06T02_00_00")
    assert sorted(latest_df.inputFiles()) == sorted(snapshot_df.inputFiles())
    assert latest_df.columns == ["id", "extra"]
    assert store.published("set_2022-07-05T02_00_00").count() == 2


def test_published_tables_are_restored_after_catalog_entries_are_dropped(
    spark, tmp_path
):
    writer = Store(spark, f"{tmp_path}/a store", "forgotten")
    writer.publish(spark.range(2), "set_2022-07-05T02_00_00", "set")
    writer.publish(spark.range(3), "set_2022-07-06T02_00_00", "set")
    imports.build_datamodel(
        writer, "doubled", "SELECT 2 * id AS id FROM forgotten.set", {}
    )
    for table in spark.catalog.listTables("forgotten"):
        spark.sql(f"DROP TABLE forgotten.{table.name}")

    reader = Store(spark.newSession(), writer.root, "forgotten")
    query = "FROM forgotten.set_2022_07_05t02_00_00 UNION ALL FROM forgotten.doubled"
    imported_df = imports.run_query(reader.spark, query, {}, same_day(DAY))
    assert collect_sorted_tuples(imported_df) == [(0,), (0,), (1,), (2,), (4,)]
    assert (
        reader.spark.table("forgotten.set").count()
        == reader.files_of("set").read().count()
        == 3
    )
    assert not list((tmp_path / "a store/published/set").rglob("*.parquet"))
    writer.publish(spark.range(4), "set_2022-07-07T02_00_00", "set")
    assert reader.published("set").count() == 4


def test_relative_store_root_resolves_to_absolute_uri(spark):
    assert Store(spark, "some/folder").root.startswith("file:/")


def test_publish_does_not_drop_managed_table(spark, store):
    store.publish(spark.range(1), "first")
    spark.range(4).write.saveAsTable(store.catalog_name("owned"))
    with pytest.raises(ValueError, match="not an external table"):
        store.publish(spark.range(1), "owned")
    assert store.published("owned").count() == 4


def test_import_prunes_partitions_and_records_query(spark, store):
    days = [
        "2022-06-17",
        "2022-06-18",
        "2022-06-17x",
        "2022/06/18",
        "x" * 2000,
        "",
        None,
    ]
    df = create_literal_df(spark, enumerate(days), "id int, dt string")
    partitioned_df = imports.write_partitioned_by_day(store.table("filed"), df)
    assert collect_sorted_tuples(
        partitioned_df.selectExpr("id", "coalesce(dt, malformed_dt)")
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(partitioned_df.filter("dt IS NULL"), "id") == [
        (4,),
        (5,),
        (6,),
    ]

    query = imports.build_date_range_query("filed", ["malformed_dt"])
    period = Period(date(2022, 6, 17), DAY)
    imported_df = imports.import_dataset(
        store.table("imported"), query, {"filed": partitioned_df}, period
    )
    assert collect_sorted_tuples(imported_df) == [(0, "2022-06-17"), (1, "2022-06-18")]
    assert store.table("imported").version().notes["query"] == query
    plan = imports.run_query(
        spark, query, {"filed": partitioned_df}, same_day(DAY)
    )._jdf.queryExecution()
    assert "PartitionFilters: [isnotnull(dt" in plan.toString()


def test_imports_can_read_tables_and_views_created_by_sql(spark, store):
    imports.build_datamodel(
        store, "doubled", "SELECT 2 * id AS x FROM {n}", {"n": spark.range(3)}
    )
    view = store.catalog_name("large")
    statement = f"CREATE VIEW {view} AS SELECT * FROM {store.catalog_name('doubled')} WHERE x > 0"
    imports.run_statement(spark, statement, {})
    imported_df = imports.run_query(spark, f"SELECT * FROM {view}", {}, same_day(DAY))
    assert collect_sorted_tuples(imported_df) == [(2,), (4,)]


def test_result_files_are_merged_by_column_name(spark, store):
    folder = store.new_folder("results")
    spark.range(0).selectExpr("id", "1 AS part").write.partitionBy("part").parquet(
        folder
    )
    assert imports.merge_result_files(
        store.table("all"), folder, "id bigint"
    ).columns == ["id"]
    spark.sql("SELECT 1L AS id, 0.5D AS a").write.parquet(f"{folder}/one")
    spark.sql("SELECT 0.25D AS b, 2L AS id").write.parquet(f"{folder}/nested/two")
    merged_df = imports.merge_result_files(store.table("all"), folder, "id bigint")
    assert collect_sorted_tuples(merged_df, "id", "a", "b") == [
        (1, 0.5, None),
        (2, None, 0.25),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_exports_round_trip_and_overwrite_only_target_date(spark, store, file_format):
    # Synthetic names covering quoting, escaping, whitespace and null handling in text formats.
    names = [
        " padded\t",
        'say "hi", ok',
        "two\r\nlines\r",
        "back\\slash\\",
        "#x",
        "é😀",
        "",
        None,
    ]
    df = create_literal_df(
        spark, [(name, 0.1 + 0.2) for name in names], "name string, x double"
    )
    export = FileExport(store.new_folder("exports"), [file_format])
    export(df, date(2022, 6, 17))
    export(df, DAY)
    replace(
        export, transform=lambda predictions_df: predictions_df.filter("name = '#x'")
    )(df, DAY)
    assert collect_sorted_tuples(
        export.read(spark, file_format, date(2022, 6, 17))
    ) == collect_sorted_tuples(df)
    spark_reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    assert collect_sorted_tuples(
        spark_reader.load(f"{export.root}/{file_format}/{DAY}"), "name"
    ) == [("#x",)]


def test_export_backs_up_previous_output_and_refuses_to_overwrite_other_data(
    spark, store
):
    export = FileExport(store.new_folder("exports"))
    export(spark.range(3), DAY)
    export(spark.range(0), DAY)
    assert export.read(spark, "parquet", DAY).count() == 0
    (backup_name,) = Folder(spark, f"{export.root}/_replaced").names()
    assert spark.read.parquet(f"{export.root}/_replaced/{backup_name}").count() == 3

    spark.range(1).write.parquet(export.folder("parquet", date(2022, 1, 1)))
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export(spark.range(3), date(2022, 1, 1))


def test_unknown_export_formats_are_rejected():
    with pytest.raises(ValueError, match="formats"):
        FileExport("anywhere", ["xlsx"])
