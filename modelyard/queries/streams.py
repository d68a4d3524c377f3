"""Streaming jobs backfilled from the stored tables. Each query returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators.encoding import MAPPING_KEY
from modelyard.operators.metrics import CHAMPION
from modelyard.plans.projects import FRAUD, GROWTH, INCOME, MOVIES, TABLE_NAME_SQL
from modelyard.queries import inputs
from modelyard.queries.classification import fit_fraud_model, split_payments
from modelyard.queries.inputs import INCOME_DAYS, PAYMENT_DAYS, on_days
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table
from modelyard.streaming import monitors, serving, upkeep
from modelyard.streaming.inbox import replay


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count rows and missing values per day in the payment stream."""
    store = Store.scratch(spark)
    payments = read_table(spark, data_dir, "card_transactions")
    sink = store.table("quality")
    columns = [*FRAUD.features, FRAUD.label]
    replay(
        store, payments, lambda stream: monitors.monitor_quality(stream, columns, sink)
    )
    return sink.read_or_empty(monitors.QUALITY_SCHEMA)


def stream_categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily categorical drift in the income stream, using the first day as the baseline."""
    store = Store.scratch(spark)
    is_baseline = on_days(INCOME_DAYS[:1])
    records = read_table(spark, data_dir, "income_records").select(
        "dt", *INCOME.categorical
    )
    sink = store.table("drift")
    baseline = records.filter(is_baseline).drop("dt")

    def build_writer(stream: DataFrame) -> DataStreamWriter:
        threshold = INCOME.drift.categorical_drift
        return monitors.monitor_categories(
            stream.filter(~is_baseline), baseline, threshold, sink
        )

    replay(store, records, build_writer)
    return sink.read_or_empty(monitors.DRIFT_SCHEMA)


def stream_drift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build daily histograms of the payment stream, using the first day's bins."""
    store = Store.scratch(spark)
    payments = read_table(spark, data_dir, "card_transactions")
    sink = store.table("histograms")
    baseline = payments.filter(on_days(PAYMENT_DAYS[:1])).select(*FRAUD.features)
    replay(
        store,
        payments,
        lambda stream: monitors.monitor_histograms(stream, baseline, sink),
    )
    return sink.read_or_empty(monitors.HISTOGRAM_SCHEMA)


def stream_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the income stream and return the updated category mapping with row counts per code."""
    store = Store.scratch(spark)
    features = INCOME.categorical
    mapping = INCOME.mapping_table(store)
    sink = store.table("encoded")
    initial_mapping = mapping.replace(read_table(spark, data_dir, "category_codes"))
    records = read_table(spark, data_dir, "income_records").select(
        "record_id", *INCOME.features
    )
    replay(
        store,
        records,
        lambda stream: upkeep.encode_stream(stream, features, mapping, sink),
    )
    code_counts = (
        sink.read_or_empty(", ".join(f"{name} int" for name in features))
        .unpivot([], features, "feature", "code")
        .groupBy("feature", "code")
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        mapping.read()
        .join(
            initial_mapping.withColumnRenamed("code", "stored_code"),
            MAPPING_KEY,
            "left",
        )
        .join(code_counts, ["feature", "code"], "left")
        .selectExpr(
            *MAPPING_KEY, "stored_code", "code", "coalesce(n_rows, 0) AS n_rows"
        )
    )


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming payment once with a saved model trained on the first day's data."""
    store = Store.scratch(spark)
    payments = read_table(spark, data_dir, "card_transactions")
    model_path = store.new_folder("models")
    sink = store.table("scores")
    passthrough_columns = ["dt", FRAUD.label]
    first_day_df = inputs.labelled_payments(spark, data_dir).filter(
        on_days(PAYMENT_DAYS[:1])
    )
    fit_fraud_model(split_payments(first_day_df)).save(spark, model_path)
    replay(
        store,
        payments,
        lambda stream: serving.score_stream(
            stream, model_path, "txn_id", passthrough_columns, sink
        ),
    )
    schema = (
        "txn_id bigint, dt string, class_label int, pred_score double, flagged boolean"
    )
    return sink.read_or_empty(schema)


def stream_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row count per table and day, including late and corrected snapshots."""
    store = Store.scratch(spark)
    sink = upkeep.LatestValueTable(
        store.table("current_counts"), GROWTH.layout, GROWTH.precedence
    )

    def build_writer(stream: DataFrame) -> DataStreamWriter:
        return sink.follow(stream.withColumn("table_name", F.expr(TABLE_NAME_SQL)))

    replay(store, read_table(spark, data_dir, "table_snapshots"), build_writer)
    schema = "table_name string, snapshot_date date, row_count bigint, loaded_at timestamp_ntz"
    return sink.read(schema).select(*GROWTH.layout.columns, *GROWTH.precedence)


def stream_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's top five titles as one wide row per user in the ratings stream."""
    store = Store.scratch(spark)
    k = MOVIES.top_n
    model = inputs.load_embeddings(spark, data_dir, CHAMPION)
    sink = store.table("candidates")
    users = read_table(spark, data_dir, "movie_ratings").select("user_id")
    titles = read_table(spark, data_dir, "movie_catalog")
    replay(
        store,
        users,
        lambda stream: serving.recommend_for_new_users(stream, model, titles, k, sink),
    )
    products_ddl = ", ".join(f"product_{i + 1} string" for i in range(k))
    return sink.read_or_empty(f"user_id string, {products_ddl}")
