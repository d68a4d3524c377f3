"""Data quality checks, drift reports and retraining decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import distances, drift, profile, quality, series, summaries
from modelyard.operators.comparison import (
    IS_CURRENT,
    Comparison,
    compare,
    day_over_day,
    days_alone,
)
from modelyard.operators.embeddings import UNKNOWN_ID
from modelyard.operators.metrics import ROLES
from modelyard.operators.registry import get_champions, extract_partition_date
from modelyard.plans.projects import FRAUD, GROWTH, INCOME, MOVIES
from modelyard.queries import inputs
from modelyard.queries.inputs import INCOME_DAYS, PAYMENT_DAYS, RUN_KEYS
from modelyard.runtime import materialize, union_all
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions", spread=True)


def _daily_payment_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return day_over_day(
        _read_payments(spark, data_dir), FRAUD.features, PAYMENT_DAYS[1:]
    )


def _read_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income_records", spread=True)


def _income_category_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return day_over_day(
        _read_income(spark, data_dir), INCOME.categorical, INCOME_DAYS[1:]
    )


def data_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run day-over-day row count and missing value checks on payments."""
    payments_df = read_table(spark, data_dir, "card_transactions")
    comparison = day_over_day(payments_df, [*FRAUD.features, FRAUD.label], PAYMENT_DAYS)
    return quality.quality_check(comparison, FRAUD.drift.max_row_gap).select(
        "dt",
        "p_rows",
        "q_rows",
        "row_gap",
        "p_missing",
        "q_missing",
        "reasons",
        "passed",
    )


def feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each income feature per day and infer its type for encoding and drift detection."""
    comparison = day_over_day(
        _read_income(spark, data_dir), INCOME.features, INCOME_DAYS
    )
    return profile.feature_types(comparison, INCOME.drift.category_threshold)


def feature_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each payment column's feature type from its approximate distinct count."""
    payments_df = _read_payments(spark, data_dir)
    threshold = FRAUD.drift.category_threshold
    return profile.estimate_cardinality(
        payments_df, [*FRAUD.features, FRAUD.label], threshold
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each categorical income feature with the previous day's."""
    return distances.category_shares(_income_category_comparison(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day Hellinger distance for each categorical income feature."""
    distances_df = distances.categorical_distances(
        _income_category_comparison(spark, data_dir)
    )
    return distances_df.selectExpr(
        "dt", "feature", "n_categories", "hellinger AS drift"
    )


def drift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day histograms for each payment feature."""
    return distances.histograms(_daily_payment_comparison(spark, data_dir))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day trimmed earth mover's distance for each payment feature."""
    distances_df = distances.numeric_distances(
        _daily_payment_comparison(spark, data_dir)
    )
    return distances_df.selectExpr("dt", "feature", "lo", "hi", "earth_mover AS drift")


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day of payments once and estimate its drift from every earlier day."""
    daily_payments = days_alone(
        _read_payments(spark, data_dir), FRAUD.features, PAYMENT_DAYS
    )
    summaries_df = (
        Store.scratch(spark)
        .table("summaries")
        .replace(summaries.summarize(daily_payments))
    )
    day_pairs = [
        (day, base) for day in PAYMENT_DAYS for base in PAYMENT_DAYS if base < day
    ]
    return summaries.estimate_drift(summaries_df, day_pairs)


def mixed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily drift per income column, highest first, against baselines with ``education``."""
    comparison = day_over_day(
        _read_income(spark, data_dir), INCOME.features, INCOME_DAYS[1:], ["education"]
    )
    report_df = drift.drift_report(comparison, INCOME.drift)
    report_df = materialize(
        report_df.select("dt", "feature", "feature_type", "drift", "reason")
    )
    return (
        Store.scratch(spark)
        .table("drift_report")
        .replace(report_df.orderBy("dt", F.desc("drift")))
    )


def _income_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    comparison = day_over_day(
        _read_income(spark, data_dir), INCOME.features, INCOME_DAYS[1:]
    )
    return drift.drift_report(comparison, INCOME.drift)


def drift_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign income features to daily drift/importance quadrants and write the feature lists."""
    store = Store.scratch(spark)
    report_df = store.table("drift_report").replace(
        _income_drift_report(spark, data_dir)
    )
    store.table("quadrant_lists").replace(drift.quadrant_lists(report_df, ["dt"]))
    return report_df.select(
        "dt", "feature", "feature_type", "drift", "importance", "quadrant"
    )


def quadrant_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the income features in each drift/importance quadrant, per day and feature type."""
    return drift.quadrant_lists(_income_drift_report(spark, data_dir), ["dt"])


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision and triggered drift rules for each day of payments."""
    comparison = day_over_day(
        _read_payments(spark, data_dir), FRAUD.features, PAYMENT_DAYS
    )
    decisions_df = drift.retrain_decision(
        drift.drift_report(comparison, FRAUD.drift), ["dt"], FRAUD.drift
    )
    metric_columns = ("num_drift", "cat_drift", "num_importance", "cat_importance")
    return decisions_df.select("dt", *metric_columns, "rules", "cold_start", "retrain")


def retrain_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily fraud retraining decisions, using the last retraining day as the baseline."""
    return drift.backfill_retrain_decisions(
        _read_payments(spark, data_dir), FRAUD.features, PAYMENT_DAYS, FRAUD.drift
    )


def production_drift_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the last day of payments for drift against each fraud champion's training partition."""
    registry_df = read_table(spark, data_dir, "classifier_registry")
    fraud_registry_df = registry_df.filter(
        F.col("project_name").startswith(FRAUD.project)
    )
    champions_df = get_champions(
        fraud_registry_df, "project_name", ["train_bq_path"]
    ).withColumn(
        "baseline_dt",
        extract_partition_date(F.col("train_bq_path"), "card_transactions"),
    )
    payments_df = _read_payments(spark, data_dir)
    drift_df = drift.check_drift_against_baselines(
        payments_df, FRAUD.features, PAYMENT_DAYS[-1], champions_df, FRAUD.drift
    )
    return drift_df.select("project_name", "baseline_dt", "num_drift", "retrain")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between challenger and champion score distributions per training run."""
    scores_df = read_table(spark, data_dir, "validation_scores")
    role_dfs = (
        scores_df.select(*RUN_KEYS, F.col(f"{role}_score").alias("score"))
        for role in ROLES
    )
    return distances.numeric_distances(compare(*role_dfs, RUN_KEYS)).selectExpr(
        *RUN_KEYS,
        "p_values AS n_challenger",
        "q_values AS n_champion",
        "earth_mover AS drift",
    )


def _late_arrival_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    layout = GROWTH.layout
    period = inputs.SERIES_PERIOD
    version_filters = {"all": F.lit(True), "on_time": inputs.loaded_on_time()}
    imported_df = inputs.imported_series(spark, data_dir)
    deduplicated_df = series.deduplicate_by_version(
        imported_df, layout, version_filters, GROWTH.precedence
    )
    n_steps = len(version_filters) * series.count_calendar_steps(
        imported_df, layout, period.end
    )
    filled_df = series.fill_gaps(
        deduplicated_df, layout, period.end, apart_by=["version"], n_steps=n_steps
    )
    return Comparison(
        filled_df.withColumn(IS_CURRENT, F.col("version") == "all"),
        keys=[layout.key],
        features=[layout.time, layout.value],
        row_bound=2 * layout.most_steps(period),
    )


def series_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether late-arriving rows changed each series' length by more than the threshold."""
    comparison = _late_arrival_comparison(spark, data_dir)
    checks_df = quality.quality_check(comparison, GROWTH.drift.max_row_gap)
    return checks_df.select("table_name", "p_rows", "q_rows", "row_gap", "passed")


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect value and date drift per series caused by late-arriving and corrected rows."""
    layout = GROWTH.layout
    comparison = _late_arrival_comparison(spark, data_dir)

    def get_feature_drift(feature: str) -> Column:
        return F.max(F.when(F.col("feature") == feature, F.col("earth_mover")))

    has_drift = F.count_if(F.col("earth_mover") >= GROWTH.drift.numerical_drift) > 0
    return (
        distances.numeric_distances(comparison)
        .groupBy(layout.key)
        .agg(
            F.max("p_rows").cast("int").alias("p_days"),
            F.max("q_rows").cast("int").alias("q_days"),
            get_feature_drift(layout.value).alias("value_drift"),
            get_feature_drift(layout.time).alias("date_drift"),
            (has_drift | (F.max("q_rows") == 0)).alias("retrain"),
        )
    )


def recommender_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check active users and the catalog for drift against each retrieval model's vocabularies."""
    users_df = read_table(spark, data_dir, "movie_ratings").select("user_id").distinct()
    titles_df = read_table(spark, data_dir, "movie_catalog").select("movie_title")

    def check_drift(role: str) -> DataFrame:
        model = inputs.load_embeddings(spark, data_dir, role)
        known_users_df, known_titles_df = (
            vectors.rows.select(vectors.id_column).filter(
                F.col(vectors.id_column) != UNKNOWN_ID
            )
            for vectors in (model.users, model.items)
        )
        checks = {
            "user": (users_df, known_users_df),
            "catalog": (titles_df, known_titles_df),
        }
        return drift.combined_drift_gate(checks, MOVIES.drift_limit).withColumn(
            "model", F.lit(role)
        )

    turnover_exprs = ("user_new AS new_users", "user_gone AS gone_users")
    drift_df = union_all(map(check_drift, ROLES))
    return drift_df.selectExpr(
        "model", "user_drift", "catalog_drift", *turnover_exprs, "retrain"
    )
