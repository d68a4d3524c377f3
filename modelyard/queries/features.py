"""Categorical encoding, train/validation splitting, class balancing and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import all_finite, category_text
from modelyard.operators import encoding, neighbours, sampling, scaling
from modelyard.operators.neighbours import SearchParams
from modelyard.operators.oversampling import Oversampler
from modelyard.plans.projects import FRAUD, INCOME, INCOME_NUMERIC_FEATURES, MOVIES
from modelyard.queries.inputs import (
    INCOME_DAYS,
    PAYMENT_DAYS,
    labelled_payments,
    on_days,
)
from modelyard.runtime import materialize
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table


def _load_preprocessed_income(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "income_records")
    return INCOME.preprocess(records.filter(on_days(INCOME_DAYS)))


def _complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's deduplicated labelled payments whose features are all finite."""
    payments = labelled_payments(spark, data_dir)
    return payments.filter(
        on_days(PAYMENT_DAYS) & all_finite(FRAUD.features)
    ).distinct()


def category_codes_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend and write the income category mapping, and flag new categories with ``is_new``."""
    existing = read_table(spark, data_dir, "category_codes")
    records = read_table(spark, data_dir, "income_records")
    extended = encoding.extend_mapping(existing, records, INCOME.categorical)
    stored = INCOME.mapping_table(Store.scratch(spark)).replace(extended)
    existing_keys = existing.select(*encoding.MAPPING_KEY, F.lit(False).alias("is_new"))
    return stored.join(existing_keys, encoding.MAPPING_KEY, "left").fillna(
        {"is_new": True}
    )


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the mapping and write all income records with their categorical columns encoded."""
    store = Store.scratch(spark)
    records = read_table(spark, data_dir, "income_records")
    existing = read_table(spark, data_dir, "category_codes")
    extended = encoding.extend_mapping(existing, records, INCOME.categorical)
    mapping = INCOME.mapping_table(store).replace(extended)
    features = records.select(
        "record_id", *INCOME_NUMERIC_FEATURES, *INCOME.categorical
    )
    return store.table("encoded").replace(
        encoding.encode(features, mapping, INCOME.categorical)
    )


def category_codes_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mapping day by day from a single scan; version n is the mapping after day n."""
    table = INCOME.mapping_table(Store.scratch(spark))
    categories = encoding.distinct_categories(
        _load_preprocessed_income(spark, data_dir), INCOME.categorical, ["dt"]
    )
    history = materialize(encoding.backfill_category_codes(categories))
    for day in INCOME_DAYS:
        table.append(history.filter(F.col("first_dt") == day), day)
    return table.read()


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 split of the ratings and return each rating's split and row count."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    split_ratings = sampling.assign_split(
        ratings, ["rating_id"], MOVIES.train_size, MOVIES.seed
    )
    stored = (
        Store.scratch(spark).table("split").replace(split_ratings, folders_by=["side"])
    )
    counts = stored.groupBy("rating_id", "side").agg(F.count("*").alias("copies"))
    return counts.select("rating_id", "copies", "side")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily income class distribution and how many rows balancing would add or drop."""
    return sampling.class_distribution(
        _load_preprocessed_income(spark, data_dir), INCOME.label, ["dt"]
    )


def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's payments with the majority class undersampled to the minority class size."""
    payments = labelled_payments(spark, data_dir).filter(on_days(PAYMENT_DAYS))
    balanced = sampling.undersample(payments, "txn_id", FRAUD.label, FRAUD.seed, ["dt"])
    stored = Store.scratch(spark).table("balanced").replace(balanced)
    return stored.select("dt", "class_label", "sample_no", "txn_id")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud case's five nearest neighbours among the same day's fraud cases."""
    fraud_cases = _complete_payments(spark, data_dir).filter("class_label = 1")
    points = materialize(
        fraud_cases.select("dt", "txn_id", neighbours.as_point(FRAUD.features))
    )
    neighbour_pairs = neighbours.nearest_neighbours(
        points, "txn_id", 5, FRAUD.seed, ["dt"]
    )
    return neighbour_pairs.select("txn_id", "rank", "dt", "neighbour_id", "distance")


def _oversample_and_store(rows: DataFrame, sampler: Oversampler) -> DataFrame:
    """Write the oversampled dataset and return only the synthetic rows."""
    balanced = sampler.balance(materialize(rows))
    stored = Store.scratch(rows.sparkSession).table("balanced").replace(balanced)
    return stored.filter("sample_no IS NOT NULL").select(
        "dt",
        "sample_no",
        sampler.label,
        "base_id",
        "neighbour_ids",
        "neighbour_id",
        "gap",
        *sampler.numeric,
        *sampler.categorical,
    )


def oversample_numeric(
    spark: SparkSession, data_dir: str, search: SearchParams = FRAUD.neighbour_search
) -> DataFrame:
    """Balance each day's payments with SMOTE and return the synthetic rows."""
    numeric = FRAUD.features
    sampler = Oversampler(
        "txn_id", FRAUD.label, numeric, (), ["dt"], FRAUD.seed, search=search
    )
    payments = _complete_payments(spark, data_dir)
    return _oversample_and_store(payments, sampler).drop("neighbour_ids")


def oversample_mixed(
    spark: SparkSession, data_dir: str, search: SearchParams = INCOME.neighbour_search
) -> DataFrame:
    """Balance each day's income records with SMOTE-NC and return the synthetic rows."""
    numeric = INCOME_NUMERIC_FEATURES
    categorical = INCOME.categorical
    string_cols = (category_text(name).alias(name) for name in categorical)
    records = _load_preprocessed_income(spark, data_dir).select(
        "record_id", "dt", "label", *numeric, *string_cols
    )
    seed = INCOME.seed
    sampler = Oversampler(
        "record_id", "label", numeric, categorical, ["dt"], seed, search=search
    )
    return _oversample_and_store(records.dropna().distinct(), sampler)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings with ``rated_at`` standardised, and return the raw and scaled values."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    scaled = scaling.standard_scale(
        ratings.withColumn("scaled", F.col("rated_at")), ["scaled"]
    )
    history = scaled.withColumn("rated_at", F.col("scaled")).drop("scaled")
    Store.scratch(spark).table("history").replace(history)
    return scaled.select("rating_id", "rated_at", "scaled")
