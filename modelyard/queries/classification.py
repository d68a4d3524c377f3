"""Classifier training, explanation and evaluation, and end-to-end classification runs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import explanations, metrics
from modelyard.operators.boosting import BoostedClassifier
from modelyard.operators.metrics import METRICS, ROLES
from modelyard.operators.sampling import TRAIN, VALIDATION, select_split, assign_split
from modelyard.plans.classification import (
    ClassifierSettings,
    PredictionRun,
    TrainingRun,
)
from modelyard.plans.projects import FRAUD, INCOME
from modelyard.queries import inputs
from modelyard.queries.inputs import RUN_KEYS, nightly_start
from modelyard.runtime import create_literal_df, materialize, union_all
from modelyard.sources.exports import FileExport
from modelyard.sources.imports import Sources
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

MODEL_KEYS = (*RUN_KEYS, "role")
METRIC_DECIMALS = 9


def split_payments(payments: DataFrame) -> DataFrame:
    """Assign labelled payments to the fraud project's training or validation split."""
    return assign_split(payments, [FRAUD.id_column], FRAUD.train_size, FRAUD.seed)


def fit_fraud_model(rows: DataFrame) -> BoostedClassifier:
    """Fit a boosted tree classifier on the payment features."""
    return BoostedClassifier.fit(
        rows, FRAUD.features, FRAUD.label, FRAUD.boosting, FRAUD.seed
    )


def _distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = inputs.labelled_payments(spark, data_dir).drop("dt").distinct()
    return materialize(split_payments(payments))


def _save_model(spark: SparkSession, model: BoostedClassifier) -> str:
    path = Store.scratch(spark).new_folder("models")
    model.save(spark, path)
    return path


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deep boosted trees with early stopping and score all payments with the saved model."""
    payments = _distinct_payments(spark, data_dir)
    model = BoostedClassifier.load(spark, _save_model(spark, fit_fraud_model(payments)))
    n_rounds = F.lit(model.n_trees).alias("n_rounds")
    return model.score(payments).select(
        "txn_id", "class_label", "side", "pred_score", n_rounds
    )


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC of each boosting round and of the model saved at the best round."""
    store = Store.scratch(spark)
    payments = _distinct_payments(spark, data_dir)
    path = store.new_folder("models")
    fit_fraud_model(payments).save(spark, path)
    model = BoostedClassifier.load(spark, path)
    scores = model.score(select_split(payments, VALIDATION), "score")
    scores = scores.selectExpr("txn_id", "class_label AS label", "score")
    scores = store.table("validation_scores").replace(scores)
    split_sizes = dict(payments.groupBy("side").count().collect())
    row_counts = split_sizes.get(TRAIN, 0), split_sizes.get(VALIDATION, 0)
    saved_stats = model.n_trees, metrics.evaluate(scores, []).first()["auc"]
    return create_literal_df(
        spark,
        [
            (i, *row_counts, *entry, *saved_stats)
            for i, entry in enumerate(model.history, start=1)
        ],
        "round int, n_train bigint, n_val bigint, least_gain double, val_auc double, "
        "best_round int, saved_auc double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payment features by normalised gain in a model fitted on all payments."""
    model = fit_fraud_model(_distinct_payments(spark, data_dir).drop("side"))
    return explanations.gain_importance(spark, model)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payment features by the drop in validation AUC when each is permuted."""
    payments = _distinct_payments(spark, data_dir)
    return explanations.permutation_importance(
        fit_fraud_model(payments),
        select_split(payments, VALIDATION),
        "txn_id",
        FRAUD.label,
        FRAUD.seed,
    )


def score_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each validation payment's score into per-feature Shapley values."""
    payments = _distinct_payments(spark, data_dir)
    path = _save_model(spark, fit_fraud_model(payments))
    return explanations.attribute_scores(
        select_split(payments, VALIDATION), "txn_id", path
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "validation_scores")
    return metrics.unpivot_scores_by_role(scores, RUN_KEYS, "class_label")


def _round_metrics(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: F.round(name, METRIC_DECIMALS) for name in columns})


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending model's confusion matrix, precision and recall at the threshold."""
    return metrics.precision_recall(_load_scores(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending model's full ROC curve."""
    return metrics.roc_curve(_load_scores(spark, data_dir), MODEL_KEYS)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each pending model's ROC curve at 101 thresholds and its AUC to within 0.005."""
    return metrics.approx_roc_curve(_load_scores(spark, data_dir), MODEL_KEYS)


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pending model's exact AUC and Gini coefficient."""
    results = _round_metrics(
        metrics.evaluate(_load_scores(spark, data_dir), MODEL_KEYS), ["auc", "gini"]
    )
    return results.select(*MODEL_KEYS, "n_positive", "n_negative", "auc", "gini")


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion and challenger metrics and the best model for each pending training run."""
    scores = read_table(spark, data_dir, "validation_scores")
    comparisons = metrics.evaluate_challenger(scores, RUN_KEYS, "class_label")
    return _round_metrics(
        comparisons, (f"{role}_{metric}" for role in ROLES for metric in METRICS)
    )


def _train(
    store: Store, sources: Sources, settings: ClassifierSettings, *days: str
) -> DataFrame:
    runs = (
        TrainingRun(store, sources, settings, day, nightly_start(day)) for day in days
    )
    return union_all(run.execute() for run in runs)


def _train_and_predict(
    store: Store, sources: Sources, settings: ClassifierSettings, *days: str
) -> PredictionRun:
    """Train on the first day, predict on every day and return the last prediction run.

    Class balancing is disabled so that the scores are probabilities under the true class priors.
    """
    settings = replace(
        settings, balance=None, export=FileExport(store.new_folder("exports"))
    )
    _train(store, sources, settings, days[0])
    for day in days:
        run = PredictionRun(store, sources, settings, day, nightly_start(day, hour=6))
        run.execute()
    return run


def _create_income_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the category mapping from earlier runs."""
    store = Store.scratch(spark)
    INCOME.mapping_table(store).replace(read_table(spark, data_dir, "category_codes"))
    return store


def fraud_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fraud training for two days from an empty registry and return one result per run."""
    sources = inputs.sources(spark, data_dir, "card_transactions")
    return _train(Store.scratch(spark), sources, FRAUD, "2022-06-17", "2022-06-18")


def fraud_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a fraud model, then run the prediction job on the last day."""
    sources = inputs.sources(spark, data_dir, "card_transactions")
    run = _train_and_predict(
        Store.scratch(spark), sources, FRAUD, inputs.PAYMENT_DAYS[-1]
    )
    predictions = run.store.published(FRAUD.table_name("prediction"))
    return predictions.select("txn_id", "class_label", "pred_score")


def prediction_drift_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on two consecutive days and report the second run's drift relative to the first."""
    store = Store.scratch(spark)
    sources = inputs.sources(spark, data_dir, "card_transactions")
    run = _train_and_predict(store, sources, FRAUD, *inputs.PAYMENT_DAYS[-2:])
    return (
        run.output("drift_report")
        .read()
        .select(
            *("feature", "p_rows", "q_rows", "p_missing", "q_missing"),
            *("feature_type", "drift", "reason", "importance", "quadrant"),
            F.lit(run.output("verdict").read().first()["retrain"]).alias("drifted"),
            F.lit(len(run.champion()["pred_bq_paths"])).alias("n_recorded"),
        )
    )


def income_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run income training for three days from an empty registry and return one result per run."""
    store = _create_income_store(spark, data_dir)
    sources = inputs.sources(spark, data_dir, "income_records")
    return _train(store, sources, INCOME, "2022-07-05", "2022-07-06", "2022-07-08")


def income_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote an income model, then score the last day with the same category mapping."""
    store = _create_income_store(spark, data_dir)
    sources = inputs.sources(spark, data_dir, "income_records")
    _train_and_predict(store, sources, INCOME, inputs.INCOME_DAYS[-1])
    predictions = store.published(INCOME.table_name("prediction"))
    codes = (
        f"{name} AS {name}_code"
        for name in ("workclass", "occupation", "native_country")
    )
    return predictions.selectExpr("record_id", "label", *codes, "pred_score")
