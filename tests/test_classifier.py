"""Test the boosted classifier, feature importance, attributions and the approximate ROC curve."""

import itertools
import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from modelyard import runtime
from modelyard.operators import metrics
from modelyard.operators.boosting import BoostedClassifier, BoostingParams
from modelyard.operators.sampling import assign_split
from modelyard.queries import classification
from modelyard.runtime import materialize
from tests.helpers import (
    pairwise_auc,
    read_pandas,
    list_shared_dir,
    collect_sorted_tuples,
)

FEATURES = ["signal", "gappy", "noise", "constant"]
SMALL_MODEL_PARAMS = BoostingParams(max_depth=3, max_trees=6, feature_share=1.0)


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic dataset whose label depends on `signal` and whether `gappy` is missing."""
    features_df = spark.range(0, 1_500, numPartitions=2).selectExpr(
        "id",
        "randn(1) AS signal",
        "CASE id % 8 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE randn(2) END AS gappy",
        "if(id = 7, double('inf'), randn(3)) AS noise",
        "1 AS constant",
    )
    labelled_df = features_df.selectExpr(
        "*", "int(signal + randn(4) / 3 > 0.8 OR id % 8 < 2) AS y"
    )
    return materialize(assign_split(labelled_df, ["id"], 0.8, 0))


@pytest.fixture(scope="module")
def model(planted):
    return BoostedClassifier.fit(planted, FEATURES, "y", SMALL_MODEL_PARAMS, 0)


def test_learns_from_missing_values(planted, model):
    scored = model.score(planted.where("side = 'val'")).toPandas()
    assert scored["pred_score"].between(0, 1).all()
    assert pairwise_auc(scored["y"], scored["pred_score"]) > 0.97


def test_reloaded_and_refitted_models_produce_identical_scores(
    spark, store, planted, model
):
    path = store.new_folder("models")
    model.save(spark, path)
    expected = collect_sorted_tuples(model.score(planted), "id", "pred_score")
    loaded = BoostedClassifier.load(spark, path)
    assert collect_sorted_tuples(loaded.score(planted), "id", "pred_score") == expected
    refitted = BoostedClassifier.fit(
        planted.repartition(5), FEATURES, "y", SMALL_MODEL_PARAMS, 0
    )
    assert (
        collect_sorted_tuples(refitted.score(planted), "id", "pred_score") == expected
    )
    assert loaded.history == refitted.history == model.history


def test_distributed_fit_runs_one_job_per_level_and_cleans_up_scores(
    spark, planted, monkeypatch
):
    params = replace(SMALL_MODEL_PARAMS, max_depth=5, max_trees=11, feature_share=0.75)
    expected = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    sc = spark.sparkContext
    files_before = list_shared_dir(spark)
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        fitted = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert fitted.history == expected.history
    assert [tree.tolist() for tree in fitted.forest] == [
        tree.tolist() for tree in expected.forest
    ]
    n_jobs = len(sc.statusTracker().getJobIdsForGroup("boosting"))
    assert n_jobs <= params.max_trees * (params.max_depth + 1) + 20
    assert len(list_shared_dir(spark) - files_before) <= 1


@pytest.mark.parametrize(("node_rows", "jobs_per_tree"), [(250_000, 3), (1, 8)])
def test_small_subtrees_are_built_in_one_job_and_auc_evaluation_is_batched(
    spark, planted, monkeypatch, node_rows, jobs_per_tree
):
    params = BoostingParams(
        max_depth=8, max_trees=12, min_child_weight=0.5, min_split_gain=0.01
    )
    expected = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    monkeypatch.setattr(runtime, "SHUFFLE_ROWS", node_rows)
    jobs, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: jobs.append(1) or original_collect(rdd)
    )
    fitted = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    assert fitted.history == expected.history
    assert [tree.tolist() for tree in fitted.forest] == [
        tree.tolist() for tree in expected.forest
    ]
    assert max(tree["depth"][-1] for tree in fitted.forest) == 8
    assert len(jobs) <= params.max_trees * jobs_per_tree + 4


def count_level_aggregation_jobs(planted, monkeypatch, params):
    """Count a distributed fit's per-level aggregation jobs and assert it matches a single-task fit."""
    expected = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    jobs, original_tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: jobs.append(1) or original_tree_reduce(*args)
    )
    fitted = BoostedClassifier.fit(planted, FEATURES, "y", params, 0)
    assert fitted.history == expected.history
    assert [tree.tolist() for tree in fitted.forest] == [
        tree.tolist() for tree in expected.forest
    ]
    return len(jobs)


def test_only_root_level_is_aggregated_when_subtrees_fit_in_a_task(
    planted, monkeypatch
):
    assert (
        count_level_aggregation_jobs(planted, monkeypatch, BoostingParams(max_trees=3))
        == 3
    )


@pytest.mark.parametrize(("shuffle_rows", "fits"), [(250, True), (60, False)])
def test_subtree_task_is_limited_to_four_times_shuffle_rows(
    planted, monkeypatch, shuffle_rows, fits
):
    monkeypatch.setattr(runtime, "SHUFFLE_ROWS", shuffle_rows)
    assert (
        count_level_aggregation_jobs(planted, monkeypatch, BoostingParams(max_trees=3))
        == 3
    ) == fits


def test_stump_gain_and_leaves_match_hand_computed_values(spark):
    # The initial prediction is 0.5, so each row has Hessian 1/4 and gradient 1/2 or -1/2.
    df = spark.range(40).selectExpr("id AS x", "int(id >= 20) AS y", "'train' AS side")
    params = BoostingParams(max_depth=1, max_trees=1, row_share=1.0)
    (stump,) = BoostedClassifier.fit(df, ["x"], "y", params, 0).forest
    assert (stump["cut"][0], stump["gain"][0]) == pytest.approx(
        (19, 2 * 10**2 / (5 + 1))
    )
    assert stump["value"][1:] == pytest.approx([-0.1 * 10 / 6, 0.1 * 10 / 6])
    high_min_gain_model = BoostedClassifier.fit(
        df, ["x"], "y", replace(params, min_split_gain=34), 0
    )
    assert high_min_gain_model.history == [(None, None)]


def test_single_class_yields_no_splits_and_empty_training_set_predicts_half(planted):
    single_class_model = BoostedClassifier.fit(
        planted.where("y = 0"), FEATURES, "y", SMALL_MODEL_PARAMS, 0
    )
    assert set(single_class_model.importances().values()) == {0.0}
    untrained_model = BoostedClassifier.fit(
        planted.limit(0), FEATURES, "y", SMALL_MODEL_PARAMS, 0
    )
    assert collect_sorted_tuples(
        untrained_model.score(planted).select("pred_score").distinct()
    ) == [(0.5,)]
    assert single_class_model.trained and not untrained_model.trained


def test_finds_splits_in_heavily_duplicated_data(spark):
    df = spark.range(400).selectExpr("id % 2 AS x", "int(id % 2) AS y")
    scored = (
        BoostedClassifier.fit(df, ["x"], "y", SMALL_MODEL_PARAMS, 0)
        .score(df)
        .toPandas()
    )
    assert pairwise_auc(scored["y"], scored["pred_score"]) == 1


def test_deep_trees_on_payments(spark, data_dir):
    scored = classification.boosted_classifier(spark, data_dir).toPandas()
    labelled = read_pandas(data_dir, "card_transactions").dropna(subset="class_label")
    assert sorted(scored["txn_id"]) == sorted(set(labelled["txn_id"]))
    held_out = scored[scored["side"] == "val"]
    assert abs(len(held_out) / len(scored) - 0.2) < 2 / math.sqrt(len(scored))
    assert pairwise_auc(held_out["class_label"], held_out["pred_score"]) > 0.85
    assert 1 < scored["n_rounds"][0] < 1000


def test_early_stopping_after_twenty_rounds_without_auc_improvement(spark, data_dir):
    curve = (
        classification.boosting_validation_curve(spark, data_dir)
        .toPandas()
        .set_index("round")
    )
    best_round = curve["val_auc"].idxmax()
    assert list(curve.index) == list(range(1, best_round + 21)) and set(
        curve["best_round"]
    ) == {best_round}
    assert curve["saved_auc"][1] == pytest.approx(
        curve["val_auc"][best_round], abs=1e-9
    )
    assert curve["val_auc"][best_round] > 0.95 and curve["least_gain"].min() >= 0.3


def test_gain_and_permutation_importance_agree_on_top_payment_feature(spark, data_dir):
    gains = (
        classification.feature_importance(spark, data_dir)
        .toPandas()
        .sort_values("rank")
    )
    assert list(gains["rank"]) == list(range(1, 29))
    assert gains["importance"].is_monotonic_decreasing
    assert gains["importance"].sum() == pytest.approx(1)
    auc_drops = (
        classification.permutation_importance(spark, data_dir)
        .toPandas()
        .sort_values("rank")
    )
    assert gains["feature"].iloc[0] == auc_drops["feature"].iloc[0] == "v14"
    assert (
        auc_drops["base_auc"].min() > 0.85
        and auc_drops["auc_drop"].abs().median() < 0.01
    )


def test_attributions_sum_to_predicted_log_odds(spark, awkward_dir):
    result = classification.score_attributions(spark, awkward_dir).toPandas()
    reported_values = result.pivot(
        index="txn_id", columns="feature", values="feature_value"
    )
    input_values = read_pandas(awkward_dir, "card_transactions").drop_duplicates(
        "txn_id"
    )
    input_values = input_values.set_index("txn_id").loc[
        reported_values.index, reported_values.columns
    ]
    assert np.array_equal(
        reported_values, input_values, equal_nan=True
    ) and input_values.isna().any(axis=None)
    by_txn = result.groupby("txn_id")
    assert set(by_txn.size()) == {28}
    log_odds = by_txn["contribution"].sum() + by_txn["base_value"].first()
    assert np.allclose(1 / (1 + np.exp(-log_odds)), by_txn["pred_score"].first())


def test_approx_roc_curve_has_exact_points_and_auc_within_tolerance(spark, awkward_dir):
    scores = read_pandas(awkward_dir, "validation_scores")
    result = (
        classification.roc_curve_approx(spark, awkward_dir)
        .toPandas()
        .sort_values("point")
    )
    curves = dict(list(result.groupby(list(classification.MODEL_KEYS))))
    labelled = scores[scores["class_label"].isin([0, 1])]
    for run_key, rows in labelled.groupby(["project_name", "run_stamp"]):
        for role in metrics.ROLES:
            valid_rows = rows[np.isfinite(rows[f"{role}_score"])]
            labels = valid_rows["class_label"]
            role_scores = valid_rows[f"{role}_score"]
            if labels.nunique() == 2:
                curve = curves.pop((*run_key, role))
                for rate_col, label in (("tpr", 1), ("fpr", 0)):
                    expected_rates = [
                        (role_scores[labels == label] >= p / 100).mean()
                        for p in range(101)
                    ]
                    assert list(curve[rate_col]) == pytest.approx(expected_rates)
                assert (
                    abs(curve["auc"] - pairwise_auc(labels, role_scores)).max() <= 0.005
                )
    assert not curves


def test_approx_roc_curve_falls_back_to_exact_auc_for_tightly_clustered_scores(spark):
    columns = ("'m' AS m", "int(id >= 100) AS label", "0.5 + id * 1e-9 AS score")
    df = spark.range(200).selectExpr(*columns)
    assert collect_sorted_tuples(
        metrics.approx_roc_curve(df, ["m"]).select("auc").distinct()
    ) == [(1.0,)]
