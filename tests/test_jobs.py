"""End-to-end job tests: retraining and promotion decisions, persisted outputs, and recovery."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard import cli
from modelyard.operators.boosting import BoostingParams
from modelyard.operators.metrics import METRICS
from modelyard.plans.classification import NoProductionModel, PredictionRun, TrainingRun
from modelyard.plans.forecasting import ForecastRun
from modelyard.plans.projects import DEMAND, FRAUD, GROWTH, INCOME, MOVIES
from modelyard.queries import (
    classification,
    forecasting,
    inputs,
    recommendation,
    recovery,
)
from modelyard.queries.forecasting_sql import SERIES_GAP_FILL
from modelyard.queries.monitoring_sql import NUMERIC_DRIFT, SERIES_DRIFT
from modelyard.queries.recovery import Stopped, with_commit_failure
from modelyard.runtime import create_literal_df
from modelyard.sources.exports import FileExport
from modelyard.sources.store import Store, Table
from tests.helpers import (
    pairwise_auc,
    read_pandas,
    run_sql_to_pandas,
    collect_sorted_tuples,
)

TWO_TREE_PARAMS = BoostingParams(max_depth=2, max_trees=2)


def at(hour):
    return datetime(2022, 8, 1, hour)


@pytest.mark.parametrize(
    ("settings", "change"),
    [
        (FRAUD, {"project": "Not Valid"}),
        (FRAUD, {"runner": "staging"}),
        (FRAUD, {"train_size": 1.0}),
        (FRAUD, {"balance": "both"}),
        (FRAUD, {"features": ["v1", "class_label"]}),
        (INCOME, {"categorical": ["education"]}),
        (GROWTH, {"metric": "rmse"}),
        (GROWTH, {"horizon": 0}),
        (GROWTH, {"models": {"crystal_ball": {}}}),
        (GROWTH, {"models": {"seasonal_arima": {"season": 0}}}),
        (MOVIES, {"top_n": 0}),
        (MOVIES, {"import_queries": {}}),
    ],
)
def test_invalid_settings_are_rejected(settings, change):
    with pytest.raises(ValueError):
        replace(settings, **change)


def test_invalid_run_dates_are_rejected(store):
    with pytest.raises(ValueError):
        TrainingRun(store, {}, FRAUD, "2022-06-31")
    TrainingRun(store, {}, FRAUD, "2022-06-17", at(1))
    with pytest.raises(ValueError, match="another run date"):
        TrainingRun(store, {}, FRAUD, "2022-06-18", at(1))


def test_scoring_without_production_model_raises(store):
    with pytest.raises(NoProductionModel):
        PredictionRun(store, {}, FRAUD, "2022-06-18").execute()


@pytest.mark.parametrize("balance", ["over_sampling", "under_sampling"])
def test_classifier_project_lifecycle(spark, store, awkward_dir, balance):
    sources = inputs.sources(spark, awkward_dir, "income_records")
    exported = []
    settings = replace(
        INCOME,
        categorical=None,
        balance=balance,
        boosting=TWO_TREE_PARAMS,
        export=lambda df, day: exported.append((df.count(), day)),
    )
    first_run = TrainingRun(store, sources, settings, "2022-07-05", at(1))
    assert collect_sorted_tuples(
        first_run.execute(), "cold_start", "retrained", "tag"
    ) == [(True, True, "production")]
    assert store.published("prod_train_income").agg(F.avg("label")).first()[0] == 0.5
    assert first_run.output("feature_importance").read().count() == len(INCOME.features)

    registry_version = first_run.registry.version()
    rerun_df = TrainingRun(store, sources, settings, "2022-07-05", at(2)).execute()
    assert collect_sorted_tuples(rerun_df, "cold_start", "retrained", "tag") == [
        (False, False, None)
    ]
    assert first_run.registry.version() == registry_version

    for hour, day in ((3, date(2022, 7, 7)), (4, date(2022, 7, 8))):
        prediction_run = PredictionRun(store, sources, settings, day, at(hour))
        assert prediction_run.execute().where("pred_score IS NULL").isEmpty()
        assert exported[-1] == (
            sources["income_records"].where(f"dt = '{day}'").count(),
            day,
        )
    assert prediction_run.output("verdict").read().first()["q_rows"] == exported[0][0]
    champion = prediction_run.champion()
    assert (
        champion["pred_job_id"] == prediction_run.job_id
        and len(champion["pred_bq_paths"]) == 2
    )

    prediction_run.reset_registry()
    assert prediction_run.champion() is None


def test_challenger_replaces_champion_after_drift(spark, store):
    # Both the feature distribution and the decision boundary shift on the second day.
    transactions_df = spark.range(4_000).selectExpr(
        "id AS txn_id",
        "concat('2022-06-1', id % 2) AS dt",
        "id % 1000 / 1000 + id % 2 * 0.3 AS v1",
        "int(if(id % 2 = 0, v1 < 0.5, v1 > 0.8)) AS class_label",
    )
    settings = replace(
        FRAUD, features=["v1"], balance=None, boosting=BoostingParams(1.0)
    )
    downsample_filter = "class_label = 1 OR txn_id % 3 = 0"
    settings = replace(settings, preprocess=lambda df: df.where(downsample_filter))
    for hour, day in enumerate(("2022-06-11", "2022-06-12")):
        run = TrainingRun(
            store, {"card_transactions": transactions_df}, settings, day, at(hour)
        )
        outcome = run.execute().first()
    assert (
        not outcome["cold_start"]
        and 0 < outcome["champion_auc"] < outcome["challenger_auc"]
    )
    assert dict(collect_sorted_tuples(run.registry.read(), "tag", "src_run_dt")) == {
        "archived": at(0),
        "production": at(1),
    }


def test_prediction_run_flags_untrained_model(spark, store, small_dir):
    sources = inputs.sources(spark, small_dir, "card_transactions")
    TrainingRun(
        store, sources, replace(FRAUD, balance=None), "2030-01-01", at(1)
    ).execute()
    prediction_run = PredictionRun(store, sources, FRAUD, "2022-06-18", at(2))
    prediction_run.execute()
    assert collect_sorted_tuples(
        prediction_run.output("verdict").read(), "model_trained"
    ) == [(False,)]


def test_champion_selection_breaks_ties_by_greatest_model_path(spark, store):
    run = TrainingRun(store, {}, FRAUD, "2022-06-17", at(1))
    rows = [
        ("fraud", at(0), "production", *names, *[None] * 6)
        for names in ("za", "ac", "mb")
    ]
    run.registry.replace(create_literal_df(spark, rows, run.registry_schema))
    assert run.champion()["model_path"] == "c"


def test_second_prediction_run_reports_drift_from_first(spark, data_dir):
    report = (
        classification.prediction_drift_runs(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    drift = (
        run_sql_to_pandas(data_dir, NUMERIC_DRIFT)
        .query("dt == '2022-06-18'")
        .set_index("feature")
    )
    numerical = report[report["feature_type"] == "numerical"]
    assert len(numerical) > 20
    assert np.allclose(numerical["drift"], drift["drift"][numerical.index], atol=1.1e-6)
    by_day = (
        read_pandas(data_dir, "card_transactions").drop(columns="txn_id").groupby("dt")
    )
    for prefix, day in (("p", "2022-06-18"), ("q", "2022-06-17")):
        null_counts = by_day.get_group(day).drop(columns="dt").isna().sum()
        assert set(report[f"{prefix}_rows"]) == {len(by_day.get_group(day))}
        assert (
            report[f"{prefix}_missing"].drop("pred_score").to_dict()
            == null_counts.to_dict()
        )
    assert report["feature_type"]["class_label"] == "categorical"
    assert report["reason"].dropna().to_dict() == {"pred_score": "missing_column"}
    assert (
        report.loc["pred_score", ["p_missing", "feature_type", "drift", "quadrant"]]
        .isna()
        .all()
    )
    assert set(report["n_recorded"]) == {2}


def test_sql_statements_run_before_import_and_diagnostics_are_stored(
    spark, store, small_dir
):
    store.publish(
        inputs.sources(spark, small_dir, "income_records")["income_records"], "records"
    )
    view = store.catalog_name("prepared")
    settings = replace(
        INCOME,
        statements=[
            f"CREATE VIEW {view} AS SELECT * FROM {store.catalog_name('records')}"
        ],
        import_query=f"SELECT * FROM {view} WHERE dt = :end",
        balance=None,
        boosting=TWO_TREE_PARAMS,
        diagnostics=True,
    )
    run = TrainingRun(store, {}, settings, "2022-07-05", at(1))
    run.execute()
    for name in ("histograms", "category_shares", "roc_curves", "attributions"):
        assert not run.output(name).read().isEmpty()


@pytest.mark.parametrize(
    ("table", "version"),
    [("split", 1), (FRAUD.table_name("train", at(1)), 1), ("prod_registry_fraud", 2)],
)
def test_resumed_training_run_registers_model_exactly_once(
    spark, store, small_dir, table, version
):
    settings = replace(FRAUD, balance=None, boosting=TWO_TREE_PARAMS)
    run_args = (
        inputs.sources(spark, small_dir, "card_transactions"),
        settings,
        "2022-06-16",
        at(1),
    )
    with pytest.raises(Stopped):
        TrainingRun(with_commit_failure(store, table, version), *run_args).execute()
    run = TrainingRun(store, *run_args)
    assert run.champion() is None
    outcome = collect_sorted_tuples(run.execute())
    assert collect_sorted_tuples(TrainingRun(store, *run_args).execute()) == outcome
    assert run.registry.read().count() == 1 and run.completions().count() == 7
    train_df = run.output("split").read().where("side = 'train'").drop("side")
    assert (
        Table(spark, run.champion()["train_bq_path"])
        .read()
        .exceptAll(train_df)
        .isEmpty()
    )


def assert_outcomes_match_metrics(outcomes, min_auc):
    for _, run in outcomes[outcomes["retrained"]].iterrows():
        challenger_won = all(
            run[f"challenger_{metric}"] > run[f"champion_{metric}"]
            for metric in METRICS
        )
        assert run["best_model"] == ("challenger" if challenger_won else "champion")
        assert run["tag"] == (
            "production" if challenger_won or run["cold_start"] else "archived"
        )
        assert (
            run["challenger_auc"] > min_auc
            and (run["champion_auc"] == 0) == run["cold_start"]
        )


def test_fraud_training(spark, data_dir):
    outcomes = classification.fraud_training_run(spark, data_dir).toPandas()
    labels = read_pandas(data_dir, "card_transactions").groupby("dt")["class_label"]
    expected = labels.agg(["count", "sum"]).loc[["2022-06-16", "2022-06-17"]]
    assert (outcomes[["n_rows", "n_positive"]].to_numpy() == expected.to_numpy()).all()
    assert list(outcomes["cold_start"]) == [True, False]
    assert_outcomes_match_metrics(outcomes, 0.7)


def test_income_training_skips_retraining_without_drift(spark, data_dir):
    outcomes = classification.income_training_run(spark, data_dir).toPandas()
    assert list(outcomes["retrained"]) == [True, False, True]
    assert outcomes.loc[1, "challenger_precision":].isna().all()
    assert_outcomes_match_metrics(outcomes, 0.65)


def test_fraud_prediction(spark, data_dir):
    scored = classification.fraud_prediction_run(spark, data_dir).toPandas()
    transactions = read_pandas(data_dir, "card_transactions")
    assert sorted(scored["txn_id"]) == sorted(
        transactions[transactions["dt"] == "2022-06-18"]["txn_id"]
    )
    assert scored["pred_score"].between(0, 1).all()
    assert pairwise_auc(scored["class_label"], scored["pred_score"]) > 0.8


def test_income_prediction_extends_category_mapping_incrementally(spark, data_dir):
    scored = classification.income_prediction_run(spark, data_dir).toPandas()
    assert pairwise_auc(scored["label"], scored["pred_score"]) > 0.7
    records = read_pandas(data_dir, "income_records")
    stored_codes = read_pandas(data_dir, "category_codes")
    for feature in ("workclass", "occupation", "native_country"):
        codes = (
            stored_codes[stored_codes["feature"] == feature]
            .set_index("category")["code"]
            .to_dict()
        )
        for day in ("2022-07-07", "2022-07-08"):
            values = (
                records[records["dt"] == day]
                .set_index("record_id")[feature]
                .fillna("None")
            )
            for value in sorted(set(values) - set(codes)):
                codes[value] = max(codes.values()) + 1
        actual_codes = zip(scored["record_id"], scored[f"{feature}_code"])
        assert sorted(actual_codes) == sorted(values.map(codes).items())


def test_training_run_recovers_after_failure(spark, small_dir):
    transactions = read_pandas(small_dir, "card_transactions")
    labels = transactions[transactions["dt"] == "2022-06-15"]["class_label"]
    assert collect_sorted_tuples(recovery.training_run_restart(spark, small_dir)) == [
        ("drift", 1, 1, None),
        ("import", 1, 1, len(labels)),
        ("preprocess", 1, 1, labels.count()),
        ("register", 2, 1, 1),
        ("snapshot", 2, 1, None),
        ("split", 1, 1, labels.count()),
        ("train", 2, 1, None),
    ]


def read_long_series(folder):
    filled = run_sql_to_pandas(folder, SERIES_GAP_FILL).sort_values("snapshot_date")
    filled = filled[filled.groupby("table_name").transform("size") >= 38]
    return filled.groupby("table_name")["row_count"]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_forecast_run(spark, request, folder):
    is_sample_data = folder == "data_dir"
    folder = request.getfixturevalue(folder)
    history = read_long_series(folder)
    result = (
        forecasting.forecast_run(spark, folder).toPandas().sort_values("snapshot_date")
    )
    by_series = result.groupby("table_name")
    assert np.isfinite(result["forecast"]).all() and set(by_series.size()) == {180}
    assert by_series["n_days"].first().to_dict() == history.size().to_dict()
    if is_sample_data:
        first_week_mean = by_series["forecast"].agg(lambda values: values[:7].mean())
        relative_change = (
            first_week_mean / history.agg(lambda values: values[-7:].mean()) - 1
        )
        assert (relative_change.abs() < 0.1).mean() > 0.8 and by_series[
            "mape"
        ].first().median() < 3


def validate_best_models(result, key_col, time_col, models, histories, horizon):
    """Check holdout rows, horizon and model choice (first lowest WMAPE); return one row per series."""
    assert np.isfinite(result["forecast"]).all() and set(result[key_col]) == set(
        histories
    )
    for name, rows in result.sort_values(time_col).groupby(key_col):
        holdout, first_row = rows[:-horizon], rows.iloc[0]
        assert np.allclose(
            holdout["actual"], histories[name][len(histories[name]) * 4 // 5 :]
        )
        assert rows["actual"][-horizon:].isna().all()
        if sum_squares := (holdout["actual"] ** 2).sum():
            weighted_errors = (
                holdout["actual"] * (holdout["actual"] - holdout["forecast"])
            ).abs()
            assert first_row["wmape"] == pytest.approx(
                100 * weighted_errors.sum() / sum_squares, abs=0.0051
            )
            assert (
                first_row["model"]
                == list(models)[np.nanargmin(first_row["board_wmape"])]
            )
    return result.drop_duplicates(key_col)


def test_neural_models_can_be_selected_by_wmape(spark, data_dir):
    result = forecasting.forecast_run_by_wmape(spark, data_dir).toPandas()
    histories = {name: values.to_numpy() for name, values in read_long_series(data_dir)}
    models = forecasting.FULL_MODELS
    best_models = validate_best_models(
        result, "table_name", "snapshot_date", models, histories, 180
    )
    assert best_models["wmape"].median() < 2 and set(best_models["model"]) == set(
        models
    )


def test_monthly_demand_counts_months_without_orders_as_zero(spark, data_dir):
    line_items = read_pandas(data_dir, "lineitem").query(
        "'1995-01-01' <= l_shipdate < '2001-11-01'"
    )
    histories = {}
    for supplier, supplier_items in line_items.groupby("l_suppkey"):
        totals = supplier_items.resample("MS", on="l_shipdate")["l_quantity"].sum()
        months = pd.date_range(totals.index[0], "2001-10-01", freq="MS")
        histories[supplier] = totals.reindex(months, fill_value=0).to_numpy()
    result = forecasting.monthly_demand_run(spark, data_dir).toPandas()
    best_models = validate_best_models(
        result, "l_suppkey", "month", DEMAND.models, histories, 6
    )
    assert best_models["wmape"].median() < 38 and result["month"].max() == date(
        2002, 4, 1
    )


def test_forecast_tracking_compares_both_runs_with_actuals(spark, data_dir):
    tracked = forecasting.published_forecast_tracking(spark, data_dir).toPandas()
    snapshots = read_pandas(data_dir, "table_snapshots").dropna()
    snapshots = snapshots.sort_values(["loaded_at", "row_count"])
    table_names = (
        snapshots["project_id"]
        + "."
        + snapshots["dataset_id"]
        + "."
        + snapshots["table_id"]
    )
    observed = snapshots.groupby([table_names, "snapshot_date"])["row_count"].last()
    lookup_keys = list(zip(tracked["table_name"], tracked["snapshot_date"]))
    assert list(tracked["actual"]) == list(observed[lookup_keys])
    (first_date, first_run), (second_date, second_run) = tracked.groupby("run_date")
    assert (first_date, second_date) == (date(2022, 5, 5), date(2022, 5, 12))
    assert set(first_run["days_ahead"]) == set(range(1, 16))
    assert first_run[first_run["days_ahead"] <= 7]["latest_forecast"].isna().all()
    assert second_run["latest_forecast"].equals(second_run["forecast"])
    assert max(first_run["pct_error"].median(), second_run["pct_error"].median()) < 3


def test_rerun_refits_only_changed_series(spark, data_dir):
    result = forecasting.forecast_rerun_with_reuse(spark, data_dir).toPandas()
    drift = (
        run_sql_to_pandas(data_dir, SERIES_DRIFT)
        .set_index("table_name")
        .query("p_days >= 38")
    )
    changed = (drift["p_days"] != drift["q_days"]) | (drift["value_drift"] >= 0.00001)
    assert (
        dict(zip(result["table_name"], result["action"] == "refit"))
        == changed.to_dict()
    )
    reused = result[result["action"] == "reused"]
    assert len(reused) and reused["model"].equals(reused["previous_model"])
    assert reused["mape"].equals(reused["previous_mape"])


def test_reused_series_keep_their_rows_across_runs(spark, store):
    end = date(2022, 5, 12)
    rows = [
        (name, end - timedelta(i), 900.0 - i * i % 17)
        for name in "abc"
        for i in range(50)
    ]
    df = create_literal_df(
        spark, rows, "table_name string, snapshot_date date, row_count double"
    )
    settings = replace(
        GROWTH, import_query="FROM {t}", precedence=(), horizon=3, registry_rows=2
    )
    tripled_df = df.withColumn(
        "row_count", F.expr("row_count * if(table_name = 'b', 3, 1)")
    )
    for hour, source_df in enumerate((df, df.where("table_name != 'c'"), tripled_df)):
        run = ForecastRun(store, {"t": source_df}, settings, end, at(hour))
        predictions_df = run.execute()
    actions = collect_sorted_tuples(
        run.output("drift_report").read(), "table_name", "action"
    )
    assert actions == [("a", "reused"), ("b", "refit"), ("c", "reused")]
    assert predictions_df.where("forecast IS NOT NULL").count() == 9
    for kind in ("board", "train", "val"):
        first_df, latest_df = (
            store.published(settings.table_name(kind, run_time))
            for run_time in (at(0), None)
        )
        assert collect_sorted_tuples(
            latest_df.where("table_name != 'b'")
        ) == collect_sorted_tuples(first_df.where("table_name != 'b'"))
    expected = [(name, tag) for name in "abc" for tag in ("archived", "production")]
    assert collect_sorted_tuples(run.registry.read(), "sku", "tag") == expected


def test_forecast_run_recovers_after_failure(spark, data_dir):
    history = read_long_series(data_dir)
    summary = recovery.forecast_run_restart(spark, data_dir).toPandas()
    result = summary.set_index("table_name").sort_index()
    assert list(result["train_rows"]) == list(history.size() * 4 // 5)
    assert list(result["train_rows"] + result["val_rows"]) == list(history.size())
    assert np.allclose(result["value_sum"], history.sum())
    assert set(result["forecast_rows"]) == {180} and set(result["registry_rows"]) == {1}
    assert set(result["attempt"]) == {1, 2}


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_every_active_user_gets_five_catalog_titles(spark, request, folder):
    is_sample_data = folder == "data_dir"
    folder = request.getfixturevalue(folder)
    ratings = read_pandas(folder, "movie_ratings")
    recommendations = recommendation.recommender_run(spark, folder).toPandas()
    active_users = ratings[ratings["rating_date"] == date(2022, 6, 28)][
        "user_id"
    ].dropna()
    assert set(recommendations["user_id"]) == set(active_users)
    for column in ("rank", "retrieval_rank"):
        assert all(
            sorted(r) == [1, 2, 3, 4, 5]
            for _, r in recommendations.groupby("user_id")[column]
        )
    assert (
        recommendations["movie_title"]
        .isin(read_pandas(folder, "movie_catalog")["movie_title"])
        .all()
    )
    assert np.isfinite(recommendations["r_score"]).all()
    if is_sample_data:
        rated = recommendations.merge(
            ratings[["user_id", "movie_title"]].drop_duplicates()
        )
        assert recommendations["movie_title"].nunique() > 5 and len(rated) > 0.1 * len(
            recommendations
        )


def test_recommender_retrains_only_on_user_drift(spark, data_dir):
    first_run, rerun, next_run = recommendation.recommender_daily_runs(
        spark, data_dir
    ).collect()
    assert (first_run["user_drift"], first_run["tag"]) == (None, "production")
    assert first_run["champion_hits"] == [0] * 5
    assert (rerun["user_drift"], rerun["retrained"], rerun["tag"]) == (0, False, None)
    ratings = read_pandas(data_dir, "movie_ratings").dropna(subset="user_id")
    users_by_date = ratings.groupby("rating_date")["user_id"].agg(set)
    previous_users = users_by_date[date(2022, 6, 27)]
    current_users = users_by_date[date(2022, 6, 28)]
    overlap = (
        len(previous_users & current_users)
        / (len(previous_users) * len(current_users)) ** 0.5
    )
    assert next_run["user_drift"] == pytest.approx((1 - overlap) ** 0.5, abs=1e-6)
    assert (
        next_run["n_users"] == len(current_users)
        and next_run["challenger_hits"][-1] > 0.1
    )
    challenger_won = all(
        np.greater_equal(next_run["challenger_hits"], next_run["champion_hits"])
    )
    assert next_run["tag"] == ("production" if challenger_won else "archived")


def test_cli_runs_job(spark, small_dir, tmp_path):
    path_args = [
        "--data",
        small_dir,
        "--store",
        f"{tmp_path}/store",
        "--export",
        f"{tmp_path}/out",
    ]
    options = "--run-date 2022-05-12 --set horizon=2 --set runner=dev --export-format csv".split()
    cli.main(["forecast", "growth", *path_args, *options])
    n_series = (
        Store(spark, f"{tmp_path}/store").table("dev_registry_growth").read().count()
    )
    exported_df = FileExport(f"{tmp_path}/out").read(spark, "csv", date(2022, 5, 12))
    assert exported_df.where("forecast IS NOT NULL").count() == 2 * n_series > 0


@pytest.mark.parametrize(
    "arguments",
    [
        "train growth",
        "train nobody",
        "train fraud --set drift.x=3",
        "train fraud --set boosting.patience=0",
        "train fraud --run-date soon",
        "train fraud --reset-registry --resume 2022-06-17T02_00_00",
        "predict fraud --reset-registry",
        "forecast growth --set layout.step=fortnight",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), "--data", "unused", "--store", "unused"])
