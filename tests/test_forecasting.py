"""Tests for series preparation at different frequencies, forecasters, and holdout backtests."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.functions import block_networks
from modelyard.functions.forecasters import Forecast
from modelyard.operators import forecasting, series
from modelyard.operators.forecasting import FORECASTERS
from modelyard.operators.series import SeriesLayout
from modelyard.queries import forecasting as queries
from modelyard.queries.forecasting_sql import SERIES_GAP_FILL
from modelyard.runtime import create_literal_df
from tests.helpers import read_pandas, run_sql_to_pandas, collect_sorted_tuples

STEPS = np.arange(240)
WEEKLY_SERIES = 500 + 2.0 * STEPS + np.array([0, 30, 45, 20, 0, -40, -55])[STEPS % 7]


@pytest.mark.parametrize(
    ("step", "later", "end", "expected"),
    [
        ("day", datetime(2022, 1, 6, 9), date(2022, 1, 7), [0, 2, 4, 6, 6]),
        ("week", datetime(2022, 1, 19), date(2022, 1, 30), [0, 3, 6, 6]),
        ("month", datetime(2022, 4, 30), date(2022, 5, 1), [0, 2, 4, 6, 6]),
        ("hour", datetime(2022, 1, 3, 22, 30), date(2022, 1, 3), [0, 3, 6, 6]),
    ],
)
def test_fills_gaps_at_each_frequency(spark, step, later, end, expected):
    layout = SeriesLayout("k", "t", "v", step)
    start = datetime(2022, 1, 3, 20)
    rows = [
        ("a", start, 0.0),
        ("a", start, -1.0),
        ("a", later, 6.0),
        ("a", later, None),
    ]
    rows += [("a", datetime(2023, 1, 1), 99.0), ("a", None, 1.0), (None, start, 1.0)]
    df = create_literal_df(spark, rows, "k string, t timestamp_ntz, v double")
    deduplicated_df = series.deduplicate_observations(df, layout)
    assert [
        row[1]
        for row in collect_sorted_tuples(
            series.fill_gaps(deduplicated_df, layout, end), "t", "v"
        )
    ] == expected


def test_business_days_drop_weekends_but_interpolate_by_calendar_day(spark):
    # January 1st and 8th are Saturdays, the 7th is a Friday.
    observations = zip("aaaaab", (1, 4, 7, 8, 11, 8), (99.0, 1.0, 4.0, 99.0, 8.0, 1.0))
    rows = [(key, date(2022, 1, day), value) for key, day, value in observations]
    layout = SeriesLayout("k", "t", "v", "business_day")
    df = create_literal_df(spark, rows, "k string, t date, v double")
    filled_df = series.fill_gaps(df, layout, date(2022, 1, 12))
    values = {
        (key, day.day): value for key, day, value, _ in collect_sorted_tuples(filled_df)
    }
    expected_a = {3: 1, 4: 1, 5: 2, 6: 3, 7: 4, 10: 7, 11: 8, 12: 8}
    assert values == {("a", d): v for d, v in expected_a.items()} | {
        ("b", d): None for d in (10, 11, 12)
    }
    packed_df = series.pack_series(filled_df, layout, 3).withColumn(
        "model", F.lit("theta")
    )
    forecast_df = forecasting.forecast_future(packed_df, layout, {"theta": {}}, 3)
    predictions_df = forecasting.prediction_rows(forecast_df, layout)
    assert [day.day for (day,) in collect_sorted_tuples(predictions_df, "t")] == [
        *expected_a,
        13,
        14,
        17,
    ]


@pytest.mark.parametrize("name", FORECASTERS)
def test_forecasters_preserve_constants_and_fit_series_independently(name):
    histories = np.array(
        [np.full(30, 7e9), np.zeros(30), WEEKLY_SERIES[:30], -WEEKLY_SERIES[:30]]
    )
    batched = FORECASTERS[name](histories, 20, season=7).values
    assert np.isfinite(batched).all()
    assert batched[:2] == pytest.approx(histories[:2, :20])
    assert batched[2] == pytest.approx(
        FORECASTERS[name](histories[2:3], 20, season=7).values[0]
    )


@pytest.mark.parametrize("name", FORECASTERS)
def test_extrapolates_synthetic_trend_and_weekly_seasonality(name):
    noisy = WEEKLY_SERIES + np.random.default_rng(0).normal(size=len(STEPS))
    forecast = FORECASTERS[name](noisy[None, :212], 28, season=7).values[0]
    tolerance = 0.03 if "theta" in name else 0.01
    assert np.mean(np.abs(forecast / WEEKLY_SERIES[212:] - 1)) < tolerance


@pytest.mark.parametrize("name", FORECASTERS)
def test_extrapolates_trend_when_history_is_shorter_than_season(name):
    forecast = FORECASTERS[name](100.0 + STEPS[None, :40], 10, season=52).values[0]
    assert 139 < forecast[0] < forecast[-1] < 151


def test_arima_recovers_autoregressive_order():
    rng = np.random.default_rng(1)
    diffs = [0.0, 0.0]
    for _ in range(600):
        diffs.append(0.5 * diffs[-1] - 0.6 * diffs[-2] + rng.normal())
    fitted = FORECASTERS["arima"](np.cumsum([diffs], axis=1), 5, season=7)
    assert fitted.orders.tolist() == [[2, 0]]


def test_seasonal_arima_recovers_orders_and_forecasts_of_known_model():
    shocks = np.random.default_rng(2).normal(size=800)
    ma_coefficients = np.convolve([1, -0.5], [1, *[0] * 11, -0.6])
    diffs = np.convolve(np.pad(shocks, (13, 6)), ma_coefficients)[:819]
    for step in range(12, len(diffs)):
        diffs[step] += diffs[step - 12]
    fitted = forecasting.bind_models({"seasonal_arima": {}}, SeriesLayout())[
        "seasonal_arima"
    ](diffs.cumsum()[None, :-6], 6)
    assert fitted.orders.tolist() == [[0, 1, 0, 1]]
    assert fitted.values[0] == pytest.approx(diffs.cumsum()[-6:], abs=0.3)


def test_multiplicative_model_recovers_seasonal_factors():
    factors = np.array([1.3, 1.1, 1.0, 0.6])[STEPS % 4]
    values = (100 + 5 * STEPS) * factors
    fitted = FORECASTERS["multiplicative"](values[None, :230], 10, season=4)
    assert fitted.factors[0] == pytest.approx(factors[230:], abs=0.005)
    assert fitted.factors[0, :4].mean() == pytest.approx(1)
    assert fitted.values[0] == pytest.approx(values[230:], rel=0.01)


def test_training_uses_all_windows_each_epoch_and_stops_early(monkeypatch):
    epochs, original_epoch = [], block_networks._epoch

    def epoch_spy(blocks, weights, squared_gradients, active, batches, learning_rates):
        batches = list(batches)
        epochs.append({window.tobytes() for _, batch in batches for window in batch[0]})
        return original_epoch(
            blocks, weights, squared_gradients, active, batches, learning_rates
        )

    monkeypatch.setattr(block_networks, "_epoch", epoch_spy)
    FORECASTERS["nhits"](np.random.default_rng(0).normal(size=(1, 5_000)), 7, season=7)
    assert {len(windows) for windows in epochs} == {5_000 - (14 + 7) + 1}
    assert 4 < len(epochs) < 100


@pytest.mark.parametrize("architecture", ["generic", "interpretable", "hierarchical"])
def test_network_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(0)
    blocks = block_networks._build_blocks(architecture, 8, 3, 7)
    shapes = [[(1, b.pooling.shape[1] + 1, 5), (1, 6, len(b.basis))] for b in blocks]
    weights = [[rng.normal(size=shape) for shape in layers] for layers in shapes]
    window = rng.normal(size=(1, 4, 8))
    grad_output = rng.normal(size=(1, 4, 3))
    before, inputs = block_networks._forward(blocks, weights, window)
    gradients = block_networks._compute_gradients(blocks, weights, inputs, grad_output)
    for layer, gradient in zip(sum(weights, []), gradients, strict=True):
        delta = 1e-7 * rng.normal(size=layer.shape)
        layer += delta
        after, _ = block_networks._forward(blocks, weights, window)
        layer -= delta
        assert ((after - before) * grad_output).sum() == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_partition_count_scales_with_gap_filled_rows(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHUFFLE_ROWS", 100)
    n_partitions = 3 * runtime.get_shuffle_partition_count(spark)
    columns = (
        "string(id) AS table_name",
        "date'2022-01-01' AS snapshot_date",
        "1D AS row_count",
    )
    observations_df = spark.range(10 * n_partitions).selectExpr(*columns)
    filled_df = series.fill_gaps(observations_df, SeriesLayout(), date(2022, 1, 10))
    assert (filled_df.rdd.getNumPartitions(), filled_df.count()) == (
        n_partitions,
        100 * n_partitions,
    )


def test_fits_equal_length_series_in_bounded_batches(spark, monkeypatch):
    def forecast_batch_size(history, horizon, season):
        return Forecast(np.full((len(history), horizon), float(len(history))))

    monkeypatch.setitem(FORECASTERS, "batch_size", forecast_batch_size)
    monkeypatch.setattr(forecasting, "HELD_SERIES", 10)
    columns = "'batch_size' AS model", "array_repeat(1D, int(5 + id % 3)) AS history"
    packed_df = spark.range(0, 90, numPartitions=1).selectExpr(*columns)
    forecast_df = forecasting.forecast_future(
        packed_df, SeriesLayout(), {"batch_size": {}}, 7
    )
    assert [row["future"] for row in forecast_df.collect()] == [[10.0] * 7] * 90


def test_failed_fit_does_not_affect_other_fits(spark):
    rows = [
        ("short", date(2022, 1, 1), [0.0] * 20),
        ("long", date(2022, 1, 1), WEEKLY_SERIES.tolist()),
    ]
    packed_df = create_literal_df(
        spark, rows, "table_name string, start date, history array<double>"
    )
    layout = SeriesLayout()
    models = {"arima": {}, "trend_season": {"harmonics": 2}}
    backtest_df = forecasting.backtest(packed_df, layout, models, 0.8)
    assert (
        dict(collect_sorted_tuples(backtest_df, "table_name", "model"))["short"]
        == "trend_season"
    )
    by_series = (
        forecasting.validation_rows(backtest_df, layout, models)
        .toPandas()
        .groupby("table_name")
    )
    assert by_series[list(models)].count().to_numpy().tolist() == [[48, 48], [0, 4]]


@pytest.mark.parametrize(
    "models", [{}, {"crystal_ball": {}}, {"theta": {"colour": "red"}}]
)
def test_unknown_models_and_settings_are_rejected(models):
    with pytest.raises(ValueError):
        forecasting.bind_models(models, SeriesLayout())


@pytest.fixture(scope="module")
def histories(data_dir):
    filled = run_sql_to_pandas(data_dir, SERIES_GAP_FILL).sort_values("snapshot_date")
    values = filled.groupby("table_name")["row_count"]
    return {name: history.to_numpy() for name, history in values if len(history) >= 38}


@pytest.mark.parametrize(
    "family", ["smoothing", "theta", "trend_season", "arima", "seasonal", "neural"]
)
def test_backtests_outperform_naive_baseline(spark, data_dir, histories, family):
    result = getattr(queries, f"forecast_{family}")(spark, data_dir).toPandas()
    assert np.isfinite(result["forecast"]).all()
    for _, model_rows in result.groupby(result.get("model", np.zeros(len(result)))):
        assert set(model_rows["table_name"]) == set(histories)
        beats_baseline = []
        for name, series_rows in model_rows.sort_values("snapshot_date").groupby(
            "table_name"
        ):
            train, actual = np.split(histories[name], [int(0.8 * len(histories[name]))])
            assert np.allclose(series_rows["actual"], actual)
            if naive_error := np.abs(actual - train[-1]).mean():
                beats_baseline.append(
                    np.abs(actual - series_rows["forecast"]).mean() < naive_error
                )
        assert np.mean(beats_baseline) > 0.7


def test_seasonal_backtests_report_orders_and_factors(spark, data_dir):
    result = (
        queries.forecast_seasonal(spark, data_dir)
        .toPandas()
        .sort_values("snapshot_date")
    )
    (_, multiplicative), (_, arima) = result.groupby("model")
    orders = np.stack(arima["orders"])
    assert orders.shape[1] == 4 and orders.max() <= 8 and orders[:, 2:].any()
    assert (
        arima[["trend", "factor"]].isna().all(axis=None)
        and multiplicative["orders"].isna().all()
    )
    assert multiplicative["factor"].max() > 1.05
    for _, series_rows in multiplicative.groupby("table_name"):
        factors = series_rows["factor"].to_numpy()
        trend = series_rows["trend"].to_numpy()
        assert (factors[7:] == factors[:-7]).all() and factors[
            :7
        ].mean() == pytest.approx(1)
        assert trend == pytest.approx(np.linspace(trend[0], trend[-1], len(trend)))


def test_leaderboard_matches_backtest_errors_and_flags_best_model(
    spark, data_dir, histories
):
    leaderboard = queries.series_backtest(spark, data_dir).toPandas()
    assert len(leaderboard) == 4 * len(histories)
    best = leaderboard.sort_values(["mape", "model"]).drop_duplicates("table_name")
    assert set(best.index) == set(leaderboard.index[leaderboard["is_best"]])
    assert best["mape"].median() < 2 and best["model"].nunique() > 1
    smoothing_scores = leaderboard[leaderboard["model"] == "smoothing"].set_index(
        "table_name"
    )
    for name, series_rows in (
        queries.forecast_smoothing(spark, data_dir).toPandas().groupby("table_name")
    ):
        actual = series_rows["actual"].abs()
        error = (series_rows["actual"] - series_rows["forecast"]).abs()
        mape = 100 * (error / actual).mean() if actual.all() else np.nan
        wmape = (
            100 * (actual * error).sum() / (actual**2).sum() if actual.any() else np.nan
        )
        expected = pytest.approx([mape, wmape], abs=0.0051, nan_ok=True)
        assert list(smoothing_scores.loc[name, ["mape", "wmape"]]) == expected


def test_registered_models_forecast_full_horizon(spark, data_dir, histories):
    entries = read_pandas(data_dir, "series_registry").sort_values("src_run_dt")
    production_models = (
        entries[entries["tag"] == "production"].groupby("sku")["model"].last()
    )
    production_models = production_models[
        production_models.isin(list(queries.STATISTICAL_MODELS))
    ]
    result = (
        queries.forecast_from_registry(spark, data_dir)
        .toPandas()
        .sort_values("snapshot_date")
    )
    assert set(result["table_name"]) == set(histories)
    for name, series_rows in result.groupby("table_name"):
        past = series_rows[:-180]
        future = series_rows[-180:]
        assert set(series_rows["model"]) == {production_models.get(name, "smoothing")}
        expected_dates = pd.date_range(end="2022-11-08", periods=len(series_rows)).date
        assert list(series_rows["snapshot_date"]) == list(expected_dates)
        assert (
            np.allclose(past["row_count"], histories[name])
            and past["forecast"].isna().all()
        )
        assert (
            np.isfinite(future["forecast"]).all() and future["row_count"].isna().all()
        )
