"""Test data splits, undersampling, nearest-neighbour search and SMOTE against brute force."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from modelyard import runtime
from modelyard.operators import neighbours, sampling
from modelyard.operators.neighbours import SearchParams
from modelyard.operators.oversampling import Oversampler
from modelyard.operators.scaling import standard_scale
from modelyard.plans.projects import FRAUD, INCOME, INCOME_NUMERIC_FEATURES
from modelyard.queries import features
from modelyard.queries.inputs import INCOME_DAYS, PAYMENT_DAYS
from modelyard.runtime import create_literal_df, materialize
from tests.helpers import read_pandas, collect_sorted_tuples

FRAUD_FEATURES = list(FRAUD.features)


def test_split_is_unbiased_and_keeps_duplicates_together(spark, data_dir):
    ratings = read_pandas(data_dir, "movie_ratings")
    splits = (
        features.train_validation_split(spark, data_dir)
        .toPandas()
        .set_index("rating_id")
    )
    assert splits["copies"].to_dict() == ratings["rating_id"].value_counts().to_dict()
    assert splits.index.is_unique
    deduplicated = ratings.drop_duplicates("rating_id").join(splits, on="rating_id")
    for column in ("rating_date", "user_rating"):
        for _, group in deduplicated.groupby(column):
            assert abs((group["side"] == "train").mean() - 0.8) <= 2 / math.sqrt(
                len(group)
            )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def collect_splits(df, seed):
        return collect_sorted_tuples(sampling.assign_split(df, ["id"], 0.8, seed))

    assert collect_splits(spark.range(500), 1) == collect_splits(
        spark.range(500).repartition(7), 1
    )
    assert collect_splits(spark.range(500), 1) != collect_splits(spark.range(500), 2)


def test_undersampling_reduces_each_class_to_minority_size(
    spark, awkward_dir, either_size
):
    payments = read_pandas(awkward_dir, "card_transactions")
    payments = payments[
        payments["dt"].isin(PAYMENT_DAYS) & payments["class_label"].isin([0, 1])
    ]
    sampled = features.undersample_classes(spark, awkward_dir).toPandas()
    sampled_groups = sampled.groupby(["dt", "class_label"])
    for (day, label), rows in payments.groupby(["dt", "class_label"]):
        minority_size = (
            payments[payments["dt"] == day]["class_label"].value_counts().min()
        )
        class_sample = sampled_groups.get_group((day, label))
        assert sorted(class_sample["sample_no"]) == list(range(1, minority_size + 1))
        assert Counter(class_sample["txn_id"]) <= Counter(rows["txn_id"])


def test_undersampling_samples_duplicates_independently_and_deterministically(spark):
    df = spark.range(4_000).selectExpr(
        "if(id < 1500, 0, id) AS id", "int(id >= 3000) AS y"
    )
    sampled = collect_sorted_tuples(sampling.undersample(df, "id", "y", 0))
    assert sampled == collect_sorted_tuples(
        sampling.undersample(df.repartition(3), "id", "y", 0)
    )
    assert 440 < sum(row[0] == 0 for row in sampled) < 560


def read_valid_payments(data_dir):
    payments = (
        read_pandas(data_dir, "card_transactions")
        .drop_duplicates("txn_id")
        .set_index("txn_id")
    )
    is_eligible = payments["dt"].isin(PAYMENT_DAYS) & payments["class_label"].isin(
        [0, 1]
    )
    return payments[
        is_eligible & np.isfinite(payments[FRAUD_FEATURES]).all(axis=1)
    ].sort_index()


def read_valid_income_records(data_dir):
    records = read_pandas(data_dir, "income_records").drop_duplicates("record_id")
    records = records.dropna(
        subset=[*INCOME_NUMERIC_FEATURES, "income_bracket"]
    ).set_index("record_id")
    records["education_num"] = records["education_num"].astype("Int64").astype("string")
    return records.fillna(dict.fromkeys(INCOME.categorical, "None"))


def compute_distance_matrix(rows, numeric_cols, categorical_cols=()):
    """Return pairwise distances indexed by row ID, with the diagonal set to infinity."""
    squared_distances = sum(
        np.subtract.outer(*[rows[name].to_numpy(float)] * 2) ** 2
        for name in numeric_cols
    )
    mismatch_penalty = rows[list(numeric_cols)].std(ddof=0).median() ** 2
    for name in categorical_cols:
        squared_distances += mismatch_penalty * np.not_equal.outer(
            *[pd.factorize(rows[name])[0]] * 2
        )
    np.fill_diagonal(squared_distances, np.inf)
    return pd.DataFrame(np.sqrt(squared_distances), rows.index, rows.index)


def test_fraud_neighbours_match_brute_force(spark, data_dir):
    payments = read_valid_payments(data_dir)
    result = (
        features.minority_neighbours(spark, data_dir).toPandas().sort_values("rank")
    )
    assert len(result) == 5 * payments["class_label"].sum()
    for _, frauds in payments[payments["class_label"] == 1].groupby("dt"):
        for txn_id, distances in compute_distance_matrix(
            frauds, FRAUD_FEATURES
        ).iterrows():
            actual = result[result["txn_id"] == txn_id]
            expected = distances.nsmallest(5)
            assert list(actual["neighbour_id"]) == list(expected.index)
            assert list(actual["distance"]) == pytest.approx(list(expected))


def test_large_groups_are_searched_in_cells_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 1_000)
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(3_000, 28)), columns=FRAUD_FEATURES
    )
    pdf.iloc[:1_000] = pdf.iloc[0]
    pdf["g"] = ["large"] * 2_997 + ["pair", "pair", "alone"]
    points_df = spark.createDataFrame(pdf.reset_index()).select(
        "g", "index", neighbours.as_point(FRAUD_FEATURES)
    )
    params = SearchParams(cell_rows=200)
    result = neighbours.nearest_neighbours(
        materialize(points_df), "index", 5, 0, ["g"], params
    )
    result = result.toPandas()
    assert result["g"].value_counts().to_dict() == {"large": 5 * 2_997, "pair": 2}
    result = result[result["g"] == "large"]
    exact_distances = compute_distance_matrix(pdf[:2_997], FRAUD_FEATURES).to_numpy()
    assert np.allclose(
        result["distance"], exact_distances[result["index"], result["neighbour_id"]]
    )
    in_top5 = result["distance"] <= np.sort(exact_distances)[result["index"], 4] + 1e-9
    assert in_top5[result["index"] < 1_000].all()
    assert in_top5[result["index"] >= 1_000].mean() > 0.85


def test_search_terminates_when_all_points_are_equidistant(spark):
    points_df = spark.range(2_000).select("id", neighbours.as_point([], ["id"]))
    result_df = neighbours.nearest_neighbours(
        points_df, "id", 5, 0, params=SearchParams(cell_rows=20)
    )
    assert collect_sorted_tuples(result_df.groupBy("distance").count()) == [
        (1.0, 10_000)
    ]


def test_search_retries_only_unconverged_groups(spark, monkeypatch):
    counts_per_attempt = []
    original_search = neighbours._search_cells

    def search_spy(cells_df, *args):
        counts_per_attempt.append(dict(cells_df.groupBy("g").count().collect()))
        return original_search(cells_df, *args)

    monkeypatch.setattr(neighbours, "_search_cells", search_spy)
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(1_050, 28)), columns=FRAUD_FEATURES
    )
    pdf["g"] = ["cloud"] * 800 + ["line"] * 200 + ["few"] * 50
    pdf.loc[pdf["g"] == "line", FRAUD_FEATURES[1:]] = 0.0
    points_df = spark.createDataFrame(pdf.reset_index()).select(
        "g", "index", neighbours.as_point(FRAUD_FEATURES)
    )
    params = SearchParams(cell_rows=100, max_attempts=2)
    result_df = neighbours.nearest_neighbours(
        materialize(points_df), "index", 5, 0, ["g"], params
    )
    assert counts_per_attempt == [
        {"cloud": 5 * 800, "line": 3 * 200, "few": 50},
        {"cloud": 5 * 800},
    ]
    assert result_df.count() == 5 * len(pdf)


def compute_top5_neighbour_rate(samples, distance_matrix):
    ranks = distance_matrix.rank(axis=1, method="min")
    return np.mean(
        [
            ranks.at[pair] <= 5
            for pair in zip(samples["base_id"], samples["neighbour_id"])
        ]
    )


def test_smote_has_high_neighbour_recall_with_small_cells(spark, data_dir):
    synthetic = features.oversample_numeric(
        spark, data_dir, SearchParams(cell_rows=24)
    ).toPandas()
    for day, rows in (
        read_valid_payments(data_dir).query("class_label == 1").groupby("dt")
    ):
        samples = synthetic[synthetic["dt"] == day]
        assert (
            compute_top5_neighbour_rate(
                samples, compute_distance_matrix(rows, FRAUD_FEATURES)
            )
            > 0.8
        )

    synthetic = features.oversample_mixed(
        spark, data_dir, SearchParams(cell_rows=64)
    ).toPandas()
    for day, samples in synthetic.groupby("dt"):
        rows = read_valid_income_records(data_dir).query("dt == @day")
        minority = rows[rows["income_bracket"].str.strip() == ">50K"]
        distance_matrix = compute_distance_matrix(
            minority, INCOME_NUMERIC_FEATURES, INCOME.categorical
        ).round(9)
        assert compute_top5_neighbour_rate(samples, distance_matrix) > 0.8


def assert_between_base_and_neighbour(samples, minority, numeric_cols):
    base, neighbour = (
        minority.loc[samples[c], numeric_cols].to_numpy()
        for c in ("base_id", "neighbour_id")
    )
    assert np.allclose(
        samples[numeric_cols], base + samples[["gap"]].to_numpy() * (neighbour - base)
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_smote_balances_classes_by_interpolating_between_neighbours(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    synthetic = features.oversample_numeric(spark, folder).toPandas()
    assert 0.45 < synthetic["gap"].mean() < 0.55
    for day, rows in read_valid_payments(folder).groupby("dt"):
        samples = synthetic[synthetic["dt"] == day]
        minority = rows[rows["class_label"] == 1]
        assert sorted(samples["sample_no"]) == list(
            range(1, len(rows) - 2 * len(minority) + 1)
        )
        assert (
            np.ptp(
                samples["base_id"].value_counts().reindex(minority.index, fill_value=0)
            )
            <= 1
        )
        assert_between_base_and_neighbour(samples, minority, FRAUD_FEATURES)
        assert (
            compute_top5_neighbour_rate(
                samples, compute_distance_matrix(minority, FRAUD_FEATURES)
            )
            == 1
        )


def test_mixed_smote_uses_neighbour_mode_for_categorical_features(spark, data_dir):
    numeric_cols = list(INCOME_NUMERIC_FEATURES)
    categorical_cols = list(INCOME.categorical)
    records = read_valid_income_records(data_dir)
    synthetic = features.oversample_mixed(spark, data_dir).toPandas()
    for day in INCOME_DAYS:
        rows = records[records["dt"] == day]
        samples = synthetic[synthetic["dt"] == day]
        minority = rows[rows["income_bracket"].str.strip() == ">50K"]
        assert sorted(samples["sample_no"]) == list(
            range(1, len(rows) - 2 * len(minority) + 1)
        )
        assert_between_base_and_neighbour(samples, minority, numeric_cols)
        distance_matrix = compute_distance_matrix(
            minority, numeric_cols, categorical_cols
        )
        for row in samples.itertuples():
            distances = distance_matrix[row.base_id]
            nearest = minority.loc[row.neighbour_ids]
            assert row.neighbour_id in nearest.index
            assert list(distances[nearest.index]) == pytest.approx(
                list(distances.nsmallest(5))
            )
            assert all(
                getattr(row, name) in set(nearest[name].mode())
                for name in categorical_cols
            )


def test_smote_handles_tiny_classes_missing_values_and_duplicates(spark, either_size):
    rows = [("two", i, 0, 0.0) for i in range(200)]
    rows += [("two", 200, 1, 1.0)] * 2 + [
        ("two", 201, 1, 3.0),
        ("two", 202, 1, math.nan),
    ]
    rows += [("one", 300, 0, 0.0), ("one", 301, 0, 0.0), ("one", 302, 1, 5.0)]
    rows += [("pure", 400, 0, 1.0)]
    df = create_literal_df(spark, rows, "g string, id int, y int, x double")
    sampler = Oversampler("id", "y", ["x"], keys=["g"])
    samples = collect_sorted_tuples(sampler.synthesize(df), "g", "sample_no", "x")
    assert [row[:2] for row in samples] == [("two", n) for n in range(1, 197)]
    assert all(1 <= row[2] <= 3 for row in samples)
    assert samples == collect_sorted_tuples(
        sampler.synthesize(df.repartition(5)), "g", "sample_no", "x"
    )


def test_scaling_handles_constant_and_all_null_columns(spark):
    df = create_literal_df(
        spark, [(0.1, None, 1), (0.1, None, 3)] * 3, "a double, b double, c int"
    )
    scaled_df = standard_scale(df, df.columns).distinct()
    assert collect_sorted_tuples(scaled_df) == [(0.0, None, -1.0), (0.0, None, 1.0)]


def test_partition_count_scales_with_neighbour_rows_without_changing_results(
    spark, monkeypatch
):
    n_partitions = 2 * runtime.get_shuffle_partition_count(spark)
    df = spark.range(20 * n_partitions).selectExpr(
        "id", "randn(1) AS x", "randn(2) AS y"
    )
    points_df = materialize(df.select("id", neighbours.as_point(["x", "y"])))
    params = SearchParams(cell_rows=10 * n_partitions)
    expected = collect_sorted_tuples(
        neighbours.nearest_neighbours(points_df, "id", 5, 0, params=params)
    )
    monkeypatch.setattr(runtime, "SHUFFLE_ROWS", 100)
    result_df = neighbours.nearest_neighbours(points_df, "id", 5, 0, params=params)
    assert (
        result_df.rdd.getNumPartitions() == n_partitions
        and collect_sorted_tuples(result_df) == expected
    )
