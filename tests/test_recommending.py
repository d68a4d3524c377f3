"""Test exact and indexed search against brute force, and trained models on held-out ratings."""

from datetime import date
from functools import partial

import numpy as np
import pytest

from modelyard import runtime
from modelyard.operators import als, ranking, retrieval
from modelyard.operators.als import FactorParams, factorize
from modelyard.operators.factorization import fit_rating_model, fit_retrieval
from modelyard.operators.item_index import ItemIndex
from modelyard.queries import recommendation
from modelyard.queries.recommendation_sql import TOP_CANDIDATES
from modelyard.runtime import create_literal_df
from tests.helpers import read_pandas, run_sql_to_pandas, collect_sorted_tuples

LAST_DAY = date(2022, 6, 28)
USER_ITEM_COLUMNS = ["user_id", "movie_title"]


def vectors(spark, id_col, matrix):
    rows = [(f"{i:04}", row.tolist()) for i, row in enumerate(matrix)]
    return create_literal_df(spark, rows, f"{id_col} string, embedding array<float>")


def extract_items_and_scores(results_df):
    top_k_lists = [row["best"] for row in results_df.orderBy("user").collect()]
    item_ids = np.array(
        [[int(entry["item"]) for entry in top_k] for top_k in top_k_lists]
    )
    return item_ids, np.array(
        [[entry["score"] for entry in top_k] for top_k in top_k_lists]
    )


@pytest.mark.parametrize(("n_items", "k"), [(200, 5), (200, 30), (3, 5), (0, 5)])
def test_exact_search_breaks_ties_by_item(spark, either_size, n_items, k):
    rng = np.random.default_rng(0)
    users = rng.integers(-1, 2, (90, 4))
    items = rng.integers(-1, 2, (n_items, 4))
    search = retrieval.ExactSearch(vectors(spark, "item", items).repartition(3), k)
    item_ids, _ = extract_items_and_scores(search.best(vectors(spark, "user", users)))
    assert (
        item_ids.tolist()
        == np.argsort(-users @ items.T, axis=1, kind="stable")[:, :k].tolist()
    )


def test_index_achieves_high_recall_with_few_probes(spark, store, either_size):
    rng = np.random.default_rng(0)
    path = store.new_folder("index")
    users = rng.integers(-9, 10, (150, 6))
    items = rng.integers(-9, 10, (900, 6))
    items[:300] = items[0]
    users[0] = 0
    ItemIndex.build(
        path, vectors(spark, "item", items), vectors(spark, "user", users), 5, seed=0
    )
    index = ItemIndex.load(spark, path)
    assert index.probes < len(index.cells.ids) / 2
    item_ids, scores = extract_items_and_scores(
        index.best(vectors(spark, "user", users))
    )
    exact_scores = users @ items.T
    assert (scores == np.take_along_axis(exact_scores, item_ids, axis=1)).all()
    assert all(len(set(row)) == 5 for row in item_ids) and (np.diff(scores) <= 0).all()
    assert (scores >= np.sort(exact_scores)[:, [-5]]).mean() > 0.85


@pytest.mark.parametrize("n_items", [0, 1, 30])
def test_index_handles_identical_item_embeddings(spark, store, n_items):
    users_df = vectors(spark, "user", np.ones((2, 3)))
    path = store.new_folder("index")
    ItemIndex.build(
        path, vectors(spark, "item", np.ones((n_items, 3))), users_df, 5, seed=0
    )
    item_ids, _ = extract_items_and_scores(ItemIndex.load(spark, path).best(users_df))
    assert item_ids.tolist() == [list(range(min(n_items, 5)))] * 2


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approximate_top_candidates_have_high_recall(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = run_sql_to_pandas(
        folder, TOP_CANDIDATES.replace("model = 'champion'", "model = 'challenger'")
    )
    approx = recommendation.top_candidates_approx(spark, folder).toPandas()
    assert len(approx.drop_duplicates(USER_ITEM_COLUMNS)) == len(approx) == len(exact)
    fifth_best_score = exact.groupby("user_id")["score"].min()
    assert (approx["score"] >= approx["user_id"].map(fifth_best_score)).mean() > 0.85


def test_retrieval_model_beats_popularity_baseline_on_holdout_day(spark, data_dir):
    ratings = read_pandas(data_dir, "movie_ratings").dropna(
        subset=["user_id", "rating_date"]
    )
    train = ratings[ratings["rating_date"] < LAST_DAY]
    holdout = ratings[ratings["rating_date"] == LAST_DAY]
    top_k = recommendation.retrieval_model(spark, data_dir).toPandas()
    assert top_k["user_id"].value_counts().to_dict() == dict.fromkeys(
        holdout["user_id"], 10
    )
    popular = train["movie_title"].value_counts().index[:10]
    assert (
        len(holdout.merge(top_k, on=USER_ITEM_COLUMNS))
        > 1.5 * holdout["movie_title"].isin(popular).sum()
    )


@pytest.mark.parametrize("confidence", [None, 3.0])
def test_both_als_plans_converge_to_loss_minimum(spark, either_size, confidence):
    rng = np.random.default_rng(0)
    observed = rng.random((40, 120)) < 0.3
    observed[0] = observed[:, 0] = True
    ratings = np.outer(rng.normal(size=40), np.arange(120) % 3)
    targets = observed * (1.0 if confidence else ratings)
    rows = [(f"{u:03}", f"{i:03}", targets[u, i]) for u, i in zip(*observed.nonzero())]
    pairs_df = create_literal_df(spark, rows, "u string, i string, target double")
    factor_dfs = factorize(pairs_df, 4, FactorParams(0.3, 30, confidence), seed=0)
    users, items = (
        np.array([row[1] for row in collect_sorted_tuples(df)]) for df in factor_dfs
    )
    weights = 1 + confidence * observed if confidence else observed
    errors = weights * (targets - users @ items.T)
    for factors, neg_data_grad, axis in (
        (users, errors @ items, 1),
        (items, errors.T @ users, 0),
    ):
        reg_grad = 0.3 * observed.sum(axis)[:, None] * factors
        assert np.linalg.norm(neg_data_grad - reg_grad) < 0.02 * np.linalg.norm(
            reg_grad
        )


def test_large_catalog_plan_returns_same_recommendations(spark, small_dir, monkeypatch):
    def collect_recommendations():
        top_k_df = recommendation.retrieval_model(spark, small_dir)
        return collect_sorted_tuples(top_k_df, "user_id", "rank", "movie_title")

    expected = collect_recommendations()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100_000)
    monkeypatch.setattr(als, "TASK_PAIR_RANGE", (100, 400))
    assert collect_recommendations() == expected


def test_skewed_item_aggregates_to_one_row_per_block(spark):
    item_expr = "if(id % 3 = 0, 'hit', string(id)) AS item"
    columns = "string(id DIV 3) AS user", item_expr, "1D AS target"
    pairs_df = spark.range(3_000).selectExpr(*columns, "int(id DIV 3 % 4) AS block")
    items_df = pairs_df.selectExpr(
        "item", "0 AS shard", "array(1D, 2D) AS x"
    ).distinct()
    map_blocks = als._make_local_items_pass(pairs_df, 4, FactorParams(0.1))
    block_fn = partial(als._partial_item_equations, FactorParams(0.1), 1)
    partial_sums = map_blocks(items_df, block_fn, als._ITEM_SCHEMA)
    partial_sums = partial_sums.selectExpr(
        "item", "spark_partition_id() AS task"
    ).toPandas()
    assert (partial_sums["item"] == "hit").sum() == 4 and partial_sums[
        "task"
    ].value_counts().max() < 600


def test_running_mean_errors_match_manual_calculation(spark):
    rows = zip((1, 1, 1, 2, 2, 2), "aabaca", (4.0, 2.0, 6.0, 5.0, 3.0, None))
    dated_rows = [(date(2022, 1, day), title, rating) for day, title, rating in rows]
    ratings_df = create_literal_df(
        spark, dated_rows, "day date, title string, stars double"
    )
    # Title "a" uses its prior mean of 3; unseen title "c" falls back to the global mean of 4.
    errors_df = ranking.running_mean_errors(ratings_df, "title", "stars", "day")
    assert collect_sorted_tuples(errors_df) == [
        (date(2022, 1, 2), 2, 1, (2**2 + 1**2) / 2, 2.5**0.5)
    ]


def test_unseen_ids_use_shared_cold_start_fallback(spark):
    rows = [
        (f"u{u}", f"t{t}", 1.0 + t) for u in range(6) for t in range(4) if (u + t) % 3
    ]
    rows += [
        (None, "t0", 5.0),
        ("u0", None, 5.0),
        ("u0", "t0", np.nan),
        ("<unknown>", "t1", 5.0),
    ]
    ratings_df = create_literal_df(spark, rows, "u string, t string, stars double")
    unseen_df = create_literal_df(
        spark, [("a", "t3"), ("b", "t3"), ("a", "new")], "u string, t string"
    )
    rating_scores_df = fit_rating_model(ratings_df, "u", "t", "stars", 8, 0).score(
        unseen_df, "x"
    )
    (_, _, new_item_score), (_, _, user_a_score), (_, _, user_b_score) = (
        collect_sorted_tuples(rating_scores_df)
    )
    assert new_item_score == pytest.approx(2.5) and user_a_score == user_b_score > 3
    retrieval_scores_df = fit_retrieval(
        ratings_df, ratings_df.select("t"), "u", "t", 8, 0
    ).score(unseen_df, "x")
    (_, _, new_item_score), (_, _, user_a_score), (_, _, user_b_score) = (
        collect_sorted_tuples(retrieval_scores_df)
    )
    assert new_item_score == 0 and user_a_score == user_b_score > 0


def test_models_fit_on_empty_ratings_score_zero(spark):
    empty_df = create_literal_df(spark, [], "u string, t string, stars double")
    pair_df = create_literal_df(spark, [("a", "b")], "u string, t string")
    assert (
        fit_rating_model(empty_df, "u", "t", "stars", 8, 0)
        .score(pair_df, "x")
        .first()["x"]
        == 0
    )
    assert (
        fit_retrieval(empty_df, pair_df, "u", "t", 8, 0)
        .score(pair_df, "x")
        .first()["x"]
        == 0
    )


def test_rating_model_beats_mean_baseline_on_holdout_day(spark, data_dir):
    scored = recommendation.rating_model(spark, data_dir).toPandas()
    rmse = np.sqrt(
        np.mean((scored["user_rating"] - scored["predicted"]).to_numpy() ** 2)
    )
    assert scored["rating_id"].is_unique and np.allclose(scored["rmse"], rmse)
    assert rmse < 0.8 * scored["user_rating"].std()


def test_reranking_preserves_candidates_and_orders_by_predicted_rating(spark, data_dir):
    ranked = recommendation.rerank_candidates(spark, data_dir).toPandas()
    retrieved = run_sql_to_pandas(data_dir, TOP_CANDIDATES).rename(
        columns={"rank": "retrieval_rank"}
    )
    matched = ranked.merge(retrieved, on=[*USER_ITEM_COLUMNS, "retrieval_rank"])
    assert len(matched) == len(ranked) == len(retrieved)
    sorted_by_score = ranked.sort_values(
        ["r_score", "movie_title"], ascending=[False, True]
    )
    assert (
        sorted_by_score.groupby("user_id").cumcount() + 1 == sorted_by_score["rank"]
    ).all()
    rated = ranked.merge(read_pandas(data_dir, "movie_ratings"), on=USER_ITEM_COLUMNS)
    assert rated["r_score"].corr(rated["user_rating"]) > 0.5
