"""Training, retrieval, ranking and evaluation queries for movie recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.operators import encoding, ranking, retrieval
from modelyard.operators.embeddings import Embeddings
from modelyard.operators.factorization import fit_rating_model, fit_retrieval
from modelyard.operators.item_index import ItemIndex
from modelyard.operators.metrics import CHALLENGER, CHAMPION, ROLES
from modelyard.plans.projects import MOVIES
from modelyard.plans.recommendation import RecommenderRun
from modelyard.queries import inputs
from modelyard.queries.inputs import RATING_PERIOD, load_embeddings
from modelyard.runtime import run_concurrently, materialize, union_all
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

USER_COLUMN = MOVIES.user
TITLE_COLUMN = MOVIES.item
RATING_COLUMN = MOVIES.rating


def _read_ratings_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    return ratings_df, read_table(spark, data_dir, "movie_catalog")


def _before_last_day() -> Column:
    return F.col("rating_date") < RATING_PERIOD.end


def _on_last_day() -> Column:
    return F.col("rating_date") == RATING_PERIOD.end


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index training users and catalog titles, then encode all ratings; 0 is out of vocabulary."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    train_df = ratings_df.filter(_before_last_day())
    vocab_df = encoding.build_vocabularies(
        {USER_COLUMN: train_df, TITLE_COLUMN: catalog_df}
    )
    saved_vocab_df = Store.scratch(spark).table("vocabularies").replace(vocab_df)
    indexed_df = encoding.with_index(
        ratings_df, saved_vocab_df, USER_COLUMN, "user_index"
    )
    indexed_df = encoding.with_index(
        indexed_df, saved_vocab_df, TITLE_COLUMN, "title_index"
    )
    return indexed_df.select("rating_id", "user_index", "title_index")


def retrieval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save embeddings on earlier days, then retrieve ten titles per last-day user."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    train_df = ratings_df.filter(_before_last_day())
    model = fit_retrieval(
        train_df, catalog_df, USER_COLUMN, TITLE_COLUMN, MOVIES.dimension, MOVIES.seed
    )
    saved_model = model.save(Store.scratch(spark).new_folder("models"))
    candidates_df = retrieval.top_candidates(
        saved_model, ratings_df.filter(_on_last_day()), catalog_df, 10
    )
    return candidates_df.select(USER_COLUMN, "rank", TITLE_COLUMN, "score")


def _get_champion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_embeddings(spark, data_dir, CHAMPION)
    return retrieval.top_candidates(
        model, *_read_ratings_and_catalog(spark, data_dir), MOVIES.top_n
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion model's top five titles for each user."""
    candidates_df = _get_champion_candidates(spark, data_dir)
    candidates_df = candidates_df.selectExpr(
        USER_COLUMN, "rank", TITLE_COLUMN, "score", "known AS known_user"
    )
    return Store.scratch(spark).table("candidates").replace(candidates_df)


def top_candidates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model's top five titles in wide format, one row per user, for serving."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    model = load_embeddings(spark, data_dir, CHAMPION)
    search = retrieval.ExactSearch(
        retrieval.catalog_vectors(model, catalog_df), MOVIES.top_n
    )
    candidates_df = search.best(model.users.of_distinct(ratings_df).drop("known"))
    return retrieval.to_wide_rows(candidates_df, TITLE_COLUMN, MOVIES.top_n)


def top_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate search index of the challenger's titles and query it for each user."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    model = load_embeddings(spark, data_dir, CHALLENGER)
    user_vectors_df = materialize(model.users.of_distinct(ratings_df).drop("known"))
    title_vectors = retrieval.catalog_vectors(model, catalog_df)
    index_path = Store.scratch(spark).new_folder("index")
    ItemIndex.build(
        index_path, title_vectors, user_vectors_df, MOVIES.top_n, MOVIES.seed
    )
    candidates_df = ItemIndex.load(spark, index_path).best(user_vectors_df)
    return retrieval.to_ranked_rows(candidates_df).select(
        USER_COLUMN, "rank", TITLE_COLUMN, "score"
    )


def retrieval_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's hit rate: how often a rated title is in the user's top ``k``."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    hits_at_k = F.inline(F.arrays_zip(F.lit(list(retrieval.HIT_DEPTHS)), "hits")).alias(
        "k", "hits"
    )
    models = {role: load_embeddings(spark, data_dir, role) for role in ROLES}
    rated_pairs = retrieval.count_rated_pairs(models[CHAMPION], ratings_df)

    def count_hits(role: str) -> DataFrame:
        counts_df = retrieval.hit_counts(models[role], rated_pairs, catalog_df)
        return counts_df.select(F.lit(role).alias("model"), "n_ratings", hits_at_k)

    return union_all(map(count_hits, ROLES)).selectExpr(
        "model", "k", "n_ratings", "hits", "try_divide(hits, n_ratings) AS hit_rate"
    )


def retrieval_champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion and challenger retrieval models on each day's ratings."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    models = (load_embeddings(spark, data_dir, role) for role in ROLES)
    dated_ratings_df = ratings_df.filter("rating_date IS NOT NULL")
    return retrieval.evaluate_retrieval(
        *models, dated_ratings_df, catalog_df, ["rating_date"]
    )


def unknown_user_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most-rated titles to cold-start users with no champion embedding."""
    ratings_df, catalog_df = _read_ratings_and_catalog(spark, data_dir)
    known_users_df = load_embeddings(spark, data_dir, CHAMPION).users.rows
    unknown_users_df = (
        ratings_df.select(USER_COLUMN)
        .dropna()
        .distinct()
        .join(known_users_df, USER_COLUMN, "left_anti")
    )
    return ranking.popular_items(
        unknown_users_df, ratings_df, catalog_df, TITLE_COLUMN, MOVIES.top_n
    )


def _train_and_save_rating_model(store: Store, ratings_df: DataFrame) -> Embeddings:
    model = fit_rating_model(
        ratings_df,
        USER_COLUMN,
        TITLE_COLUMN,
        RATING_COLUMN,
        MOVIES.dimension,
        MOVIES.seed,
    )
    return model.save(store.new_folder("models"))


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a rating model on earlier days, then predict the last day's ratings."""
    valid_df = (
        read_table(spark, data_dir, "movie_ratings")
        .select("rating_id", "rating_date", USER_COLUMN, TITLE_COLUMN, RATING_COLUMN)
        .filter(is_finite(RATING_COLUMN))
        .dropna()
        .distinct()
    )
    model = _train_and_save_rating_model(
        Store.scratch(spark), valid_df.filter(_before_last_day())
    )
    scored_df = model.score(valid_df.filter(_on_last_day()), "predicted")
    scored_df = materialize(scored_df.select("rating_id", RATING_COLUMN, "predicted"))
    rmse_df = scored_df.agg(ranking.root_mean_squared_error(RATING_COLUMN, "predicted"))
    return scored_df.withColumn("rmse", rmse_df.scalar())


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily squared error of a baseline predicting each title's prior mean rating."""
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    return ranking.running_mean_errors(
        ratings_df, TITLE_COLUMN, RATING_COLUMN, "rating_date"
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion's candidates, reranked by a rating model trained on all ratings."""
    store = Store.scratch(spark)
    candidates_df, model = run_concurrently(
        spark,
        lambda: store.table("candidates").replace(
            _get_champion_candidates(spark, data_dir)
        ),
        lambda: _train_and_save_rating_model(
            store, read_table(spark, data_dir, "movie_ratings")
        ),
    )
    return store.table("ranked").replace(ranking.rerank(candidates_df, model))


def recommender_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job for the last day with an empty registry and return its rankings."""
    store = Store.scratch(spark)
    run_date = RATING_PERIOD.end
    sources = inputs.sources(spark, data_dir, "movie_ratings", "movie_catalog")
    RecommenderRun(
        store, sources, MOVIES, run_date, inputs.nightly_start(run_date)
    ).execute()
    recommendations_df = store.published(MOVIES.table_name("prediction"))
    return recommendations_df.select(
        USER_COLUMN, "rank", TITLE_COLUMN, "retrieval_rank", "r_score"
    )


def recommender_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job twice for one day and once for the next; return each outcome."""
    store = Store.scratch(spark)
    outcome_dfs = []
    sources = inputs.sources(spark, data_dir, "movie_ratings", "movie_catalog")
    for run_no, run_date in enumerate(
        ("2022-06-27", "2022-06-27", "2022-06-28"), start=1
    ):
        run = RecommenderRun(
            store,
            sources,
            MOVIES,
            run_date,
            inputs.nightly_start(run_date, hour=run_no),
        )
        outcome_dfs.append(run.execute().select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(outcome_dfs)
