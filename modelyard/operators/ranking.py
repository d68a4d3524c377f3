"""Candidate re-ranking, the popularity fallback and rating prediction error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite, quoted
from modelyard.operators.embeddings import Embeddings
from modelyard.runtime import create_literal_df, materialize


def rerank(candidates_df: DataFrame, model: Embeddings) -> DataFrame:
    """Rank each user's candidates by the rating model's ``r_score``, breaking ties by item id.

    The original ``rank`` is preserved as ``retrieval_rank``.
    """
    user_col = model.users.id_column
    item_col = model.items.id_column
    retrieved_df = candidates_df.select(
        user_col, item_col, F.col("rank").alias("retrieval_rank")
    )
    rank_window = Window.partitionBy(user_col).orderBy(F.desc("r_score"), item_col)
    return model.score(retrieved_df, "r_score").withColumn(
        "rank", F.row_number().over(rank_window)
    )


def popular_items(
    users_df: DataFrame,
    ratings_df: DataFrame,
    catalog_df: DataFrame,
    item_col: str,
    k: int,
) -> DataFrame:
    """Return the ``k`` most rated catalog items for every user, with ``rank`` and ``n_ratings``."""
    counts_df = ratings_df.groupBy(item_col).agg(F.count("*").alias("n_ratings"))
    catalog_counts_df = (
        catalog_df.select(item_col)
        .dropna()
        .distinct()
        .join(counts_df, item_col, "left")
        .fillna(0)
    )
    top_k_df = catalog_counts_df.orderBy(F.desc("n_ratings"), item_col).limit(k)
    ranked_items = F.sort_array(
        F.collect_list(F.struct(-F.col("n_ratings"), item_col, "n_ratings"))
    )
    user_items_df = users_df.withColumn("_list", top_k_df.agg(ranked_items).scalar())
    return user_items_df.select(
        "*", F.posexplode("_list").alias("_place", "_entry")
    ).select(
        *users_df.columns,
        F.expr("_place + 1 AS rank"),
        f"_entry.{item_col}",
        "_entry.n_ratings",
    )


def root_mean_squared_error(actual_col: str, predicted_col: str) -> Column:
    """Return an aggregate expression for the ``rmse`` between two columns."""
    return F.sqrt(F.avg((F.col(actual_col) - F.col(predicted_col)) ** 2)).alias("rmse")


def running_mean_errors(
    ratings_df: DataFrame, item_col: str, rating_col: str, date_col: str
) -> DataFrame:
    """Compute the daily ``mse`` and ``rmse`` of predicting each item's mean over previous days.

    This is the baseline that a rating model has to beat. Ratings of items with no history are
    counted in ``n_unseen`` and predicted with the global mean over previous days. Errors are
    derived from the count, mean and variance per item and day, so the raw ratings are never joined
    and the window only runs over daily aggregates.
    """
    valid_df = ratings_df.filter(is_finite(rating_col)).dropna(
        subset=[item_col, date_col]
    )
    item_stats_df = materialize(
        valid_df.groupBy(item_col, date_col).agg(
            F.count("*").alias("n"),
            F.sum(rating_col).alias("total"),
            F.var_pop(rating_col).alias("variance"),
        )
    )
    prior_days = (
        Window.partitionBy(item_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bias = F.col("total") / F.col("n") - F.coalesce("item_mean", "overall_mean")
    return (
        item_stats_df.withColumn(
            "item_mean", F.sum("total").over(prior_days) / F.sum("n").over(prior_days)
        )
        .join(_overall_means(item_stats_df, date_col), date_col)
        .groupBy(date_col)
        .agg(
            F.sum("n").alias("n_ratings"),
            F.expr("sum(if(item_mean IS NULL, n, 0)) AS n_unseen"),
            (F.sum(F.col("n") * (F.col("variance") + bias**2)) / F.sum("n")).alias(
                "mse"
            ),
        )
        .withColumn("rmse", F.sqrt("mse"))
    )


def _overall_means(item_stats_df: DataFrame, date_col: str) -> DataFrame:
    """Return the mean of all earlier ratings for each day except the first.

    Only one row per calendar day is collected to the driver.
    """
    means, running_count, running_total = [], 0, 0.0
    for day, day_count, day_total in sorted(
        item_stats_df.groupBy(date_col).sum("n", "total").collect()
    ):
        if running_count:
            means.append((day, running_total / running_count))
        running_count += day_count
        running_total += day_total
    return create_literal_df(
        item_stats_df.sparkSession,
        means,
        f"{quoted(date_col)} date, overall_mean double",
    )
