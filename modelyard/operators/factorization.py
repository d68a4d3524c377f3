"""Matrix factorization models for retrieval (implicit feedback) and ranking (explicit ratings)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.operators.als import FactorParams, factorize
from modelyard.operators.embeddings import UNKNOWN_ID, Embeddings
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import create_literal_df, materialize

RETRIEVAL_PARAMS = FactorParams(regularization=2.0, confidence=5.0)
RATING_PARAMS = FactorParams(regularization=0.15)

# Pseudo-count of zero-residual ratings added per ID to shrink its bias toward zero.
BIAS_DAMPING = 3.0
# Retrieval weights are quantized to multiples of 1 / WEIGHT_STEPS. This makes inner products exact
# in double precision, so identical vectors get identical scores regardless of summation order.
WEIGHT_STEPS = 2**20


def _filter_known_ids(ratings_df: DataFrame, user_col: str, item_col: str) -> DataFrame:
    return ratings_df.filter(
        (F.col(user_col) != UNKNOWN_ID) & (F.col(item_col) != UNKNOWN_ID)
    )


def _append_unknown_embedding(df: DataFrame, embedding: list[float]) -> DataFrame:
    schema = "id string, embedding array<float>"
    return df.union(
        create_literal_df(df.sparkSession, [(UNKNOWN_ID, embedding)], schema)
    )


def fit_retrieval(
    ratings_df: DataFrame,
    catalog_df: DataFrame,
    user_col: str,
    item_col: str,
    dimension: int,
    seed: int,
    params: FactorParams = RETRIEVAL_PARAMS,
) -> Embeddings:
    """Fit an implicit-feedback model on deduplicated user-item pairs for catalog items.

    Unknown users get the mean user embedding, and unknown items get a score of 0.
    """
    rated_df = _filter_known_ids(ratings_df, user_col, item_col).select(
        user_col, item_col
    )
    targets_df = catalog_df.select(item_col, F.lit(1.0).alias("target")).distinct()
    pairs_df = (
        skew_aware_left_join(rated_df, targets_df, item_col)
        .select(user_col, item_col, "target")
        .dropna()
        .distinct()
    )
    users_df, items_df = factorize(materialize(pairs_df), dimension, params, seed)
    users_df = materialize(users_df)
    means = users_df.selectExpr(
        *(f"avg(get(features, {i}))" for i in range(dimension))
    ).first()
    quantize_sql = (
        f"transform(features, x -> float(rint(x * {WEIGHT_STEPS}D) / {WEIGHT_STEPS}))"
    )
    embedding = F.expr(quantize_sql).alias("embedding")
    return Embeddings.of(
        _append_unknown_embedding(users_df, [mean or 0.0 for mean in means]).select(
            user_col, embedding
        ),
        _append_unknown_embedding(items_df, [0.0] * dimension).select(
            item_col, embedding
        ),
        dimension,
    )


def fit_rating_model(
    ratings_df: DataFrame,
    user_col: str,
    item_col: str,
    rating_col: str,
    dimension: int,
    seed: int,
    params: FactorParams = RATING_PARAMS,
) -> Embeddings:
    """Fit a model of global mean + item bias + user bias + interaction to the finite ratings.

    Two of the ``dimension`` components hold the mean and biases, so a prediction is a plain
    inner product. Unknown IDs contribute no bias or interaction term.
    """
    valid_df = _filter_known_ids(ratings_df, user_col, item_col).filter(
        is_finite(rating_col)
    )
    pairs_df = materialize(
        valid_df.groupBy(user_col, item_col).agg(F.avg(rating_col).alias("target"))
    )
    global_mean = pairs_df.agg(F.avg("target")).first()[0] or 0.0
    residuals_df = pairs_df.withColumn("target", F.col("target") - global_mean)
    biases = {}
    for id_col in (item_col, user_col):
        damped_bias = F.sum("target") / (F.count("*") + BIAS_DAMPING)
        biases[id_col] = materialize(
            residuals_df.groupBy(id_col).agg(damped_bias.alias("bias"))
        )
        residual = (F.col("target") - F.col("bias")).alias("target")
        residuals_df = skew_aware_left_join(
            residuals_df, biases[id_col], id_col
        ).select(user_col, item_col, residual)
    users_df, items_df = factorize(residuals_df, dimension - 2, params, seed)

    def build_embeddings(
        factors_df: DataFrame, id_col: str, bias_sql: str, unknown_bias: list[float]
    ) -> DataFrame:
        embedding = F.expr(
            f"concat(features, CAST(array({bias_sql}) AS array<float>)) AS embedding"
        )
        known_df = factors_df.join(biases[id_col], id_col, "left").select(
            id_col, embedding
        )
        return _append_unknown_embedding(
            known_df, [0.0] * (dimension - 2) + unknown_bias
        )

    return Embeddings.of(
        build_embeddings(users_df, user_col, "bias, 1", [0.0, 1.0]),
        build_embeddings(
            items_df, item_col, f"1, bias + {global_mean!r}D", [1.0, global_mean]
        ),
        dimension,
    )
