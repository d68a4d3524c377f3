"""Streaming scoring and recommendations, deduplicated by ID.

Duplicates can arrive at any time, so processed IDs are kept in the state store indefinitely. The
recommended session settings use a disk-backed state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators.boosting import BoostedClassifier
from modelyard.operators.embeddings import Embeddings
from modelyard.operators.metrics import SCORE_THRESHOLD
from modelyard.operators.retrieval import ExactSearch, catalog_vectors, to_wide_rows
from modelyard.runtime import materialize
from modelyard.sources.store import Table
from modelyard.streaming.inbox import build_foreach_batch_writer
from modelyard.streaming.sinks import append_batch


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial
    aggregation merges them before the shuffle. A key is new if its earliest and latest batch
    timestamps are equal.
    """
    first_values = (
        F.first(name).alias(name) for name in stream.columns if name not in keys
    )
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            *first_values,
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def score_stream(
    stream: DataFrame,
    model_path: str,
    id_column: str,
    passthrough_columns: Sequence[str],
    scores_table: Table,
) -> DataStreamWriter:
    """Append each new ID's passthrough columns, ``pred_score`` and ``flagged`` to the table."""
    model = BoostedClassifier.load(stream.sparkSession, model_path)
    # Score before deduplicating so the shuffle carries one score instead of all the features.
    scored_df = model.score(stream).select(
        id_column, *passthrough_columns, "pred_score"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged = F.col("pred_score") >= SCORE_THRESHOLD
        append_batch(scores_table, batch_df.withColumn("flagged", flagged), batch_id)

    return build_foreach_batch_writer(
        deduplicate_stream(scored_df, [id_column, *passthrough_columns]),
        scores_table,
        write_batch,
        "update",
    )


def recommend_for_new_users(
    stream: DataFrame,
    model: Embeddings,
    catalog: DataFrame,
    k: int,
    candidates_table: Table,
) -> DataStreamWriter:
    """Append one wide row with the top ``k`` items for each user when they first appear."""
    user_column = model.users.id_column
    search = ExactSearch(catalog_vectors(model, catalog), k)

    def write_batch(new_users_df: DataFrame, batch_id: int) -> None:
        new_users_df = materialize(new_users_df)
        top_k_df = search.best(
            model.users.narrowed_to(new_users_df)
            .of_distinct(new_users_df)
            .drop("known")
        )
        append_batch(
            candidates_table, to_wide_rows(top_k_df, model.items.id_column, k), batch_id
        )

    users_df = deduplicate_stream(stream.select(user_column).dropna(), [user_column])
    return build_foreach_batch_writer(users_df, candidates_table, write_batch, "update")
