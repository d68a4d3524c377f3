"""User and item embedding tables for recommendation models scored by inner product."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import inner_product
from modelyard.operators.skew import fits_broadcast, skew_aware_left_join
from modelyard.runtime import run_concurrently, repartition_for_parallelism
from modelyard.sources.store import Table

# Reserved ID of the fallback embedding for out-of-vocabulary IDs.
UNKNOWN_ID = "<unknown>"


@dataclass(frozen=True)
class EmbeddingTable:
    """Lookup table with one ``embedding`` per ID. The ID is the first column.

    IDs without a valid embedding (``dimension`` finite values) fall back to the ``UNKNOWN_ID``
    embedding, or to zeros if that is also unavailable.
    """

    rows: DataFrame
    dimension: int

    @property
    def id_column(self) -> str:
        """The name of the ID column."""
        return self.rows.columns[0]

    def of_distinct(self, rows: DataFrame) -> DataFrame:
        """Return the distinct non-null IDs in ``rows`` with ``embedding`` and a ``known`` flag."""
        ids_df = repartition_for_parallelism(
            rows.select(self.id_column).dropna().distinct(), self.id_column
        )
        new_cols = {"known": F.col("embedding").isNotNull(), "embedding": self._filled}
        return ids_df.join(self._usable, self.id_column, "left").withColumns(new_cols)

    def narrowed_to(self, rows: DataFrame) -> EmbeddingTable:
        """Filter to the IDs in ``rows`` plus ``UNKNOWN_ID``, if the IDs can be broadcast.

        The semi join filters at the scan, so unused embeddings are never shuffled.
        """
        ids_df = rows.select(self.id_column)
        if not fits_broadcast(ids_df):
            return self
        keys_df = ids_df.union(rows.sparkSession.range(1).select(F.lit(UNKNOWN_ID)))
        return replace(
            self, rows=self.rows.join(F.broadcast(keys_df), self.id_column, "left_semi")
        )

    def attach(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's embedding as ``output_col``. Handles duplicate and skewed IDs."""
        joined_df = skew_aware_left_join(rows, self._usable, self.id_column)
        return joined_df.withColumn(output_col, self._filled).drop("embedding")

    @cached_property
    def _usable(self) -> DataFrame:
        return self.rows.select(self.id_column, "embedding").filter(
            f"size(embedding) = {self.dimension} AND forall(embedding, x -> abs(x) < float('inf'))"
        )

    @cached_property
    def _filled(self) -> Column:
        unknown_rows = self._usable.filter(
            F.col(self.id_column) == UNKNOWN_ID
        ).collect()
        fallback = (
            unknown_rows[0]["embedding"] if unknown_rows else [0.0] * self.dimension
        )
        literals = ", ".join(f"float({value!r}D)" for value in fallback)
        return F.expr(f"coalesce(embedding, array({literals}))")


@dataclass(frozen=True)
class Embeddings:
    """A model's user and item embeddings. Their IDs define the model's vocabularies."""

    users: EmbeddingTable
    items: EmbeddingTable

    @classmethod
    def of(cls, users_df: DataFrame, items_df: DataFrame, dimension: int) -> Embeddings:
        """Create a model from user and item DataFrames, each with an ID and ``embedding``."""
        return cls(
            EmbeddingTable(users_df, dimension), EmbeddingTable(items_df, dimension)
        )

    @staticmethod
    def tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
        """Return the user and item tables of the model at ``path``."""
        return Table(spark, f"{path}/users"), Table(spark, f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Embeddings:
        """Load a model written by ``save``."""
        users, items = cls.tables(spark, path)
        return cls.of(users.read(), items.read(), users.version().notes["dimension"])

    def save(self, path: str) -> Embeddings:
        """Write both tables and return the model reloaded from ``path``."""
        spark = self.users.rows.sparkSession
        pairs = zip(self.tables(spark, path), (self.users, self.items))
        run_concurrently(
            spark,
            *(partial(t.replace, e.rows, dimension=e.dimension) for t, e in pairs),
        )
        return self.load(spark, path)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the inner product of each row's user and item embeddings as ``output_col``."""
        joined_df = self.items.attach(self.users.attach(rows, "_user"), "_item")
        return joined_df.select(
            *rows.columns, inner_product("_user", "_item").alias(output_col)
        )
