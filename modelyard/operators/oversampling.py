"""Minority class oversampling with SMOTE, or SMOTE-NC for mixed feature types.

See Chawla et al., "SMOTE: Synthetic Minority Over-sampling Technique", JAIR 16 (2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import all_finite, quoted, deterministic_uniform
from modelyard.operators.neighbours import SearchParams, as_point, nearest_neighbours
from modelyard.operators.ordered import OrderedGroups, largest_group_size
from modelyard.operators.sampling import class_distribution
from modelyard.operators.skew import skew_aware_left_join, repeat_rows
from modelyard.runtime import materialize, repartition_for_parallelism


@dataclass(frozen=True)
class Oversampler:
    """Oversamples each class to match the majority class of its group.

    Any distinct row whose numeric features are all finite can be a base row or a neighbour, and a
    class needs at least two such rows. Base rows are used round-robin in random order, so all are
    used about equally often.
    """

    id_column: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    keys: Sequence[str] = ()
    seed: int = 0
    n_neighbours: int = 5
    search: SearchParams = SearchParams()

    def balance(self, rows: DataFrame) -> DataFrame:
        """Union the original and synthetic rows. ``sample_no`` is null for original rows."""
        return rows.unionByName(self.synthesize(rows), allowMissingColumns=True)

    def synthesize(self, rows: DataFrame) -> DataFrame:
        """Generate synthetic rows with group keys, label, ``sample_no``, source ids and features.

        Numeric features are interpolated by the fraction ``gap`` from the base row towards one of
        its neighbours. Categorical features take the mode across all of the base row's neighbours,
        with ties going to the nearest.
        """
        class_counts_df = materialize(class_distribution(rows, self.label, self.keys))
        bases_df = self._bases(self._donors(rows, class_counts_df))
        n_repeats = F.expr("(_wanted - _turn + _donors) DIV _donors")
        samples_df = repeat_rows(bases_df, ["base_id"], n_repeats, "_lap")
        samples_df = samples_df.withColumn(
            "sample_no", F.expr("_turn + _lap * _donors")
        )
        neighbour_index = (self._draw("neighbour") * F.size("_near")).cast("int")
        samples_df = samples_df.withColumns(
            {"_other": F.col("_near")[neighbour_index], "gap": self._draw("gap")}
        )
        return samples_df.selectExpr(
            *map(quoted, self._strata),
            "sample_no",
            "base_id",
            "_near.id AS neighbour_ids",
            "_other.id AS neighbour_id",
            "gap",
            *(
                f"{_interpolation_sql(i)} AS {quoted(name)}"
                for i, name in enumerate(self.numeric)
            ),
            *map(quoted, self.categorical),
        )

    @property
    def _strata(self) -> list[str]:
        return [*self.keys, self.label]

    def _draw(self, salt: str) -> Column:
        return deterministic_uniform(self.seed, salt, *self._strata, "sample_no")

    def _donors(self, rows: DataFrame, class_counts_df: DataFrame) -> DataFrame:
        """Return distinct, valid minority rows with their ``point`` and their class's row deficit."""
        strata = self._strata
        n_numeric = len(self.numeric)
        deficits_df = class_counts_df.select(
            *strata, F.col("rows_to_add").alias("_wanted")
        )
        valid_df = rows.select(
            *strata, self.id_column, *self.numeric, *self.categorical
        )
        valid_df = skew_aware_left_join(
            valid_df.filter(all_finite(self.numeric)), deficits_df, *strata
        )
        minority_df = materialize(valid_df.filter("_wanted > 0").distinct())
        if not (self.numeric and self.categorical):
            return minority_df.select("*", as_point(self.numeric, self.categorical))
        stddevs = F.sort_array(F.array(*map(F.stddev_pop, self.numeric)))
        median_stddev = (stddevs[n_numeric // 2] + stddevs[(n_numeric - 1) // 2]) / 2
        penalties_df = materialize(
            minority_df.groupBy(*strata).agg(median_stddev.alias("_mismatch"))
        )
        point = as_point(self.numeric, self.categorical, F.col("_mismatch"))
        return skew_aware_left_join(minority_df, penalties_df, *strata).select(
            "*", point
        )

    def _bases(self, minority_df: DataFrame) -> DataFrame:
        """Return each base row with its round-robin position and its neighbours' features.

        Neighbours are joined before the rows are replicated, so that a tiny class with a large
        deficit does not create a hot join key.
        """
        group_bound = largest_group_size(minority_df, self._strata)
        n_minority = minority_df.count()
        bases_df = minority_df.select(
            *self._strata,
            "_wanted",
            F.col(self.id_column).alias("base_id"),
            F.col("point.numbers").alias("_numbers"),
            deterministic_uniform(self.seed, "base", self.id_column).alias("_draw"),
        )
        return (
            OrderedGroups.of(
                bases_df,
                self._strata,
                ["_draw", "base_id"],
                group_bound,
                n_rows=n_minority,
            )
            .accumulate("_turn", totals={"_donors": (F.sum, F.lit(1))})
            .rows.join(self._neighbourhoods(minority_df, n_minority), "base_id")
        )

    def _neighbourhoods(self, minority_df: DataFrame, n_minority: int) -> DataFrame:
        """Return each base row's neighbours (``_near``, nearest first) and their categorical modes."""
        pairs_df = nearest_neighbours(
            minority_df,
            self.id_column,
            self.n_neighbours,
            self.seed,
            self._strata,
            self.search,
        ).select(
            F.col(self.id_column).alias("base_id"),
            "rank",
            F.col("neighbour_id").alias("id"),
        )
        features_df = minority_df.select(
            F.col(self.id_column).alias("id"),
            "point.numbers",
            *(F.col(name).alias(f"c{i}") for i, name in enumerate(self.categorical)),
        )
        n_pairs = n_minority * self.n_neighbours
        pairs_df, features_df = (
            repartition_for_parallelism(df, "id", n_rows=n_pairs)
            for df in (pairs_df, features_df)
        )
        return (
            repartition_for_parallelism(
                pairs_df.join(features_df, "id"), "base_id", n_rows=n_pairs
            )
            .groupBy("base_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rank", *features_df.columns))
                ).alias("_near")
            )
            .withColumns(
                {
                    name: _most_frequent(f"_near.c{i}")
                    for i, name in enumerate(self.categorical)
                }
            )
        )


def _interpolation_sql(feature_index: int) -> str:
    """Build the SQL that interpolates one numeric feature between a base row and its neighbour."""
    base = f"get(_numbers, {feature_index})"
    neighbour = f"get(_other.numbers, {feature_index})"
    return f"{base} + gap * ({neighbour} - {base})"


def _most_frequent(array_sql: str) -> Column:
    """Return the mode of a short array, breaking ties by first occurrence."""
    count_sql = f"size(filter({array_sql}, w -> w <=> v))"
    return F.expr(
        f"array_max(transform({array_sql}, (v, i) -> struct({count_sql}, -i, v AS v))).v"
    )
