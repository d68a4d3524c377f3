"""Gradient-boosted tree classifier.

Trees are grown level-wise from histograms over all training rows. MLlib's boosting is not used
because it lacks early stopping with patience on validation AUC, truncation to the best round, a
threshold on a split's total gain, and missing value handling.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice, pairwise
from queue import SimpleQueue
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.functions import trees
from modelyard.functions.columns import finite_number_sql, deterministic_uniform
from modelyard.functions.forests import Forest
from modelyard.functions.matrices import to_lists, to_matrix
from modelyard.operators import gradients
from modelyard.operators.gradients import Batches, Limits, RowBlock, RowTable, Sampling
from modelyard.operators.sampling import VALIDATION, sample_for_tuning
from modelyard.sources.store import Table

# The (min, max) rows per task. Each tree level runs a Spark job, so overhead dominates small tasks.
TASK_ROW_RANGE = (10_000, 1_000_000)
# Fraction held out for early stopping when the input has no ``side`` column.
VALIDATION_FRACTION = 0.2

_log = logging.getLogger(__name__)

# Yields each round's tree, with bin indices as thresholds, and the validation AUC after that round.
Rounds = Generator[tuple[np.ndarray, float | None], None, None]


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Boosting stops after ``patience`` consecutive rounds without a better validation AUC, or after
    ``max_trees``, and the trees up to the best round are kept. A split needs a total gain of
    ``min_split_gain`` and a Hessian sum of ``min_child_weight`` in each child. Candidate thresholds
    are ``max_bins`` quantiles computed from at most ``quantile_rows`` rows.
    """

    learning_rate: float = 0.1
    max_depth: int = 10
    max_trees: int = 1000
    patience: int = 20
    row_share: float = 0.8
    feature_share: float = 0.6
    min_split_gain: float = 0.3
    min_child_weight: float = 4.0
    l2: float = 1.0
    max_bins: int = 64
    quantile_rows: int = 20_000

    def __post_init__(self) -> None:
        limits = {
            "learning_rate": 1,
            "row_share": 1,
            "feature_share": 1,
            "max_bins": 2**15 - 1,
        }
        for name, value in vars(self).items():
            if not 0 < value <= limits.get(name, math.inf):
                raise ValueError(
                    f"{name} must lie in (0, {limits.get(name, math.inf)}]: {value}"
                )


class Round(NamedTuple):
    """One round's minimum split gain, and the ensemble's validation AUC after that round."""

    least_gain: float | None
    val_auc: float | None


@dataclass(frozen=True)
class BoostedClassifier:
    """A tree ensemble with its base margin (log-odds) and the ``history`` of all rounds."""

    features: Sequence[str]
    base_margin: float = 0.0
    forest: Sequence[np.ndarray] = ()
    history: Sequence[Round] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        params: BoostingParams,
        seed: int,
    ) -> BoostedClassifier:
        """Fit to rows labelled 0 or 1.

        Rows whose ``side`` is validation are used only for early stopping. Without that column, a
        random holdout determines the number of rounds, and the model is then refitted on all rows.
        Without training rows the model is not ``trained`` and scores 0.5.
        """
        examples = _deduplicate_examples(rows, features, label, seed)
        if "side" in rows.columns:
            model = _fit(examples, features, params, seed)
            return replace(model, forest=model.forest[: model.best_round])
        held_out = deterministic_uniform(seed, "stop", "draw") < VALIDATION_FRACTION
        split_df = examples.withColumn("held_out", held_out)
        if examples.count() > runtime.TASK_ROWS:
            return _fit_and_refit_concurrently(
                split_df, examples, features, params, seed
            )
        trial = _fit(split_df, features, params, seed)
        n_rounds = max(trial.best_round, 1)
        refit_params = replace(params, max_trees=n_rounds, patience=n_rounds)
        return replace(
            _fit(examples, features, refit_params, seed), history=trial.history
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedClassifier:
        """Load a model stored by ``save``."""
        table = Table(spark, path)
        metadata = table.version().notes
        node_table = table.read().toArrow().sort_by("number")
        nodes = np.zeros(len(node_table), trees.NODE)
        for name in trees.NODE.names:
            nodes[name] = node_table[name].to_numpy()
        forest = np.split(nodes, np.flatnonzero(nodes["depth"] == 0))[1:]
        history = [Round(*entry) for entry in metadata["history"]]
        return cls(metadata["features"], metadata["base_margin"], forest, history)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees as a table of nodes, and the other fields as table metadata."""
        nodes = self._nodes
        columns = {name: nodes[name].copy() for name in trees.NODE.names}
        rows = spark.createDataFrame(
            pa.table({"number": np.arange(len(nodes)), **columns})
        )
        metadata = {
            name: value for name, value in vars(self).items() if name != "forest"
        }
        Table(spark, path).replace(rows, **metadata)

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.forest)

    @property
    def best_round(self) -> int:
        """The last round (1-based) that improved the validation AUC, or 0 if there were none."""
        return _best_round([entry.val_auc for entry in self.history])

    @property
    def trained(self) -> bool:
        """False if there were no training rows."""
        return self.n_trees > 0

    def feature_array(self) -> Column:
        """Build the feature array, replacing null and non-finite values with infinity."""
        return _feature_array(self.features)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        return _predict(Forest(self.forest), self.base_margin, values)

    def score(
        self,
        rows: DataFrame,
        output_col: str = "pred_score",
        features: Column | None = None,
    ) -> DataFrame:
        """Add the probability of class 1, from the feature columns or a prebuilt feature array."""
        predict_proba = partial(_predict, Forest(self.forest), self.base_margin)

        def predict(arrays: pa.Array) -> pa.Array:
            return pa.array(predict_proba(to_matrix(arrays)))

        features_col = self.feature_array() if features is None else features
        return rows.withColumn(output_col, F.arrow_udf(predict, "double")(features_col))

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain."""
        nodes = self._nodes
        gains = np.bincount(nodes["feature"], nodes["gain"], len(self.features))
        return dict(
            zip(self.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    @property
    def _nodes(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, trees.NODE), *self.forest])


def _predict(forest: Forest, base_margin: float, values: np.ndarray) -> np.ndarray:
    margins = np.full(len(values), float(base_margin))
    return trees.probability(forest.moved(margins, np.asarray(values, float).T, np.inf))


def _feature_array(features: Sequence[str]) -> Column:
    exprs = (f"coalesce({finite_number_sql(name)}, double('inf'))" for name in features)
    return F.expr(f"array({', '.join(exprs)})")


def _deduplicate_examples(
    rows: DataFrame, features: Sequence[str], label: str, seed: int
) -> DataFrame:
    """Deduplicate rows and count their ``copies``, aggregating before the shuffle to avoid skew."""
    held_out = F.col("side") == VALIDATION if "side" in rows.columns else F.lit(False)
    examples = rows.select(_feature_array(features), F.col(label).cast("int"), held_out)
    grouped = examples.toDF("values", "label", "held_out").groupBy(
        "values", "label", "held_out"
    )
    row_hash = F.xxhash64(F.lit(seed), "values", "label").alias("draw")
    return runtime.materialize(
        grouped.agg(F.count("*").alias("copies")).select("*", row_hash)
    )


def _fit_and_refit_concurrently(
    split_df: DataFrame,
    full_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    seed: int,
) -> BoostedClassifier:
    """Run the early-stopping trial and the full refit concurrently to use idle cores.

    The trial's best round never decreases, so the refit can safely train up to the current best.
    """
    best_rounds: SimpleQueue[int | None] = SimpleQueue()

    def publish_best_rounds(rounds: Rounds) -> Rounds:
        aucs = []
        for tree, auc in rounds:
            aucs.append(auc)
            best_rounds.put(_best_round(aucs))
            yield tree, auc

    def throttle(rounds: Rounds) -> Rounds:
        for n_grown, n_target in pairwise(chain([0, 1], iter(best_rounds.get, None))):
            yield from islice(rounds, n_target - n_grown)

    def fit_trial() -> BoostedClassifier:
        try:
            return _fit(split_df, features, params, seed, publish_best_rounds)
        finally:
            best_rounds.put(None)

    def refit() -> BoostedClassifier:
        return _fit(
            full_df,
            features,
            replace(params, patience=params.max_trees),
            seed,
            throttle,
        )

    trial, model = runtime.run_concurrently(full_df.sparkSession, fit_trial, refit)
    return replace(model, history=trial.history)


def _fit(
    examples: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    seed: int,
    wrap_rounds: Callable[[Rounds], Iterator] = iter,
) -> BoostedClassifier:
    class_counts = (
        f"sum(if(label = {label} AND NOT held_out, copies, 0))" for label in (0, 1)
    )
    n_rows, n_negative, n_positive = examples.selectExpr(
        "count(*)", *class_counts
    ).first()
    if not (n_negative or n_positive):
        _log.warning("no labelled rows to train on; the model will score every row 0.5")
        return BoostedClassifier(list(features))
    base_margin = math.log((n_positive + 1) / (n_negative + 1))
    edges = _bin_edges(examples, params, seed)
    rounds = _grow_trees(
        _bin_features(examples, edges, base_margin), n_rows, len(features), params, seed
    )

    forest, history = [], []
    with closing(rounds):
        for binned_tree, auc in wrap_rounds(rounds):
            tree, splits = binned_tree.copy(), trees.is_split(binned_tree)
            tree["cut"][splits] = edges[
                tree["feature"][splits], tree["cut"][splits].astype(int)
            ]
            forest.append(tree)
            history.append(Round(min(tree["gain"][splits].tolist(), default=None), auc))
    return BoostedClassifier(list(features), base_margin, forest, history)


def _bin_edges(examples: DataFrame, params: BoostingParams, seed: int) -> np.ndarray:
    """Return each feature's inclusive upper bin edges. The last edge bounds all finite values."""
    sample = sample_for_tuning(examples, "draw", params.quantile_rows, seed)
    columns = to_matrix(sample.select("values").toArrow()["values"]).T
    edges = np.full((len(columns), params.max_bins), np.finfo(float).max)
    probabilities = np.arange(1, params.max_bins) / params.max_bins
    for feature_edges, values in zip(edges, columns, strict=True):
        if (finite_values := values[values < np.inf]).size:
            feature_edges[:-1] = np.quantile(
                finite_values, probabilities, method="lower"
            )
    return edges


def _bin_features(
    examples: DataFrame, edges: np.ndarray, base_margin: float
) -> DataFrame:
    def to_bins(arrays: pa.Array) -> pa.Array:
        bins = np.column_stack(list(map(np.searchsorted, edges, to_matrix(arrays).T)))
        return to_lists(bins.astype(np.int16).ravel(), len(bins))

    bins = F.arrow_udf(to_bins, "array<smallint>")("values").alias("bins")
    margin = F.lit(base_margin).alias("margin")
    return examples.select(bins, "label", "copies", "draw", "held_out", margin)


def _grow_trees(
    rows: DataFrame, n_rows: int, n_features: int, params: BoostingParams, seed: int
) -> Rounds:
    """Yield boosting rounds, training in a single task if the rows fit in one.

    A single task avoids running Spark jobs for every tree. Both paths produce identical trees.
    """
    if n_rows > runtime.TASK_ROWS:
        n_partitions = runtime.get_fit_partition_count(
            rows.sparkSession, n_rows, *TASK_ROW_RANGE
        )
        with closing(
            RowTable(rows.repartition(n_partitions, "draw"), params.max_bins)
        ) as table:
            yield from _run_rounds(
                table, n_features, params, seed, gradients.CHECKPOINT_ROUNDS
            )
        return

    def grow_in_task(batches: Batches) -> Batches:
        block = RowBlock.of(pa.Table.from_batches(batches), params.max_bins)
        forest, aucs = zip(*_run_rounds(block, n_features, params, seed), strict=True)
        nodes = [tree.tobytes() for tree in forest]
        yield pa.record_batch({"nodes": nodes, "auc": pa.array(aucs, pa.float64())})

    rounds = (
        rows.repartition(1)
        .mapInArrow(grow_in_task, "nodes binary, auc double")
        .collect()
    )
    yield from ((np.frombuffer(nodes, trees.NODE), auc) for nodes, auc in rounds)


def _run_rounds(
    rows: RowBlock | RowTable,
    n_features: int,
    params: BoostingParams,
    seed: int,
    stride: int = 1,
) -> Rounds:
    """Run the boosting loop until early stopping or ``max_trees``.

    Rounds within the patience window run regardless of their AUC, so up to ``stride`` of them are
    evaluated at once.
    """
    rng = np.random.default_rng(seed)
    n_sampled = max(round(params.feature_share * n_features), 1)
    limits = Limits(
        params.max_depth, params.l2, params.min_split_gain, params.min_child_weight
    )
    aucs: list[float | None] = []
    while n_remaining := min(
        params.max_trees, _best_round(aucs) + params.patience
    ) - len(aucs):
        forest: list[np.ndarray] = []
        for _ in range(min(n_remaining, stride)):
            features = np.sort(rng.choice(n_features, n_sampled, replace=False))
            multiplier = rng.integers(2**64, dtype=np.uint64) | 1
            tree = rows.next_tree(
                Sampling(features, params.row_share, multiplier), forest, limits
            )
            tree["value"] *= params.learning_rate
            forest.append(tree)
        batch_aucs = rows.validation_aucs(forest)
        rows = rows.with_trees(forest)
        aucs += batch_aucs
        yield from zip(forest, batch_aucs, strict=True)


def _best_round(aucs: Sequence[float | None]) -> int:
    """Return the first round (1-based) with the highest AUC."""
    return 1 + max(range(len(aucs)), key=lambda i: aucs[i] or 0, default=-1)
