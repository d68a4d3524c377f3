"""Sparse multinomial logistic regression on hashed features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from modelyard.llm.arrays import arrow_lists, arrow_structs, list_sums, unpack_lists
from modelyard.llm.frames import apply_text_udf


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors in CSR layout; feature indices are unique within each row."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        """Build sparse rows from a column produced by ``to_arrow``."""
        features, values = rows.combine_chunks().flatten()
        offsets, features = unpack_lists(features)
        return cls(offsets, features.to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow column."""
        return arrow_structs(
            features=arrow_lists(self.bounds, self.features.astype(np.int32)),
            values=arrow_lists(self.bounds, self.values.astype(np.float32)),
        )

    def normalized(self) -> SparseRows:
        """Return the rows scaled to unit L2 norm; all-zero rows are unchanged."""
        norms = np.sqrt(list_sums(self.values**2, self.bounds))
        norms[norms == 0] = 1
        return replace(
            self, values=self.values / np.repeat(norms, np.diff(self.bounds))
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits by row and class. ``weights`` has a row per class, with the bias last."""
        features = self.features.astype(np.intp)
        scores = [
            list_sums(coefs[features] * self.values, self.bounds) + coefs[-1]
            for coefs in weights
        ]
        return np.column_stack(scores).astype(np.float64)


def sparse_column(featurize: Callable[[pa.Array], SparseRows], text: Column) -> Column:
    """Featurize a text column into the format that ``SparseRows.from_arrow`` reads."""
    schema = "features array<int>, values array<float>"
    return apply_text_udf(lambda texts: featurize(texts).to_arrow(), schema, text)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates and an elastic-net penalty.

    ``l1`` keeps a weight at exactly 0 until its summed gradient exceeds ``l1``; ``l2`` shrinks all
    weights.
    """

    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    seed: int = 0

    def fit(
        self,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        train_indices: np.ndarray,
    ) -> np.ndarray:
        """Fit weights on the rows at ``train_indices``; ``targets`` are class probabilities."""
        z = np.zeros((n_features + 1, targets.shape[1]), np.float32)
        grad_norm = np.zeros_like(z)
        rng = np.random.default_rng(self.seed)
        for row in np.concatenate(
            [rng.permutation(train_indices) for _ in range(self.epochs)]
        ):
            row_slice = slice(rows.bounds[row], rows.bounds[row + 1])
            features = np.append(rows.features[row_slice], n_features)
            values = np.append(rows.values[row_slice], np.float32(1))
            prev_z = z.take(features, 0)
            prev_norm = grad_norm.take(features, 0)
            weights = self._weights(prev_z, prev_norm)
            gradient = np.outer(
                values, softmax(values @ weights) - targets[row].astype(np.float32)
            )
            grad_norm[features] = new_norm = np.sqrt(prev_norm**2 + gradient**2)
            sigma = (new_norm - prev_norm) / self.learning_rate
            z[features] = prev_z + gradient - sigma * weights
        return np.ascontiguousarray(self._weights(z, grad_norm).T)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.smoothing + grad_norm) / self.learning_rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 for empty input.

    Labels are smoothed with one pseudocount per class, as in Platt scaling. Otherwise a perfectly
    classified holdout set would drive every probability to 0 or 1.
    """
    n_rows, n_classes = logits.shape
    if not n_rows or n_classes < 2:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    low, high = 0.01, 100.0
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return middle
