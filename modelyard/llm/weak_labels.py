"""Weak supervision label model that estimates heuristic accuracies without ground truth.

Each labeller votes 1 (good), -1 (bad) or 0 (abstain), and has its own accuracy when it does not
abstain. Accuracies are inferred from agreement between overlapping labellers. Spark aggregates the
corpus to a count per vote pattern, and expectation-maximisation (EM) runs on that small table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD = 1, -1
# Maximum vote patterns collected to the driver: enough for any 18 single-polarity labellers.
MAX_PATTERNS = 2**18
# Prior accuracy of every labeller, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10


def votes(labellers: Mapping[str, Column]) -> Column:
    """Combine all labellers' votes into one array, treating null as an abstention."""
    return F.array(
        *(F.coalesce(F.sign(v).cast("byte"), F.lit(0)) for v in labellers.values())
    )


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeller, and the number of training rows."""

    accuracies: dict[str, float]
    n_rows: int

    @classmethod
    def fit(
        cls, rows: DataFrame, labellers: Mapping[str, Column], max_iter: int = 500
    ) -> LabelModel:
        """Estimate accuracies from the votes on all rows, assuming a uniform class prior."""
        pattern_counts = rows.groupBy(votes(labellers)).count().take(MAX_PATTERNS + 1)
        if len(pattern_counts) > MAX_PATTERNS:
            raise ValueError(f"the labellers vote in more than {MAX_PATTERNS} patterns")
        pattern_counts.sort()
        patterns = np.array([row[0] for row in pattern_counts]).reshape(
            -1, len(labellers)
        )
        counts = np.array([row[1] for row in pattern_counts])

        accuracies = np.full(len(labellers), _PRIOR_ACCURACY)
        n_votes = counts @ (patterns != 0) + _PRIOR_VOTES
        for _ in range(max_iter):
            p_good = _positive_probability(patterns, accuracies)
            n_correct = (counts * p_good) @ (patterns == GOOD) + (
                counts * (1 - p_good)
            ) @ (patterns == BAD)
            # Assume no labeller is worse than random, which prevents label switching.
            updated = np.maximum(
                (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes, 0.5
            )
            converged = np.allclose(updated, accuracies, 0, 1e-7)
            accuracies = updated
            if converged:
                break
        return cls(
            dict(zip(labellers, accuracies.tolist(), strict=True)), int(counts.sum())
        )

    def chance_good(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` per vote pattern, or 0.5 if all abstain."""
        return _positive_probability(patterns, np.array(list(self.accuracies.values())))


def _positive_probability(patterns: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    log_odds = patterns @ np.log(accuracies / (1 - accuracies))
    return (1 + np.tanh(log_odds / 2)) / 2
