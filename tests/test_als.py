"""Test the ALS user factor solver against the explicit normal equations."""

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators import als


@pytest.mark.parametrize("confidence", [None, 0.0, 5.0])
def test_solves_smaller_system_for_users_with_fewer_ratings_than_rank(
    confidence, monkeypatch
):
    rank = 8
    rating_counts = [1, 2, 2, 7, 8, 20]
    rng = np.random.default_rng(0)
    item_factors = rng.normal(size=(20, rank))
    params = als.FactorParams(0.3, confidence=confidence)
    items = pa.table({"item": range(20), "shard": [0] * 20, "x": item_factors.tolist()})
    user_ids = np.repeat(np.arange(len(rating_counts)), rating_counts)
    item_ids = np.concatenate(
        [rng.permutation(20)[:n_ratings] for n_ratings in rating_counts]
    )
    targets = rng.normal(size=len(item_ids))
    system_sizes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda a, b: system_sizes.append(len(a[0])) or original_solve(a, b),
    )
    ratings = pa.table({"user": user_ids, "item": item_ids, "target": targets})
    user_factors = als._solve_users(
        ratings, items, als._gram_matrix(item_factors), params
    ).vectors
    assert system_sizes == [1, 2, 7, 8, 8]
    for user_id, n_ratings in enumerate(rating_counts):
        rated_factors = item_factors[item_ids[user_ids == user_id]]
        lhs = rated_factors.T @ rated_factors
        rhs = rated_factors.T @ targets[user_ids == user_id]
        if confidence is not None:
            lhs = item_factors.T @ item_factors + confidence * lhs
            rhs = (confidence + 1) * rhs
        expected = original_solve(lhs + 0.3 * n_ratings * np.eye(rank), rhs)
        assert user_factors[user_id] == pytest.approx(expected, abs=1e-12)
