"""Tests for follow-the-regularized-leader (FTRL) and temperature scaling on synthetic data."""

import numpy as np
import pytest

from modelyard.llm.linear import Ftrl, SparseRows, fit_temperature, softmax


def make_labeled_rows(n_rows=600):
    """Generate rows with a class indicator (features 0 to 2) and one of 200 noise features."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, n_rows)
    features = np.column_stack([labels, rng.integers(3, 203, n_rows)]).ravel()
    return (
        SparseRows(np.arange(n_rows + 1) * 2, features, np.ones(2 * n_rows, "f4")),
        labels,
    )


def fit(optimizer):
    rows, labels = make_labeled_rows()
    return optimizer.fit(rows, np.eye(3)[labels], 203, np.arange(400))


def test_l1_zeroes_noise_features_and_keeps_informative_features():
    rows, labels = make_labeled_rows()
    weights = fit(Ftrl(l1=2.0))
    assert (rows.logits(weights).argmax(axis=1) == labels)[400:].all()
    assert not weights[:, 3:203].any()
    assert np.count_nonzero(fit(Ftrl(l1=0.0))[:, 3:203]) > 400


def test_l2_shrinks_weights():
    assert abs(fit(Ftrl(l2=50.0))).max() < abs(fit(Ftrl(l2=0.0))).max() / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_confidence_stays_below_one_with_perfect_held_out_accuracy():
    logits = np.tile([3.0, 0.0], (98, 1))
    confidence = softmax(logits / fit_temperature(logits, np.zeros(98, int)))[0, 0]
    assert confidence == pytest.approx(0.99)
