"""Small N-BEATS and N-HiTS forecasters, one network per series.

Both stack residual blocks that each produce a backcast and a partial forecast; they differ only
in the basis functions used to expand a block's output. See Oreshkin et al. (ICLR 2020) and Challu
et al. (AAAI 2023). Training is vectorized across series of equal length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.functions.forecasters import Forecast


class Block(NamedTuple):
    """A block's input pooling matrix and its basis over the lookback window and forecast chunk."""

    pooling: np.ndarray
    basis: np.ndarray


def _interpolation_basis(length: int, stride: int) -> np.ndarray:
    """Return hat functions that linearly interpolate one knot per stride over ``length`` steps."""
    knots = np.linspace(0, length - 1, max(-(-length // stride), 2))
    return np.stack(
        [np.interp(np.arange(length), knots, one_hot) for one_hot in np.eye(len(knots))]
    )


def _build_blocks(
    architecture: str, lookback: int, chunk: int, season: int
) -> list[Block]:
    identity = np.eye(lookback)
    steps = np.arange(lookback + chunk) - lookback
    if architecture == "generic":
        pairs = [(identity, np.eye(len(steps)))] * 3
    elif architecture == "interpretable":
        trend = (steps / lookback) ** np.arange(3)[:, None]
        angles = 2 * np.pi * np.arange(1, season // 2 + 1)[:, None] * steps / season
        pairs = [
            (identity, trend),
            (identity, np.vstack([np.sin(angles), np.cos(angles)])),
        ]
    else:
        pairs = [
            (
                _interpolation_basis(lookback, stride).T / stride,
                _interpolation_basis(len(steps), stride),
            )
            for stride in (4, 2, 1)
        ]
    return [
        Block(pooling.astype(np.float32), basis.astype(np.float32))
        for pooling, basis in pairs
    ]


def _forward(
    blocks: Sequence[Block], weights: list, window: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the forecast chunk and each layer's input for the backward pass.

    The last row of each weight matrix is the bias.
    """
    lookback = window.shape[2]
    forecast = 0
    inputs = []
    for block, layers in zip(blocks, weights):
        activations = [window @ block.pooling]
        for layer in layers[:-1]:
            activations.append(
                np.maximum(activations[-1] @ layer[:, :-1] + layer[:, -1:], 0)
            )
        output = (
            activations[-1] @ layers[-1][:, :-1] + layers[-1][:, -1:]
        ) @ block.basis
        window = window - output[..., :lookback]
        forecast = forecast + output[..., lookback:]
        inputs.append(activations)
    return forecast, inputs


def _compute_gradients(
    blocks: Sequence[Block], weights: list, inputs: list, output_grad: np.ndarray
) -> list:
    """Backpropagate the loss gradient at the forecast and return each layer's gradient, in order."""
    gradients = []
    window_grad = np.zeros(
        (*output_grad.shape[:2], len(blocks[0].pooling)), dtype=output_grad.dtype
    )
    for block, layers, activations in reversed(list(zip(blocks, weights, inputs))):
        delta = np.concatenate([-window_grad, output_grad], axis=2) @ block.basis.T
        for depth in reversed(range(len(layers))):
            bias_grad = delta.sum(axis=1, keepdims=True)
            gradients.append(
                np.concatenate([activations[depth].mT @ delta, bias_grad], axis=1)
            )
            delta = delta @ layers[depth][:, :-1].mT
            if depth:
                delta *= activations[depth] > 0
        window_grad = window_grad + delta @ block.pooling.T
    return gradients[::-1]


def block_network(
    history: np.ndarray,
    horizon: int,
    season: int,
    architecture: str,
    lookback: int,
    min_lookback: int = 2,
    chunk: int = 7,
    width: int = 24,
    depth: int = 2,
    max_epochs: int = 100,
    patience: int = 4,
    tolerance: float = 0.005,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    max_move: float | None = 1.0,
) -> Forecast:
    """Train on all windows of each min-max scaled series, then predict ``chunk`` steps at a time.

    A series' learning rate is halved after any epoch whose relative loss improvement is below
    ``tolerance``, and its training stops early after ``patience`` such epochs. For short series,
    ``lookback`` is reduced, down to ``min_lookback``. To limit compounding errors, each chunk's
    change is clipped to ``max_move`` times the largest in the history; None disables clipping.
    """
    lookback = min(lookback, (history.shape[1] - chunk) // 2)
    if lookback < min_lookback:
        raise ValueError("the series is too short for its lookback and chunk")
    data_min = history.min(axis=1, keepdims=True)
    data_range = np.ptp(history, axis=1, keepdims=True)
    scaled = (history - data_min) / np.where(data_range > 0, data_range, 1.0)
    # Center each window on its last input value and normalize by the mean absolute change.
    windows = sliding_window_view(scaled, lookback + chunk, axis=1)
    windows = windows - windows[:, :, [lookback - 1]]
    change_scale = np.abs(windows).mean(axis=(1, 2))[:, None] + 1e-12
    windows = (windows / change_scale[:, :, None]).astype(np.float32)

    rng = np.random.default_rng(0)
    blocks = _build_blocks(architecture, lookback, chunk, season)
    weights = [
        _init_weights(block, [width] * depth, len(history), rng) for block in blocks
    ]
    square_avgs = [np.zeros_like(layer) for layers in weights for layer in layers]
    best_loss = np.full(len(history), np.inf)
    bad_epochs = np.zeros(len(history), np.float32)
    n_batches = -(-windows.shape[1] // batch_size)
    for epoch in range(max_epochs):
        active = np.flatnonzero(bad_epochs < patience)
        if not len(active):
            break
        batch_indices = np.array_split(rng.permutation(windows.shape[1]), n_batches)
        batches = enumerate(
            (windows[np.ix_(active, idx)] for idx in batch_indices), epoch * n_batches
        )
        loss = _epoch(
            blocks,
            weights,
            square_avgs,
            active,
            batches,
            learning_rate / 2 ** bad_epochs[active],
        )
        bad_epochs[active] += loss >= (1 - tolerance) * best_loss[active]
        best_loss[active] = np.minimum(best_loss[active], loss)

    max_change = np.abs(windows[..., lookback:]).max(axis=(1, 2))[:, None]
    max_change = np.inf if max_move is None else max_move * max_change
    while scaled.shape[1] < history.shape[1] + horizon:
        window = (scaled[:, -lookback:] - scaled[:, [-1]]) / change_scale
        change = np.clip(
            _forward(blocks, weights, window[:, None])[0][:, 0], -max_change, max_change
        )
        scaled = np.hstack([scaled, scaled[:, [-1]] + change_scale * change])
    return Forecast(data_min + data_range * scaled[:, history.shape[1] :][:, :horizon])


def _init_weights(
    block: Block, widths: list[int], n_series: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Initialize identical weights for every series.

    The output layer is zeroed, so the initial forecast predicts no change.
    """
    sizes = (block.pooling.shape[1], *widths, len(block.basis))
    layers = [
        np.float32(rng.normal(0, a**-0.5, (a + 1, b))) for a, b in pairwise(sizes)
    ]
    layers[-1][:] = 0
    return [np.tile(layer, (n_series, 1, 1)) for layer in layers]


def _epoch(
    blocks: Sequence[Block],
    weights: list,
    squares: list,
    live: np.ndarray,
    batches: Iterable[tuple[int, np.ndarray]],
    rates: np.ndarray,
) -> np.ndarray:
    """Run one RMSProp step per batch on the ``live`` series and return each one's total L1 loss."""
    lookback = len(blocks[0].pooling)
    active_weights = [[layer[live] for layer in layers] for layers in weights]
    active_layers = list(chain(*active_weights))
    square_avgs = [avg[live] for avg in squares]
    loss = np.zeros(len(live))
    for step, batch in batches:
        forecast, inputs = _forward(blocks, active_weights, batch[..., :lookback])
        errors = forecast - batch[..., lookback:]
        loss += np.abs(errors).sum(axis=(1, 2))
        gradients = _compute_gradients(blocks, active_weights, inputs, np.sign(errors))
        step_sizes = rates[:, None, None] * (1 - 0.9 ** (step + 1)) ** 0.5
        for layer, square_avg, gradient in zip(active_layers, square_avgs, gradients):
            square_avg += 0.1 * (gradient**2 - square_avg)
            layer -= step_sizes * gradient / (np.sqrt(square_avg) + 1e-8)
    for target, updated in zip(chain(*weights, squares), active_layers + square_avgs):
        target[live] = updated
    return loss
