"""Neural network training for large datasets: MLlib's multilayer perceptron and L-BFGS, with fewer and cheaper passes.

In each pass, tasks sum the loss and gradient over their training rows, using float32 matrix products accumulated in
float64. The last pass of an epoch is reused to start the next epoch and to report the loss for the training curve.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import isfinite, sqrt
from operator import add, attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle

from riskloom.models.blocks import Block, held, select_rows, summarise

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per batch, chosen so the layer activations fit in the CPU cache.
STACKED_ROWS = 1024
# Blocks with a larger absolute value stay in float64 to avoid overflow in matrix products.
LARGEST_SINGLE = 1e15
# Node ID of the first block in the reduction tree, where node n has children 2 * n and 2 * n + 1.
FIRST_LEAF = 1 << 62
# Tasks run where their blocks are cached. With one replica, long network tasks can saturate the same executor on every
# pass and block the short passes of other fits with data there. A second replica lets Spark spread the load.
SHARED_COPIES = 2

# L-BFGS history size and constants for the strong Wolfe line search.
MEMORY = 10
TRIALS = 20
SUFFICIENT_FALL = 1e-4
FLAT_ENOUGH = 0.9
STRETCH = 1.5
LEAST_GRADIENT = 1e-6


# Passes over the data


def _layer_views(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return per-layer views of MLlib's flat weight vector, each with one row per input and a final bias row."""
    offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    return [
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, offsets), sizes[1:])
    ]


def _iter_input_batches(
    block: Block, code_counts: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's active input indices, feature matrix (one row per active input) and labels.

    One-hot features that are all zero in a batch contribute nothing and are skipped. The last row is the bias input, 1.
    """
    n_numeric = len(block["numbers"])
    code_columns = np.repeat(np.arange(len(code_counts)), code_counts)
    categories = np.array(
        [i + 1 for count in code_counts for i in range(count)], block["codes"].dtype
    )[:, None]
    is_active = np.ones(n_numeric + len(code_columns) + 1, bool)
    for start in range(0, len(block["labels"]), STACKED_ROWS):
        batch = slice(start, start + STACKED_ROWS)
        one_hot = block["codes"][code_columns, batch] == categories
        is_active[n_numeric:-1] = one_hot.any(axis=1)
        active_indices = np.flatnonzero(is_active)
        features = np.empty(
            (len(active_indices), one_hot.shape[1]), block["numbers"].dtype
        )
        features[:n_numeric], features[-1] = block["numbers"][:, batch], 1
        features[n_numeric:-1] = one_hot[is_active[n_numeric:-1]].view(np.uint8)
        yield active_indices, features, block["labels"][batch]


def _forward(
    layers: Sequence[np.ndarray], features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's inputs (one row per unit plus a bias row of ones) and the logits for label 1."""
    inputs = [features]
    for layer in layers[:-1]:
        outputs = np.empty((layer.shape[1] + 1, features.shape[1]), layer.dtype)
        # Compute sigmoid(x) as (1 + tanh(x / 2)) / 2, which needs no division and cannot overflow.
        activations, outputs[-1] = (
            np.matmul(0.5 * layer.T, inputs[-1], out=outputs[:-1]),
            1,
        )
        np.tanh(activations, out=activations)
        activations *= 0.5
        activations += 0.5
        inputs.append(outputs)
    return inputs, ((layers[-1][:, 1] - layers[-1][:, 0]) @ inputs[-1]).astype(float)


def _sum_loss_and_gradient(
    sizes: Sequence[int], code_counts: Sequence[int], weights: np.ndarray, block: Block
) -> np.ndarray:
    """Return the block's row count, summed log loss and gradient as one flat array."""
    dtype = block["numbers"].dtype
    sums = np.zeros(2 + len(weights))
    (first_layer, *other_layers), gradients = _layer_views(
        weights.astype(dtype), sizes
    ), _layer_views(sums[2:], sizes)
    for active_indices, features, labels in _iter_input_batches(block, code_counts):
        inputs, logits = _forward(
            [first_layer[active_indices], *other_layers], features
        )
        softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
        sums[:2] += len(labels), (softplus - labels * logits).sum()
        residuals = np.exp(logits - softplus) - labels
        deltas = np.array([-residuals, residuals], dtype)
        for layer_input, layer, gradient in zip(
            inputs[::-1], other_layers[::-1], gradients[::-1]
        ):
            gradient += layer_input @ deltas.T
            deltas = layer[:-1] @ deltas
            activations = layer_input[:-1]
            deltas *= activations
            deltas *= np.subtract(1, activations, out=activations)
        gradients[0][active_indices] += features @ deltas.T
    return sums


def _count_correct(
    sizes: Sequence[int], code_counts: Sequence[int], weights: np.ndarray, block: Block
) -> np.ndarray:
    """Return the block's row count and number of correct predictions."""
    (first, *rest), n_correct = _layer_views(weights, sizes), 0
    for active_indices, features, labels in _iter_input_batches(block, code_counts):
        n_correct += np.count_nonzero(
            (_forward([first[active_indices], *rest], features)[1] >= 0) == labels
        )
    return np.array([len(block["labels"]), n_correct])


def _sort_by_categories(block: Block, mask: np.ndarray) -> Block:
    """Select the rows in ``mask`` and sort them by category, so each batch has few active one-hot features."""
    order = np.lexsort([block["labels"], *block["codes"]])
    return select_rows(block, order[mask[order]])


def _select_training_rows(block: Block) -> Block:
    train_block = _sort_by_categories(block, ~block["held_out"])
    if np.abs(train_block["numbers"]).max(initial=0) <= LARGEST_SINGLE:
        train_block["numbers"] = train_block["numbers"].astype(np.float32)
    return train_block


def _merge_sibling_sums(
    some: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Merge partial sums keyed by reduction tree node. Only siblings are added, so partitioning cannot affect rounding."""
    for node, sums in others.items():
        while node ^ 1 in some:
            node, sums = node // 2, some.pop(node ^ 1) + sums
        some[node] = sums
    return some


def _summed(numbered: RDD, summary: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum ``summary(block)`` over an RDD of ``(block, index)`` pairs in a deterministic order."""
    node_sums = summarise(
        numbered,
        lambda pair: {FIRST_LEAF + pair[1]: summary(pair[0])},
        _merge_sibling_sums,
    )
    return sum(node_sums[node] for node in sorted(node_sums))


# L-BFGS


class _SearchPoint(NamedTuple):
    """Weights with their mean loss and gradient. Line search adds the step size and directional derivative (``slope``)."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    step: float = 0.0
    slope: float = 0.0


def _interpolate_cubic_step(*endpoints: _SearchPoint) -> float:
    """Return the step size that minimises the cubic interpolant of two points, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=attrgetter("step"))
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (
        (right.slope + d2 - d1) / denominator
        if denominator and isfinite(denominator)
        else 0.5
    )
    return right.step - width * min(max(fraction, 0.1), 0.9)


def _line_search(
    objective: Callable[[np.ndarray], _SearchPoint],
    start: _SearchPoint,
    direction: np.ndarray,
    step: float,
) -> _SearchPoint | None:
    """Return a point meeting the strong Wolfe conditions, else the best trial with sufficient decrease, else None."""
    start = low = start._replace(step=0.0, slope=float(start.gradient @ direction))
    high = None
    for _ in range(TRIALS):
        trial = objective(start.weights + step * direction)
        trial = trial._replace(step=step, slope=float(trial.gradient @ direction))
        if not trial.loss < min(
            low.loss, start.loss + SUFFICIENT_FALL * step * start.slope
        ):
            high = trial
        elif abs(trial.slope) <= FLAT_ENOUGH * abs(start.slope):
            return trial
        else:
            overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if overshot else high
        step = _interpolate_cubic_step(low, high) if high else STRETCH * step
        if high and step in (low.step, high.step):
            break
    return None if low is start else low


def _run_lbfgs(
    objective: Callable[[np.ndarray], _SearchPoint], point: _SearchPoint, steps: int
) -> _SearchPoint:
    """Run up to ``steps`` L-BFGS iterations, stopping early on convergence or a failed line search."""
    history = deque(maxlen=MEMORY)
    for _ in range(steps):
        if (grad_norm := float(np.linalg.norm(point.gradient))) <= LEAST_GRADIENT:
            break
        direction, alphas = -point.gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            weight_delta, grad_delta = history[-1]
            direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
        for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (weight_delta @ grad_delta)
            ) * weight_delta
        if not (
            next_point := _line_search(
                objective, point, direction, 1.0 if history else 1 / grad_norm
            )
        ):
            break
        weight_delta = next_point.weights - point.weights
        grad_delta = next_point.gradient - point.gradient
        if weight_delta @ grad_delta > 0:
            history.append((weight_delta, grad_delta))
        point = next_point
    return point


def epochs(
    blocks: RDD,
    partitions: int,
    copies: int,
    sizes: Sequence[int],
    code_counts: Sequence[int],
    initial: np.ndarray,
    first_steps: int,
    steps: int,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield each epoch's weights, mean training log loss and holdout accuracy until the generator is closed.

    Each pass runs at most ``partitions`` tasks, with training rows cached on ``copies`` executors. Neither setting
    affects the results.
    """
    indexed_blocks = blocks.zipWithIndex().map(
        lambda pair: (_select_training_rows(pair[0]), pair[1])
    )
    with (
        held(indexed_blocks.coalesce(partitions), copies) as train_rdd,
        held(
            blocks.map(
                lambda block: _sort_by_categories(block, block["held_out"])
            ).coalesce(partitions)
        ) as holdout_rdd,
    ):

        def objective(weights: np.ndarray) -> _SearchPoint:
            sums = _summed(
                train_rdd, partial(_sum_loss_and_gradient, sizes, code_counts, weights)
            )
            return _SearchPoint(weights, float(sums[1] / sums[0]), sums[2:] / sums[0])

        point = _run_lbfgs(objective, objective(initial), first_steps)
        while True:
            n_rows, n_correct = summarise(
                holdout_rdd,
                partial(_count_correct, sizes, code_counts, point.weights),
                add,
            ).tolist()
            yield point.weights, point.loss, n_correct / n_rows
            point = _run_lbfgs(objective, point, steps)
