"""Gradient boosting for large datasets: builds MLlib ``GBTClassifier`` trees with far fewer additions and no shuffles.

Each tree level takes one pass, in which tasks aggregate residuals into histograms by node and bin. A categorical
feature is aggregated once rather than once per one-hot column. Only the smaller of two siblings is aggregated; the
other is derived by histogram subtraction from the parent. Residuals are quantized to integers before summing, so the
trees do not depend on how the rows are partitioned.

Nodes are numbered from 1. Node ``n`` has left child ``2 * n`` and right child ``2 * n + 1``.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from math import prod
from operator import add

import numpy as np
from pyspark import RDD, cloudpickle

from riskloom.models.blocks import (
    AS_PICKLED,
    Block,
    PickledFunction,
    each_block,
    select_rows,
    summarise,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points per bin in the quantile sketch of the training rows that sets bin edges. Exact with fewer distinct values.
POINTS_PER_BIN = 32
# Rows are repartitioned in chunks of this size.
DEALT_ROWS = 128
# Chunks are then concatenated into blocks of at most this many rows, so the working arrays fit in the CPU cache.
BINNED_ROWS = 1 << 17
# Adjacent features are bundled for aggregation up to this many bin combinations, which fit in one byte.
JOINT_BINS = 255
# Checkpoint interval. Each task's lineage includes every tree grown since the last checkpoint.
TREES_PER_CHECKPOINT = 10
# Minimum split gain. Any smaller variance reduction is rounding noise.
LEAST_GAIN = 1e-14

# Node id -> (feature index, split bin, is categorical). A categorical split sends only that bin right; a numeric
# split sends all higher bins right.
NodeSplits = Mapping[int, tuple[int, int, bool]]
# Distinct values in ascending order, and their weights.
Distribution = tuple[np.ndarray, np.ndarray]


@dataclass
class Node:
    """A tree node: training row count, total weight, weighted sums of residuals and squared residuals, and split."""

    rows: int
    weight: float
    total: float
    squares: float = 0.0
    feature: int = -1
    threshold: float | None = None
    gain: float = -1.0


Tree = dict[int, Node]


# Feature binning


def _compress_distribution(
    values: np.ndarray, weights: np.ndarray, max_points: int
) -> Distribution:
    """Compress a distribution to at most ``max_points`` values by merging adjacent values into the largest.

    Heavily weighted values and their immediate predecessors are preserved.
    """
    values, inverse = np.unique(values, return_inverse=True)
    weights = np.bincount(inverse, weights, len(values))
    if len(values) <= max_points:
        return values, weights
    cum_weights = weights.cumsum()
    quantile_indices = np.searchsorted(
        cum_weights, np.linspace(0, cum_weights[-1], max_points // 2)
    )
    keep_indices = np.union1d(quantile_indices, np.maximum(quantile_indices - 1, 0))
    return values[keep_indices], np.diff(cum_weights[keep_indices], prepend=0)


def _edges(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent values that give bins of roughly equal weight."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_weights = weights.cumsum().tolist()
    edge_indices = []
    for i in range(len(midpoints)):
        target = (len(edge_indices) + 1) * cum_weights[-1] / max_bins
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            edge_indices.append(i)
    return midpoints[edge_indices]


def bin_edges(
    blocks: RDD, class_weights: Sequence[float], unpooled: int, max_bins: int
) -> list[np.ndarray]:
    """Compute candidate split thresholds per numeric feature, exact for up to ``unpooled`` distinct values."""
    max_points = max(POINTS_PER_BIN * max_bins, unpooled)

    def sketch_block(block: Block) -> list[Distribution]:
        train_block = select_rows(block, ~block["held_out"])
        weights = np.take(class_weights, train_block["labels"])
        return [
            _compress_distribution(values, weights, max_points)
            for values in train_block["numbers"]
        ]

    def merge_sketches(
        some: list[Distribution], others: list[Distribution]
    ) -> list[Distribution]:
        return [
            _compress_distribution(*np.hstack(pair), max_points)
            for pair in zip(some, others)
        ]

    return [
        _edges(*distribution, max_bins)
        for distribution in summarise(blocks, sketch_block, merge_sketches)
    ]


def _bin_blocks(
    blocks: RDD, edges: Sequence[np.ndarray], max_bin_count: int, partitions: int
) -> RDD:
    """Bin the features and rebalance the rows across partitions, as blocks with ``bins`` and per-row ``margins``.

    Within a block, training rows precede holdout rows, and ``fitted`` is the training row count.
    """

    def bin_and_chunk(block: Block) -> Iterator[Block]:
        feature_bins = [*map(np.searchsorted, edges, block["numbers"]), *block["codes"]]
        bins = np.array(feature_bins, np.min_scalar_type(max_bin_count - 1))
        binned = {
            "bins": bins,
            "labels": block["labels"],
            "held_out": block["held_out"],
        }
        for start in range(0, bins.shape[1], DEALT_ROWS):
            yield select_rows(binned, slice(start, start + DEALT_ROWS))

    def concat_chunks(chunks: Iterator[Block]) -> Iterator[Block]:
        while batch := list(islice(chunks, BINNED_ROWS // DEALT_ROWS)):
            block = {
                name: np.concatenate([chunk[name] for chunk in batch], axis=-1)
                for name in batch[0]
            }
            is_holdout = block.pop("held_out")
            state = {
                "fitted": np.sum(~is_holdout),
                "margins": np.zeros(len(is_holdout)),
                "progress": np.zeros(0),
            }
            yield select_rows(block, is_holdout.argsort(kind="stable")) | state

    return (
        blocks.flatMap(bin_and_chunk)
        .repartition(partitions)
        .mapPartitions(concat_chunks)
    )


# Per-block computations. ``units`` are the class weights, scaled up so that integer rounding loses little precision.


def _node_masks(
    bins: np.ndarray, cuts: NodeSplits, nodes: Iterable[int]
) -> list[np.ndarray]:
    """Return a boolean mask of the rows that reach each of the given nodes."""
    masks = {1: np.ones(bins.shape[1], bool)}
    for node, (feature_idx, split_bin, is_categorical) in sorted(cuts.items()):
        left = masks[2 * node] = masks.pop(node)
        right = masks[2 * node + 1] = (
            bins[feature_idx] == split_bin
            if is_categorical
            else bins[feature_idx] > split_bin
        )
        right &= left
        left ^= right
    return [masks[node] for node in nodes]


def _residuals(labels: np.ndarray, margins: np.ndarray, is_first: bool) -> np.ndarray:
    """Return pseudo-residuals: -1/+1 labels for the first tree, then the negative gradient of twice the log loss."""
    signs = 2 * labels.view(np.int8) - 1
    if is_first:
        return signs.astype(float)
    values = 2 * signs * margins
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.divide(4 * signs, values, out=values)


def _quantized_residuals(
    units: np.ndarray, is_first: bool, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the weighted residuals, rounded to integer values."""
    residuals = _residuals(labels, margins, is_first)
    residuals *= units.take(labels)
    return np.rint(residuals, out=residuals)


def _bin_sums(
    sizes: Sequence[int], bins: np.ndarray, row_counts: Sequence[int], terms: np.ndarray
) -> np.ndarray:
    """Sum ``terms`` by node and bin. Rows must be grouped by node, with group sizes given by ``row_counts``."""
    width = max(JOINT_BINS, *sizes)
    features = deque(zip(bins, sizes))
    histograms = []
    offsets = np.repeat(width * np.arange(len(row_counts)), row_counts)
    while features:
        joint_bins, *shape = features.popleft()
        while features and prod(shape) * features[0][1] <= JOINT_BINS:
            feature_bins, size = features.popleft()
            joint_bins = joint_bins * size + feature_bins
            shape = [*shape, size]
        sums = np.zeros((len(row_counts), width), terms.dtype)
        np.add.at(
            sums.ravel(),
            offsets + joint_bins if len(row_counts) > 1 else joint_bins.astype(np.intp),
            terms,
        )
        for i, size in enumerate(shape):
            reshaped = sums[:, : prod(shape)].reshape(
                len(row_counts), prod(shape[:i]), size, -1
            )
            histograms.append(reshaped.sum(axis=(1, 3)))
    return np.hstack(histograms)


def _histograms(
    sizes: Sequence[int],
    units: np.ndarray,
    is_first: bool,
    cuts: NodeSplits,
    nodes: Sequence[int],
    block: Block,
) -> list[np.ndarray]:
    """Compute weighted residual sums and class counts by node and bin."""
    node_rows = list(
        map(
            np.flatnonzero,
            _node_masks(block["bins"][:, : block["fitted"]], cuts, nodes),
        )
    )
    rows = np.concatenate(node_rows)
    labels = block["labels"].take(rows)
    base = 1 << len(rows).bit_length()
    # Pack both class counts into the imaginary part so that one complex addition computes all three sums.
    terms = np.take([1j, base * 1j], labels)
    terms.real = _quantized_residuals(
        units, is_first, labels, block["margins"].take(rows)
    )
    # The indices are already in range, so clipping has no effect and is faster than bounds checking.
    sums = _bin_sums(
        sizes,
        block["bins"].take(rows, axis=1, mode="clip"),
        list(map(len, node_rows)),
        terms,
    )
    packed = sums.imag.astype(np.int64)
    return [
        sums.real.copy(),
        np.array([packed & (base - 1), packed // base], np.min_scalar_type(len(rows))),
    ]


def _root_totals(sizes: Sequence[int], units: np.ndarray, block: Block) -> np.ndarray:
    """Return the root's weighted residual sums per bin, followed by ``progress``. Its class counts never change."""
    train = slice(block["fitted"])
    residuals = _quantized_residuals(
        units, False, block["labels"][train], block["margins"][train]
    )
    return np.append(
        _bin_sums(sizes, block["bins"][:, train], [len(residuals)], residuals),
        block["progress"],
    )


def _advanced(
    units: np.ndarray,
    is_first: bool,
    cuts: NodeSplits,
    steps: Mapping[int, float],
    block: Block,
) -> Block:
    """Return the block with a new tree's leaf values (``steps``) added to its margins.

    ``progress`` holds the total training and holdout weights, the corresponding weighted log losses, and each leaf's
    weighted sum of squared residuals before the update.
    """
    labels = block["labels"]
    train = slice(block["fitted"])
    holdout = slice(block["fitted"], None)
    leaf_indices = np.zeros(len(labels), np.min_scalar_type(len(steps)))
    for i, mask in zip(
        np.arange(len(steps), dtype=leaf_indices.dtype),
        _node_masks(block["bins"], cuts, steps),
    ):
        leaf_indices += mask.view(np.uint8) * i
    margins = block["margins"] + np.take(list(steps.values()), leaf_indices)
    weights = units.take(labels)
    exponents = (2 - 4 * labels.view(np.int8)) * margins
    losses = weights * (np.maximum(exponents, 0) + np.log1p(np.exp(-np.abs(exponents))))
    squared_residuals = (
        weights[train]
        * _residuals(labels[train], block["margins"][train], is_first) ** 2
    )
    sums = [
        np.rint(terms[subset]).sum()
        for terms in (weights, losses)
        for subset in (train, holdout)
    ]
    stats = np.append(
        sums, np.bincount(leaf_indices[train], np.rint(squared_residuals), len(steps))
    )
    return {**block, "margins": margins, "progress": stats}


def _merge_histograms(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    counts = np.add(some[1], others[1], dtype=np.uint64)
    return [some[0] + others[0], counts.astype(np.min_scalar_type(counts.max()))]


def _drop_checkpoint(blocks: RDD) -> None:
    """Delete a checkpoint that this fit wrote and no longer needs."""
    if checkpoint_file := blocks.getCheckpointFile():
        path = blocks.context._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
        path.getFileSystem(blocks.context._jsc.hadoopConfiguration()).delete(path, True)


# Tree construction


class Booster:
    """Selects splits from aggregated histograms, in which numeric feature bins precede categorical feature bins."""

    def __init__(
        self,
        edges: Sequence[np.ndarray],
        category_counts: Sequence[int],
        class_weights: Sequence[float],
        n_rows: int,
    ) -> None:
        self.edges = edges
        self.class_weights = class_weights
        self.sizes = [size + 1 for size in (*map(len, edges), *category_counts)]
        self.starts = np.cumsum([0, *self.sizes]).tolist()
        self.lines = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.first_features = np.cumsum(
            [0, *[1] * len(edges), *category_counts]
        ).tolist()
        # Weights sum to the row count and residuals are at most 4 in magnitude, so every sum is exact in a double.
        self.scale = 2.0 ** (53 - (16 * n_rows).bit_length())
        self.units = self.scale * np.array(class_weights)
        self.histograms = PickledFunction(partial(_histograms, self.sizes, self.units))
        self.added = PickledFunction(_merge_histograms)

    def _sums(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a histogram's row counts, total weights and weighted residual sums."""
        (total, negatives, positives), weights = histogram, self.class_weights
        return (
            negatives + positives,
            weights[0] * negatives + weights[1] * positives,
            total / self.scale,
        )

    def _node(self, sums: np.ndarray) -> Node:
        n_rows, weight, total = map(float, self._sums(sums))
        return Node(int(n_rows), weight, total)

    def _split(
        self, tree: Tree, node: int, histogram: np.ndarray, min_leaf_rows: int
    ) -> NodeSplits:
        """Apply the split that most reduces the node's residual variance, if any split does."""
        parent_sums = histogram[:, : self.sizes[0]].sum(axis=1, keepdims=True)
        left = parent_sums - histogram
        for start, end in zip(self.starts, self.starts[1 : len(self.edges) + 1]):
            histogram[:, start:end].cumsum(axis=1, out=left[:, start:end])
        right, parent = parent_sums - left, tree[node]
        (n_left, w_left, sum_left), (n_right, w_right, sum_right) = self._sums(
            left
        ), self._sums(right)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (sum_left / w_left - sum_right / w_right) ** 2
                * (w_left * w_right)
                / parent.weight**2
            )
        gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
        best = int(gains.argmax())
        if gains[best] <= LEAST_GAIN:
            return {}
        feature_idx = int(self.lines[best])
        split_bin = best - self.starts[feature_idx]
        is_categorical = feature_idx >= len(self.edges)
        parent.feature = self.first_features[feature_idx] + (
            split_bin - 1 if is_categorical else 0
        )
        parent.threshold, parent.gain = (
            0.5 if is_categorical else float(self.edges[feature_idx][split_bin])
        ), float(gains[best])
        tree[2 * node], tree[2 * node + 1] = self._node(left[:, best]), self._node(
            right[:, best]
        )
        return {node: (feature_idx, split_bin, is_categorical)}

    def _pass(
        self, blocks: RDD, is_first: bool, cuts: NodeSplits, nodes: Sequence[int]
    ) -> np.ndarray:
        """Aggregate the histograms of the given nodes across all blocks."""
        totals, counts = summarise(
            blocks, partial(self.histograms, is_first, cuts, nodes), self.added
        )
        return np.stack([totals, *counts], axis=1)

    def _grow(
        self,
        blocks: RDD,
        root_hist: np.ndarray,
        is_first: bool,
        depth: int,
        min_leaf_rows: int,
    ) -> tuple[Tree, NodeSplits]:
        tree, cuts, level = (
            {1: self._node(root_hist[:, : self.sizes[0]].sum(axis=1))},
            {},
            {1: root_hist},
        )
        for remaining_levels in reversed(range(depth)):
            for node, histogram in level.items():
                cuts |= self._split(tree, node, histogram, min_leaf_rows)
            smaller_children = [
                2 * node + (tree[2 * node + 1].rows < tree[2 * node].rows)
                for node in level
                if node in cuts
            ]
            if not (smaller_children and remaining_levels):
                break
            child_hists = dict(
                zip(
                    smaller_children,
                    self._pass(blocks, is_first, cuts, smaller_children),
                )
            )
            level = child_hists | {
                node ^ 1: level[node // 2] - histogram
                for node, histogram in child_hists.items()
            }
        return tree, cuts

    def rounds(
        self,
        rows: RDD,
        partitions: int,
        learning_rate: float,
        depth: int,
        min_leaf_rows: int,
    ) -> Iterator[tuple[Tree, float, float, float]]:
        """Run boosting iterations until the generator is closed.

        Each iteration yields a tree, its weight, and the negative weighted mean log loss on training and holdout rows.
        """
        blocks = _bin_blocks(rows, self.edges, max(self.sizes), partitions).persist(
            AS_PICKLED
        )
        prev_blocks = last_checkpoint = blocks
        map_blocks = PickledFunction(each_block)
        apply_tree = PickledFunction(partial(_advanced, self.units))
        compute_root_totals = PickledFunction(
            partial(_root_totals, self.sizes, self.units)
        )
        try:
            (root_hist,) = self._pass(blocks, True, {}, [1])
            for iteration in count(1):
                is_first, should_checkpoint = (
                    iteration == 1,
                    iteration % TREES_PER_CHECKPOINT == 0,
                )
                tree, cuts = self._grow(
                    blocks, root_hist, is_first, depth, min_leaf_rows
                )
                weight = 1.0 if is_first else learning_rate
                steps = {
                    node: weight * leaf.total / leaf.weight
                    for node, leaf in tree.items()
                    if node not in cuts
                }
                update_partition = partial(
                    map_blocks, partial(apply_tree, is_first, cuts, steps)
                )
                prev_blocks, blocks = blocks, blocks.mapPartitions(
                    update_partition
                ).persist(AS_PICKLED)
                if should_checkpoint:
                    blocks.checkpoint()
                sums = summarise(blocks, compute_root_totals, add)
                root_hist[0], stats = (
                    sums[: self.starts[-1]],
                    sums[self.starts[-1] :] / self.scale,
                )
                prev_blocks.unpersist()
                if should_checkpoint:
                    _drop_checkpoint(last_checkpoint)
                    last_checkpoint = blocks
                for node, sum_squares in zip(steps, stats[4:].tolist()):
                    tree[node].squares = sum_squares
                for node in sorted(cuts, reverse=True):
                    tree[node].squares = (
                        tree[2 * node].squares + tree[2 * node + 1].squares
                    )
                yield tree, weight, *(-stats[2:4] / stats[:2]).tolist()
        finally:
            prev_blocks.unpersist()
            blocks.unpersist()
            _drop_checkpoint(last_checkpoint)
