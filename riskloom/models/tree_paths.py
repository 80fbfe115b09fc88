"""Feature ablation for boosted trees: the probability drop when one feature is set to its baseline (median or mode).

Rescoring each ablated row would traverse every tree once per feature. However, an ablated row follows the original
decision path until a split on the ablated feature sends the baseline value down the other branch. It only needs to be
traversed from that split, and in most trees it never diverges.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, when

from riskloom.functions.columns import nan_as_null
from riskloom.models.blocks import category_counts
from riskloom.models.tree_format import node_table
from riskloom.operators.preparation import Preparation

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Forest(NamedTuple):
    """Flattened tree nodes, for rows with one value per feature: a scaled number or a 1-based category index.

    ``lines`` holds each node's input column index. A row goes to the right child if its value is in ``(lows, highs]``.
    A leaf's child pointers both refer to itself, and its entry in ``steps`` is its contribution to the margin.
    """

    roots: np.ndarray
    lines: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    children: np.ndarray
    steps: np.ndarray
    typical: np.ndarray

    def sides(self, values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return ~((values <= self.lows.take(nodes)) | (values > self.highs.take(nodes)))

    def drops(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability drop for each row and feature when only that feature is set to its baseline."""
        values = rows.ravel()
        n_features = len(self.typical)
        node_indices = np.arange(len(self.lines))
        baseline_branches = self.sides(self.typical[self.lines], node_indices)
        is_split = self.children[::2] != node_indices
        row_offsets = n_features * np.arange(len(rows))
        margins = np.zeros(len(rows))
        margin_deltas = np.zeros(len(values))
        last_diverged_root = np.full(len(values), -1)
        for root in self.roots:
            # Track ablated rows that diverged from the original path: row offset, ablated value index and current node.
            nodes = np.full(len(rows), root)
            diverged = np.zeros((3, 0), int)
            while is_split.take(nodes).any() or is_split.take(diverged[2]).any():
                value_indices = diverged[0] + self.lines.take(diverged[2])
                branches = np.where(
                    value_indices == diverged[1],
                    baseline_branches.take(diverged[2]),
                    self.sides(values.take(value_indices), diverged[2]),
                )
                diverged[2] = self.children.take(2 * diverged[2] + branches)

                value_indices = row_offsets + self.lines.take(nodes)
                branches = self.sides(values.take(value_indices), nodes)
                diverging_rows = np.flatnonzero(
                    (branches != baseline_branches.take(nodes))
                    & (last_diverged_root.take(value_indices) != root)
                )
                last_diverged_root[value_indices[diverging_rows]], child_slots = (
                    root,
                    2 * nodes + branches,
                )
                diverged = np.hstack(
                    [
                        diverged,
                        [
                            row_offsets[diverging_rows],
                            value_indices[diverging_rows],
                            self.children.take(child_slots[diverging_rows] ^ 1),
                        ],
                    ]
                )
                nodes = self.children.take(child_slots)
            leaf_values = self.steps.take(nodes)
            margins += leaf_values
            margin_deltas[diverged[1]] += self.steps.take(
                diverged[2]
            ) - leaf_values.take(diverged[0] // n_features)
        return (
            np.tanh(margins[:, None])
            - np.tanh(margins[:, None] + margin_deltas.reshape(rows.shape))
        ) / 2


def _build_forest(
    spark: SparkSession, model: GBTClassificationModel, preparation: Preparation
) -> _Forest:
    nodes = node_table(spark, model)
    numeric_rules = preparation.number_rules()
    categorical_rules = preparation.code_rules()
    counts = category_counts(preparation)
    node_indices = np.arange(len(nodes["id"]))
    is_leaf = nodes["left"] < 0
    # Map each encoded feature to its input column and, for one-hot features, its 1-based category index.
    column_indices = np.repeat(
        np.arange(len(numeric_rules) + len(categorical_rules)),
        [*[1] * len(numeric_rules), *counts],
    )
    category_indices = np.array(
        [*[0] * len(numeric_rules), *(i + 1 for count in counts for i in range(count))]
    )
    features = np.maximum(nodes["feature"], 0)
    split_categories = category_indices[features]
    roots = node_indices - nodes["id"]
    medians = [
        (rule.median - rule.median) / rule.divisor for rule in numeric_rules.values()
    ]
    return _Forest(
        roots=np.unique(roots),
        lines=column_indices[features],
        lows=np.where(
            is_leaf,
            np.inf,
            np.where(split_categories > 0, split_categories - 1, nodes["threshold"]),
        ),
        highs=np.where(split_categories > 0, split_categories, np.inf),
        children=np.where(
            is_leaf, node_indices, roots + [nodes["left"], nodes["right"]]
        ).T.ravel(),
        steps=np.take(model.treeWeights, nodes["tree"]) * nodes["prediction"],
        typical=np.array(
            [
                *medians,
                *(
                    rule.codes.index(rule.mode) + 1
                    for rule in categorical_rules.values()
                ),
            ],
            float,
        ),
    )


def feature_ablation_drops(
    df: DataFrame,
    condition: Column,
    model: GBTClassificationModel,
    preparation: Preparation,
) -> Column:
    """Return an array column of per-feature probability drops, in baseline order. It is empty unless ``condition`` holds."""
    forest = _build_forest(df.sparkSession, model, preparation)
    numeric_cols = [
        rule.scale(nan_as_null(df, name))
        for name, rule in preparation.number_rules().items()
    ]
    categorical_cols = [
        rule.position(nan_as_null(df, name))
        for name, rule in preparation.code_rules().items()
    ]

    @arrow_udf("array<double>")
    def drops(features: pa.Array) -> pa.Array:
        probability_drops = forest.drops(
            features.flatten().to_numpy().reshape(-1, len(forest.typical))
        )
        end_offsets = np.cumsum(features.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, end_offsets), pa.int32()), probability_drops.ravel()
        )

    return drops(
        when(condition, array(*numeric_cols, *categorical_cols).cast("array<double>"))
    )
