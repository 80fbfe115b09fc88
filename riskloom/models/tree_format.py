"""Convert trained trees to and from an MLlib classifier using MLlib's model persistence format."""

import json
import time
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from riskloom.models.boosting import Tree
from riskloom.runtime import create_local_table
from riskloom.sources.folders import Folder

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def _node_records(tree: Tree) -> Iterator[dict[str, Any]]:
    node_ids = {heap_index: node_id for node_id, heap_index in enumerate(sorted(tree))}
    for heap_index, node in tree.items():
        mean = node.total / node.weight
        thresholds = [] if node.threshold is None else [node.threshold]
        yield {
            "id": node_ids[heap_index],
            "prediction": mean,
            "impurity": max(node.squares / node.weight - mean * mean, 0.0),
            "impurityStats": [node.weight, node.total, node.squares],
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": node_ids.get(2 * heap_index, -1),
            "rightChild": node_ids.get(2 * heap_index + 1, -1),
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": thresholds,
                "numCategories": -1,
            },
        }


def build_classifier(
    spark: SparkSession,
    estimator: GBTClassifier,
    n_features: int,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Build a model from the trees and the estimator's parameters. It scores and saves like any MLlib-fitted model."""

    def build_metadata(class_name: str, uid: str, **extra: Any) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "timestamp": int(1000 * time.time()),
        }
        return json.dumps(
            {
                **header,
                "sparkVersion": spark.version,
                "paramMap": {},
                "defaultParamMap": {},
                **extra,
            }
        )

    folder = Folder.at(spark, None)
    parameters = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    model_fields = {
        "paramMap": parameters,
        "numFeatures": n_features,
        "numTrees": len(trees),
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator.uid, **model_fields
    )
    (folder / "metadata").write_lines("part-00000", [model_metadata])
    tree_rows = (
        {
            "treeID": i,
            "metadata": build_metadata(
                "regression.DecisionTreeRegressionModel", f"dtr_{i}"
            ),
            "weights": weight,
        }
        for i, weight in enumerate(weights)
    )
    node_rows = (
        {"treeID": i, "nodeData": record}
        for i, tree in enumerate(trees)
        for record in _node_records(tree)
    )
    for name, rows, schema in (
        ("treesMetadata", tree_rows, _TREE_SCHEMA),
        ("data", node_rows, _NODE_SCHEMA),
    ):
        create_local_table(spark, rows, schema).coalesce(1).write.parquet(
            (folder / name).path
        )
    return GBTClassificationModel.load(folder.path)


def node_table(
    spark: SparkSession, model: GBTClassificationModel
) -> dict[str, np.ndarray]:
    """Return the model's nodes as column arrays, sorted by ``tree`` and ``id``. IDs start at 0, the root, in each tree."""
    folder = Folder.at(spark, None)
    model.save(folder.path)
    nodes_df = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet((folder / "data").path)
        .selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        )
    )
    table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    return {name: table[name].to_numpy() for name in table.column_names}
