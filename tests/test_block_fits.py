"""Test that block-based training matches MLlib on the same rows without scanning feature vectors."""

from operator import add
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    MultilayerPerceptronClassifier,
)

from riskloom import TableSpec
from riskloom.models import blocks, boosting, layout, network, training
from riskloom.models.fitted import FitStore
from riskloom.models.layout import PARTITIONS_SETTING
from riskloom.models.training import BoostedTrees, Network, TrainingSet

SPEC = TableSpec(
    "key", "label", numeric=("amount", "paid", "flat"), codes=("grade", "region")
)


@pytest.fixture(scope="module")
def data(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, "2")
    # Synthetic accounts with missing values, a high-frequency value and a constant column.
    accounts_df = session.range(1500).selectExpr(
        "id AS key",
        "int(sin(id) + (id % 5) * (id % 3) / 5 + sin(id * id) > 1) AS y_true",
        "if(id % 50 = 0, null, 1000 * sin(id)) AS amount",
        "greatest(0, cos(3 * id)) AS paid",
        "7D AS flat",
        "if(id % 70 = 0, null, id % 5 - 2) AS grade",
        "id % 3 AS region",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "MANY_ROWS", 1000)
        training_set = TrainingSet(accounts_df, SPEC)
    assert training_set.in_blocks and "vectors" not in vars(training_set)
    return training_set


@pytest.fixture
def four_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(layout, "BINNED_PARTITION_ROWS", (100, 1000))


def predict_probabilities(model, data) -> list[float]:
    return [row.probability[1] for row in model.transform(data.vectors).collect()]


def fit_without_vectors(learner, data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(vars(data), "vectors", None)
        with data.cached_for([learner]):
            return learner.fit(data)


def test_multilevel_aggregation_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    assert (
        blocks.summarise(spark.sparkContext.parallelize("abcd", 5), str.upper, add)
        == "ABCD"
    )


def test_float32_loss_and_gradient_are_close_to_float64():
    rng = np.random.default_rng(2)
    flags = {"labels": rng.random(3000) < 0.3, "held_out": np.zeros(3000, bool)}
    block = {
        "numbers": rng.normal(size=(2, 3000)),
        "codes": rng.integers(1, 4, (1, 3000)),
        **flags,
    }
    float32_block = network._select_training_rows(block)
    weights = rng.normal(size=34)
    actual, expected = (
        network._sum_loss_and_gradient([5, 4, 2], [3], weights, rows) / 3000
        for rows in (float32_block, block)
    )
    assert float32_block["numbers"].dtype == np.float32 and actual == pytest.approx(
        expected, abs=1e-6
    )
    assert np.isfinite(
        network._select_training_rows({**block, "numbers": 1e100 * block["numbers"]})[
            "numbers"
        ]
    ).all()


def test_block_network_training_matches_mllib(data, monkeypatch):
    # Optimizer steps amplify rounding error, so compare both implementations at the same precision.
    monkeypatch.setattr(network, "LARGEST_SINGLE", 0)
    learner = Network(hidden_layers=(6, 4), max_epochs=3, first_epoch_steps=12)
    model, _, curves, _ = fit_without_vectors(learner, data)
    # With blockSize=1, MLlib weights all rows equally.
    estimator = MultilayerPerceptronClassifier(
        layers=model.getLayers(), maxIter=12, blockSize=1, seed=data.seed
    )
    mllib_models = []
    for _ in range(3):
        mllib_models.append(estimator.fit(data.fitted_rows))
        estimator.setInitialWeights(mllib_models[-1].weights).setMaxIter(3)
    losses, accuracies = zip(
        *(training._evaluate_epoch(epoch_model, data) for epoch_model in mllib_models)
    )
    assert curves["train_loss"] == pytest.approx(losses, abs=1e-8)
    assert curves["holdout_accuracy"] == pytest.approx(accuracies)
    assert predict_probabilities(model, data) == pytest.approx(
        predict_probabilities(mllib_models[np.argmax(accuracies)], data), abs=1e-6
    )


def test_block_boosting_matches_mllib(data, out):
    learner = BoostedTrees(
        learning_rate=0.3,
        max_iterations=3,
        max_leaves=16,
        min_leaf_rows=30,
        max_bins=64,
    )
    model, _, curves, _ = fit_without_vectors(learner, data)
    mllib_model = learner._estimator(data.seed, 0.3, 3).fit(data.fitted_rows)
    model.save(out.path)
    loaded_model = GBTClassificationModel.load(out.path)
    assert predict_probabilities(loaded_model, data) == pytest.approx(
        predict_probabilities(mllib_model, data), abs=1e-9
    )
    assert loaded_model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-9
    )
    for name, df in (
        ("train_score", data.fitted_rows),
        ("holdout_score", data.held_out_rows),
    ):
        assert curves[name] == pytest.approx(
            training._staged_scores(mllib_model, df), abs=1e-9
        )


def test_block_boosting_stops_early_regardless_of_partitioning_and_cleans_up(
    spark, data, monkeypatch
):
    def get_persisted_resources() -> set:
        checkpoints = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*")
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    learner = BoostedTrees(max_leaves=4, patience=3, tolerance=0.1)
    initial_resources = get_persisted_resources()
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    first_fit = learner.fit(data)
    monkeypatch.setattr(training, "binned_partitions", lambda *_: 3)
    monkeypatch.setattr(boosting, "DEALT_ROWS", 100)
    assert (
        learner.fit(data).curves == first_fit.curves
        and get_persisted_resources() <= initial_resources
    )
    assert first_fit.work["trees_grown"] == first_fit.model.getNumTrees == 4


def test_compressed_distribution_gives_balanced_bins_and_isolates_frequent_value():
    values = np.append(np.random.default_rng(1).normal(size=30_000), np.zeros(10_000))
    edges = boosting._edges(
        *boosting._compress_distribution(values, np.ones(len(values)), 1280), 40
    )
    bin_indices = np.searchsorted(edges, values)
    assert len(edges) == 39 and np.sort(np.bincount(bin_indices))[-2] < 1100
    assert np.count_nonzero(values[bin_indices == bin_indices[-1]]) < 1100


def test_concurrent_fits_share_cores_and_limit_partition_size(
    spark, data, four_cores, monkeypatch
):
    monkeypatch.setattr(data, "spark", spark)
    models = FitStore().fit(
        [BoostedTrees(max_iterations=1, max_leaves=leaves) for leaves in (2, 4)], data
    )
    assert [model.fit.work["partitions"] for model in models] == [2, 2]
    assert [
        layout.binned_partitions(spark, *case)
        for case in ((1500, 1), (1500, 6), (9000, 6))
    ] == [4, 2, 10]


def test_fit_shares_cores_with_concurrent_fits_on_other_datasets(
    spark, data, four_cores, monkeypatch
):
    monkeypatch.setattr(data, "spark", spark)
    (model,) = FitStore().fit(
        [BoostedTrees(max_iterations=1, max_leaves=2)], data, alongside=4
    )
    assert (model.concurrent_fits, model.fit.work["partitions"]) == (5, 2)
