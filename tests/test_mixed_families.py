"""Test that model families do not slow each other down when trained and scored together."""

from pyspark.ml.linalg import DenseVector, SparseVector

from riskloom.models import network
from riskloom.models.fitted import Candidates, FitStore, FittedModel
from riskloom.models.training import BoostedTrees, Network
from tests.block_rows import accounts, in_blocks
from tests.support import QUICK_LEARNERS


def test_trees_and_networks_use_dense_vectors_when_scored_with_linear_model(
    spark, monkeypatch
):
    models = dict(enumerate(FitStore().fit(QUICK_LEARNERS, in_blocks(spark)), start=1))
    accounts_df = accounts(spark, 1600)
    expected = [
        (run_id, row.key, row.y_prob)
        for run_id, model in models.items()
        for row in model.score(accounts_df).collect()
    ]
    input_dfs = []
    original_add_probability = FittedModel.add_probability
    monkeypatch.setattr(
        FittedModel,
        "add_probability",
        lambda *args: input_dfs.append(args[1]) or original_add_probability(*args),
    )
    actual = (
        Candidates(models)
        .score(accounts_df, "key")
        .select("run_id", "key", "y_prob")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)
    linear_types, *other_types = (
        {type(row.features) for row in df.select("features").collect()}
        for df in input_dfs
    )
    assert SparseVector in linear_types and other_types == [{DenseVector}] * 2


def test_network_blocks_are_replicated_only_during_concurrent_fits(spark, monkeypatch):
    data = in_blocks(spark)
    storage_levels = []
    original_summed = network._summed
    monkeypatch.setattr(
        network,
        "_summed",
        lambda *args: storage_levels.append(args[0].getStorageLevel())
        or original_summed(*args),
    )
    learner = Network(hidden_layers=(3,), max_epochs=1, first_epoch_steps=2)
    concurrent_model, _ = FitStore().fit(
        [learner, BoostedTrees(max_iterations=1)], data
    )
    assert {level.replication for level in storage_levels} == {2}
    (standalone_model,) = FitStore().fit([learner], data)
    assert (
        storage_levels[-1].replication == 1
        and standalone_model.fit.model.weights == concurrent_model.fit.model.weights
    )
