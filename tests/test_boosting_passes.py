"""Test that boosting reuses work across trees and that block size does not affect the results."""

from riskloom.models import boosting
from riskloom.models.training import BoostedTrees
from tests.block_rows import in_blocks


def test_root_rows_are_counted_once_and_block_size_does_not_affect_curves(
    spark, monkeypatch
):
    data = in_blocks(spark)
    learner = BoostedTrees(max_iterations=3, max_leaves=8, min_leaf_rows=10)
    expected = learner.fit(data).curves
    counted_nodes = []
    original_pass = boosting.Booster._pass
    monkeypatch.setattr(
        boosting.Booster,
        "_pass",
        lambda *args: counted_nodes.append(args[-1]) or original_pass(*args),
    )
    monkeypatch.setattr(boosting, "BINNED_ROWS", boosting.DEALT_ROWS)
    assert learner.fit(data).curves == expected and counted_nodes.count([1]) == 1
