"""Test that reason codes from a single tree traversal match those from scoring every variant of a record."""

from dataclasses import replace

import pytest

from riskloom.models import layout
from riskloom.models.fitted import FitStore, FittedModel
from riskloom.models.training import BoostedTrees
from riskloom.queries import reasons
from tests.block_rows import accounts, in_blocks


@pytest.fixture(scope="module")
def model(spark):
    learner = BoostedTrees(
        learning_rate=0.3, max_iterations=5, max_leaves=32, min_leaf_rows=10
    )
    return FitStore().fit([learner], in_blocks(spark))[0]


@pytest.mark.parametrize(("threshold", "max_reasons"), [(0.0, 4), (0.5, 2)])
def test_records_are_scored_once_and_reasons_match_brute_force(
    spark, model, monkeypatch, threshold, max_reasons
):
    model = replace(model, threshold=threshold)
    records_df = accounts(spark, 1600).union(accounts(spark, 20))
    with monkeypatch.context() as patch:
        patch.setattr(reasons, "BoostedTrees", (), raising=False)
        expected = sorted(
            reasons.predict_with_reasons(
                records_df, ["key"], model, max_reasons
            ).collect()
        )
    calls, original_score = [], FittedModel.score
    monkeypatch.setattr(
        FittedModel,
        "score",
        lambda *args: calls.append(args[1]) or original_score(*args),
    )
    actual = sorted(
        reasons.predict_with_reasons(records_df, ["key"], model, max_reasons).collect()
    )
    assert (
        len(calls) == 1
        and len(actual) == 1600
        and max(len(row.reasons) for row in actual) == max_reasons
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(
        row.reason_drops == pytest.approx(ref.reason_drops, abs=1e-12)
        for row, ref in zip(actual, expected)
    )


def test_reasons_are_empty_when_no_record_is_predicted_positive(spark, model):
    actual = reasons.predict_with_reasons(
        accounts(spark, 50), ["key"], replace(model, threshold=1.0)
    ).collect()
    assert [row[2:] for row in actual] == [(0, [], [])] * 50


def test_tree_fit_uses_partitions_larger_than_minimum_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "BINNED_PARTITION_ROWS", (250, 10_000))
    data = in_blocks(spark)
    (model,) = FitStore().fit([BoostedTrees(max_iterations=1, max_leaves=2)], data)
    assert (
        model.fit.work["partitions"] == 1 < layout.binned_partitions(spark, data.n_rows)
    )
