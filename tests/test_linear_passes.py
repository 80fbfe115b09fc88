"""Test that logistic regression uses fewer tasks on large datasets without changing the fit."""

import pytest
from pyspark.ml.classification import LogisticRegression

from riskloom.models import training
from tests.block_rows import in_blocks


def test_large_dataset_uses_fewer_partitions_with_same_coefficients(spark, monkeypatch):
    data = in_blocks(spark)
    learner = training.Logistic(max_iterations=5)
    input_dfs = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: input_dfs.append(args[1]) or original_fit(*args),
    )
    expected = learner.fit(data).model.coefficients.toArray()
    monkeypatch.setattr(training, "MANY_ROWS", 1000)
    assert learner.fit(data).model.coefficients.toArray() == pytest.approx(
        expected, abs=1e-9
    )
    assert [(df.rdd.getNumPartitions(), df.count()) for df in input_dfs] == [
        (8, 1500),
        (5, 1500),
    ]
