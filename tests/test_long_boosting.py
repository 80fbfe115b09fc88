"""Test that a study's long boosting runs use block-based training even on small datasets and match MLlib."""

import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.models import boosting, training
from tests.block_rows import SPEC, accounts


def test_long_run_on_small_dataset_skips_pilot_fit_and_matches_mllib(
    spark, monkeypatch
):
    data = training.TrainingSet(accounts(spark), SPEC, long_runs_on_blocks=True)
    learner = training.BoostedTrees(
        learning_rate=0.1, max_leaves=8, max_bins=16, patience=3, tolerance=0.03
    )
    with monkeypatch.context() as patch:
        patch.delattr(training.BoostedTrees, "forecast_length")
        patch.setattr(GBTClassifier, "fit", None)
        # The numeric features have far more distinct values than a quantile sketch this small could resolve.
        patch.setattr(boosting, "POINTS_PER_BIN", 2)
        model, _, curves, fit_stats = learner.fit(data)
    mllib_model = learner._estimator(data.seed, 0.1, fit_stats["trees_kept"]).fit(
        data.fitted_rows
    )
    holdout_scores = training._staged_scores(mllib_model, data.held_out_rows)
    assert not data.in_blocks and fit_stats["trees_grown"] == fit_stats[
        "trees_kept"
    ] == learner._stop_in(holdout_scores)
    assert curves["holdout_score"] == pytest.approx(holdout_scores, abs=1e-9)
    actual, expected = (
        [row.probability[1] for row in gbt.transform(data.vectors).collect()]
        for gbt in (model, mllib_model)
    )
    assert actual == pytest.approx(expected, abs=1e-9)
