"""Test that configurations sharing a fitted model are scored once."""

from dataclasses import replace

from riskloom.models.fitted import Candidates, FitStore, FittedModel
from riskloom.models.training import Network
from tests.block_rows import accounts, in_blocks


def test_shared_fit_is_scored_once_and_returns_scores_for_every_run(spark, monkeypatch):
    learner = Network(hidden_layers=(3,), max_epochs=1, first_epoch_steps=2)
    learners = [learner, replace(learner, hidden_layers=(4,)), replace(learner, l2=0.5)]
    models = dict(enumerate(FitStore().fit(learners, in_blocks(spark)), start=1))
    df = accounts(spark, 50)
    expected = [
        (run_id, row.key, row.y_prob)
        for run_id, model in models.items()
        for row in model.score(df).collect()
    ]
    calls, original = [], FittedModel.add_probability
    monkeypatch.setattr(
        FittedModel,
        "add_probability",
        lambda *args: calls.append(args[-1]) or original(*args),
    )
    actual = (
        Candidates(models).score(df, "key").select("run_id", "key", "y_prob").collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected) and calls == ["1", "2"]
