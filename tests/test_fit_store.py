"""Test that FitStore deduplicates equivalent configurations and reuses completed fits."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom import ACCOUNTS
from riskloom.models import fitted
from riskloom.models.fitted import FitStore
from riskloom.models.training import BoostedTrees, Network, TrainingSet
from riskloom.operators.splitting import TRAIN, join_splits
from riskloom.queries.modelling import search
from tests.support import QUICK_LEARNERS, assert_same_scores

LINEAR, TREES, NETWORK = QUICK_LEARNERS


@pytest.fixture
def fits_made(monkeypatch) -> list:
    fit_calls, original_fit = [], fitted._timed_fit
    monkeypatch.setattr(
        fitted,
        "_timed_fit",
        lambda learner, *args: fit_calls.append(learner)
        or original_fit(learner, *args),
    )
    return fit_calls


@pytest.fixture(scope="module")
def train(accounts, splits):
    return join_splits(accounts, splits, ACCOUNTS, [TRAIN])


def test_reuses_fit_only_for_equivalent_configs_and_unreached_limits(train, fits_made):
    early_stopping = Network(hidden_layers=(4,), patience=1, max_epochs=50)
    distinct = [
        early_stopping,
        replace(early_stopping, max_epochs=1),
        TREES,
        replace(TREES, max_iterations=5),
    ]
    equivalent = [
        replace(early_stopping, max_epochs=60, l2=0.5, batch_size=7),
        replace(TREES, l2=3.0, max_leaves=3),
    ]
    models = FitStore().fit([*distinct, *equivalent], TrainingSet(train, ACCOUNTS))
    assert sorted(fits_made, key=repr) == sorted(distinct, key=repr)
    assert [model.learner for model in models] == [*distinct, *equivalent]
    assert [model.reused for model in models] == [False] * 4 + [True] * 2


def test_reuses_saved_fit_only_for_same_data_and_seed(train, out, fits_made):
    def fit(df, seed=1):
        return FitStore(out).fit([TREES], TrainingSet(df, ACCOUNTS, seed))[0]

    first_model = fit(train)
    second_model = fit(train.repartition(3))
    assert (
        second_model.reused
        and second_model.fit_seconds == first_model.fit_seconds
        and len(fits_made) == 1
    )
    assert_same_scores(first_model, second_model, train)
    max_payment = train.agg(F.max("pay_amt2")).first()[0]
    assert (
        not fit(train.replace(max_payment, max_payment - 1, "pay_amt2")).reused
        and not fit(train, seed=2).reused
    )


def test_resumed_search_reuses_completed_fits_and_reports_all_configs(
    accounts, splits, out, fits_made, monkeypatch
):
    def interrupt_fit(*_):
        raise InterruptedError

    learners = [LINEAR, NETWORK, replace(NETWORK, l2=0.1), TREES]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BoostedTrees, "fit", interrupt_fit)
        search(accounts, splits, ACCOUNTS, out, learners)
    assert out.find_current() is None
    fits_made.clear()
    results = (
        search(accounts, splits, ACCOUNTS, out, learners)
        .table.orderBy("run_id")
        .collect()
    )
    assert fits_made == [TREES] and [row.reused for row in results] == [
        True,
        True,
        True,
        False,
    ]
    assert (
        results[1].pr_auc == pytest.approx(results[2].pr_auc)
        and results[1].params_json != results[2].params_json
    )
