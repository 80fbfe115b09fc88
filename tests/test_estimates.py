"""Test that approximate results stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from riskloom import ACCOUNTS
from riskloom.queries import evaluation, evaluation_sql, exploration
from tests.support import connect_duckdb, create_df


@pytest.fixture(params=["odd", "degenerate", "sf0.01"])
def data_dir(request, data_root):
    return (
        data_root / "sf0.01"
        if request.param == "sf0.01"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def assert_near_quantile(estimate, values, quantile):
    rank_tolerance = 0.001 * len(values) + 1
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_column_summary(spark, data_dir):
    accounts_pdf = pd.read_parquet(data_dir / "accounts.parquet")
    rows = exploration.approx_column_summary(spark, str(data_dir)).collect()
    assert sorted(row.column_name for row in rows) == sorted(accounts_pdf.columns)
    for row in rows:
        values = accounts_pdf[row.column_name]
        min_max = (values.min(), values.max()) if values.count() else (None, None)
        assert (row.n_missing, row.min_value, row.max_value) == (
            values.isna().sum(),
            *min_max,
        )
        assert row.approx_unique == pytest.approx(
            values.nunique(dropna=False), rel=0.03
        )


def test_feature_quantiles(spark, data_dir):
    accounts_pdf = pd.read_parquet(data_dir / "accounts.parquet")
    populations = {
        "all": accounts_pdf,
        **{str(label): group for label, group in accounts_pdf.groupby(ACCOUNTS.label)},
    }
    rows = exploration.approx_feature_quantiles(spark, str(data_dir)).collect()
    assert len(rows) == 5 * sum(
        group[name].count() > 0
        for group in populations.values()
        for name in ACCOUNTS.numeric
    )
    for row in rows:
        values = populations[row.population][row.feature].dropna()
        assert row.n == len(values)
        assert_near_quantile(row.approx_value, values, row.pct / 100)


def test_outlier_rates(spark, data_dir):
    accounts_pdf = pd.read_parquet(data_dir / "accounts.parquet")
    rows = exploration.approx_outlier_rates(spark, str(data_dir)).collect()
    assert sorted(row.feature for row in rows) == sorted(ACCOUNTS.numeric)
    for row in rows:
        values = accounts_pdf[row.feature].dropna()
        if values.empty:
            assert tuple(row)[1:] == (0, None, None, 0, 0.0)
            continue
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        n_outliers = (
            (~values.between(row.q1 - iqr_margin, row.q3 + iqr_margin)).sum()
            if iqr_margin
            else 0
        )
        assert (row.n, row.n_outliers, row.iqr_outlier_rate) == (
            len(values),
            n_outliers,
            n_outliers / len(values),
        )


def test_ranking_metrics(spark, data_dir):
    rows = sorted(evaluation.approx_ranking_metrics(spark, str(data_dir)).collect())
    with connect_duckdb(data_dir) as connection:
        exact = sorted(connection.sql(evaluation_sql.RANKING_METRICS).fetchall())
    assert [row[:4] for row in rows] == [row[:4] for row in exact]
    for row, expected in zip(rows, exact):
        assert row[4:] == pytest.approx(expected[4:], abs=0.005)


@pytest.mark.parametrize(
    ("squeeze", "may_order"),
    [
        pytest.param(lambda risk: risk, False, id="spread out"),
        pytest.param(lambda risk: 0.3 + risk * 1e-7, False, id="one crowd"),
        pytest.param(lambda risk: 0.3 + risk * 0.004, False, id="one wide crowd"),
        pytest.param(
            lambda risk: np.floor(risk * 4) / 5 + 0.1 + risk * 1e-7,
            False,
            id="several crowds",
        ),
        pytest.param(
            lambda risk: 0.3 + np.floor(risk * 4) * 1e-5 + risk * 1e-12,
            True,
            id="crowds within a crowd",
        ),
    ],
)
def test_ranking_estimate_sorts_scores_only_as_fallback(
    spark, monkeypatch, squeeze, may_order
):
    rng = np.random.default_rng(5)
    risk = rng.beta(2, 5, 20_000)
    rows = zip((rng.random(20_000) < risk).astype(int).tolist(), squeeze(risk).tolist())
    scores_df = create_df(spark, "y_true bigint, y_prob double", rows)
    exact = evaluation.measure_ranking(scores_df, []).first()
    if not may_order:
        monkeypatch.delattr(evaluation, "measure_ranking")
    assert tuple(
        evaluation.estimate_ranking_metrics(scores_df, []).first()
    ) == pytest.approx(tuple(exact), abs=0.001)
