import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom import runtime
from riskloom.operators import quantiles
from riskloom.operators.quantiles import QUARTILES, exact_quantiles, values_at_ranks
from riskloom.operators.running_totals import running_totals
from tests.support import assert_rows, create_df

QUANTILE_LEVELS = {"low": 0.0, "p1": 0.01, "p29": 0.29, **QUARTILES, "high": 1.0}


def value_groups():
    rng = np.random.default_rng(1)
    return {
        "wide": rng.standard_cauchy(700) * 1e6,
        "narrow": 0.5 + rng.random(700) * 1e-12,
        "tied": np.concatenate([np.zeros(400), rng.integers(-3, 4, 300)]),
        "tiny": 10.0 ** -rng.integers(1, 320, 50),
        "single": np.array([-4.0]),
        None: np.array([1.0, 2.0]),
    }


def groups_to_df(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_df(
        spark, "name string, value double", [*rows, ("wide", None), ("empty", None)]
    )


def expected_quantiles(groups):
    levels = list(QUANTILE_LEVELS.values())
    return [
        (name, len(values), *np.quantile(values, levels).tolist())
        for name, values in groups.items()
    ]


def test_quantiles_interpolate(spark):
    df = create_df(
        spark, "value bigint", [(1,), (2,), (3,), (4,), (10,), (100,), (None,)]
    )
    assert_rows(exact_quantiles(df, [], QUARTILES), [(6, 2.25, 3.5, 8.5)])


def test_quantiles_match_a_full_sort(spark):
    groups = value_groups()
    assert_rows(
        exact_quantiles(groups_to_df(spark, groups), ["name"], QUANTILE_LEVELS),
        expected_quantiles(groups),
    )


def test_oversized_buckets_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_CELL", 10)
    monkeypatch.setattr(quantiles, "SUBCELLS", 8)
    groups = value_groups()
    assert_rows(
        exact_quantiles(groups_to_df(spark, groups), ["name"], QUANTILE_LEVELS),
        expected_quantiles(groups),
    )


def test_quantiles_are_unchanged_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 2)
    groups = value_groups()
    assert_rows(
        exact_quantiles(groups_to_df(spark, groups), ["name"], QUANTILE_LEVELS),
        expected_quantiles(groups),
    )


def test_integers_beyond_double_precision_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_CELL", 2)
    df = create_df(
        spark,
        "name string, value bigint",
        [("a", 2**62 + offset) for offset in range(50)],
    )
    actual_df = values_at_ranks(
        df, ["name"], {"seventh": lit(6), "last": col("n") - 1, "beyond": col("n")}
    )
    assert_rows(actual_df, [("a", 50, 2**62 + 6, 2**62 + 49, None)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        exact_quantiles(
            create_df(spark, "name string, value double", []), ["name"], QUARTILES
        ),
        [],
    )


@pytest.mark.parametrize("edges", [[], [3.0], [1.0, 1.0, 2.5, 2.6, 4.0, 99.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, edges):
    rows = [("a", 1.0, 5), ("a", 2.0, 0), ("a", 3.0, 2), ("a", 4.0, 1), (None, 3.0, 7)]
    totals_df = running_totals(
        create_df(spark, "name string, x double, c bigint", rows),
        ["name"],
        "x",
        ["c"],
        edges,
    )
    added_values = [(5, 8, None), (5, 8, 5), (7, 8, 0), (8, 8, 2), (7, 7, None)]
    assert_rows(totals_df, [row + values for row, values in zip(rows, added_values)])
