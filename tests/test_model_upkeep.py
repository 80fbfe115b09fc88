"""Tests for model maintenance: recalibration, feature importance, drift and split extension."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from riskloom import TableSpec
from riskloom.operators.splitting import extend_split
from riskloom.queries.modelling import pair_with_permuted_rows, permutation_importance
from tests.support import assert_rows, create_df

SPEC = TableSpec("key", "label", numeric=("amount", "noise"), codes=("grade",))


def compute_reference_isotonic(calibration_pdf: pd.DataFrame) -> pd.Series:
    """Compute isotonic regression with the max-min formula over the mean labels of intervals containing each score."""
    score_stats = calibration_pdf.groupby("y_prob").y_true.agg(["sum", "count"])
    sums, counts = (np.append(0, score_stats[name].cumsum()) for name in score_stats)
    means = (sums[1:] - sums[:-1, None]) / np.maximum(counts[1:] - counts[:-1, None], 1)
    return pd.Series(
        np.triu(np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]).max(axis=0),
        score_stats.index,
    )


def test_permutations_differ_per_repeat_and_are_independent_of_partitioning(spark):
    df = spark.range(500).toDF("key")
    pairs_df = pair_with_permuted_rows(df, "key", 3).selectExpr(
        "repeat", "row.key AS own", "donor.key AS donor"
    )
    permutations_pdf = pairs_df.toPandas().pivot(
        index="own", columns="repeat", values="donor"
    )
    assert all(
        sorted(permutations_pdf[repeat])
        == list(permutations_pdf.index)
        == list(range(500))
        for repeat in (1, 2, 3)
    )
    assert (
        np.abs(permutations_pdf.reset_index().corr() - np.eye(4)).max(axis=None) < 0.15
    )
    repartitioned_pairs_df = pair_with_permuted_rows(df.repartition(5), "key", 3)
    assert_rows(
        repartitioned_pairs_df.select("repeat", "row.key", "donor.key"),
        pairs_df.collect(),
    )


def test_importance_is_the_mean_drop_in_average_precision(spark):
    feature_exprs = "sin(id) AS amount", "cos(7 * id) AS noise", "1 AS grade"
    df = spark.range(200).selectExpr(
        "id AS key", "int(sin(id) > 0.4) AS y_true", *feature_exprs
    )
    formula = "0.5 + 0.3 * amount + 0.1 * noise + 0.05 * grade"
    importance_df = permutation_importance(
        df,
        SPEC,
        lambda input_df: input_df.withColumn("y_prob", expr(formula)),
        repeats=3,
    )

    def average_precision(input_pdf: pd.DataFrame) -> float:
        ranked_labels = input_pdf.y_true.to_numpy()[
            np.argsort(-input_pdf.eval(formula))
        ]
        return float(
            (ranked_labels.cumsum() / np.arange(1, 201))[ranked_labels == 1].mean()
        )

    pdf = df.toPandas()
    permutations_pdf = (
        pair_with_permuted_rows(df, "key", 3)
        .orderBy("row.key")
        .select("repeat", "donor.key")
        .toPandas()
    )
    baseline, expected = average_precision(pdf), []
    for rank, feature in enumerate(SPEC.features, 1):
        permuted_pdfs = (
            pdf.assign(**{feature: pdf[feature].to_numpy()[group.key]})
            for _, group in permutations_pdf.groupby("repeat")
        )
        drops = [
            baseline - average_precision(permuted_pdf) for permuted_pdf in permuted_pdfs
        ]
        expected.append(
            (
                feature,
                rank,
                200,
                baseline,
                float(np.mean(drops)),
                float(np.std(drops, ddof=1)),
            )
        )
    assert_rows(importance_df, expected)


@pytest.mark.parametrize(
    ("n_new", "sizes"), [(100, {"train": 60, "validation": 20, "test": 20}), (0, {})]
)
def test_extend_split_preserves_existing_assignments(spark, n_new, sizes):
    df = spark.range(2 + n_new).selectExpr("id AS key", "id % 2 AS label")
    saved_df = create_df(
        spark,
        "key long, y_true long, split string",
        [(0, 1, "test"), (1, 1, "train"), (-1, 0, "test")],
    )
    extended_df = extend_split(df, saved_df, SPEC)
    assert_rows(
        extended_df.where(~col("is_new")),
        [(0, 0, False, "test"), (1, 1, False, "train")],
    )
    assert (
        Counter(row.split for row in extended_df.where(col("is_new")).collect())
        == sizes
    )
