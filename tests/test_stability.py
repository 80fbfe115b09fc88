"""Test cross-validation, bootstrap intervals and reason codes against brute-force references."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from riskloom import ACCOUNTS
from riskloom.functions.columns import shuffle_key
from riskloom.models.catalog import Lock
from riskloom.operators import bootstrap
from riskloom.operators.splitting import FIT_SETS, assign_stratified_folds, join_splits
from riskloom.queries.modelling import publish_model, read_model
from riskloom.queries.reasons import explain_records
from tests.support import QUICK_LEARNERS, assert_rows, create_df

LINEAR, TREES, _ = QUICK_LEARNERS
LOG_SCHEMA = "run_id long, id long, split string, y_true long, y_prob double"


def average_precision(labels, scores, weights=1) -> float:
    counts = (
        pd.DataFrame({"hits": labels * weights, "rows": weights})
        .groupby(-np.asarray(scores))
        .sum()
    )
    return float(
        (counts.hits * counts.hits.cumsum() / counts.rows.cumsum()).sum()
        / max(counts.hits.sum(), 1)
    )


@pytest.mark.parametrize("n", [3, 1003])
def test_folds_are_balanced_per_class_and_independent_of_partitioning(spark, n):
    df = spark.range(n).withColumn("y_true", (col("id") % 4 == 0).cast("long"))
    assignments = (
        assign_stratified_folds(df, "id", 5).select("id", "y_true", "fold").collect()
    )
    fold_sizes = Counter(row[1:] for row in assignments)
    assert all(
        np.ptp([fold_sizes[label, fold] for fold in range(1, 6)]) <= 1
        for label in (0, 1)
    )
    assert_rows(
        assign_stratified_folds(df.repartition(7), "id", 5).select(
            "id", "y_true", "fold"
        ),
        assignments,
    )


@pytest.mark.parametrize("rows_per_range", [40, bootstrap.ROWS_PER_RANGE])
def test_resampled_average_precision_is_exact_for_any_range_size(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(bootstrap, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(bootstrap, "WEIGHTS_AT_ONCE", 900)
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    continuous_scores = rng.random(300)
    scores = {
        "smooth": continuous_scores,
        "tied": continuous_scores.round(1),
        "constant": np.full(300, 0.25),
    }
    rows = [
        (name, n, int(labels[n]), float(values[n]))
        for name, values in scores.items()
        for n in range(300)
    ]
    df = create_df(
        spark, "name string, id long, y_true long, y_prob double", rows
    ).repartition(3)
    row_hashes = (
        spark.range(300)
        .select(shuffle_key(col("id"), 5, "bootstrap"))
        .toPandas()
        .to_numpy()
        .ravel()
    )
    weights = np.concatenate(list(bootstrap.resample_weights(row_hashes, 20)))
    assert (weights[1:].mean(), weights[1:].var()) == pytest.approx((1, 1), abs=0.06)
    expected = [
        (name, n, average_precision(labels, scores[name], weights[n]))
        for name in scores
        for n in range(21)
    ]
    assert_rows(
        bootstrap.resampled_average_precision(df, ["name"], "id", 20, 5), expected
    )
    buckets = (
        bootstrap._with_salted_buckets(df.withColumn("draw", xxhash64("id")))
        .groupBy("place", "salt")
        .count()
    )
    assert buckets.agg(F.max("count")).first()[0] <= 2.5 * rows_per_range


@pytest.mark.parametrize("learner", [LINEAR, TREES], ids=["linear", "trees"])
def test_reasons_are_largest_score_drops_from_baseline_substitution(
    spark, accounts, splits, odd_dir, out, learner
):
    saved_model = publish_model(
        accounts, splits, ACCOUNTS, Lock(learner, 0.5), out / "model"
    )
    records_df = spark.read.parquet(f"{odd_dir}/incoming_accounts.parquet")
    explained_df = explain_records(
        records_df, ["record_id", "id"], saved_model, out / "explained"
    ).table

    train_pdf = join_splits(accounts, splits, ACCOUNTS, FIT_SETS["refit"]).toPandas()
    baseline = {
        **train_pdf[list(ACCOUNTS.numeric)].median(),
        **train_pdf[list(ACCOUNTS.codes)].mode().iloc[0],
    }
    pdf = records_df.distinct().drop("observed_at").toPandas()
    variants = [
        pdf.assign(changed=""),
        *(pdf.assign(changed=name, **{name: baseline[name]}) for name in baseline),
    ]
    scored_pdf = (
        read_model(saved_model)
        .score(spark.createDataFrame(pd.concat(variants)))
        .toPandas()
    )
    expected = []
    for keys, probs in scored_pdf.pivot(
        index=["record_id", "id"], columns="changed", values="y_prob"
    ).iterrows():
        score = float(probs[""])
        drops = {
            name: score - prob
            for name, prob in probs.items()
            if round(score - prob, 9) > 0 and score >= 0.5
        }
        top_features = sorted(drops, key=lambda name: (-round(drops[name], 9), name))[
            :4
        ]
        expected.append(
            (
                *keys,
                score,
                int(score >= 0.5),
                top_features,
                [drops[name] for name in top_features],
            )
        )
    assert max(len(row[4]) for row in expected) > 1
    assert_rows(explained_df, expected)
    with pytest.raises(ValueError, match="lacks the columns: age"):
        explain_records(
            records_df.drop("age"), ["record_id"], saved_model, out / "explained"
        )
