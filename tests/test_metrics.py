import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskloom.functions.scores import decision_metrics
from riskloom.queries.evaluation import (
    sweep_decision_metrics,
    compare_default_and_tuned,
    sweep_all_metrics,
    measure_ranking,
    compute_classification_metrics,
    select_best_thresholds,
    roc_curve,
    pivot_metric_sets,
)
from tests.support import assert_rows, create_df

EIGHT_ROWS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (1, 0.2),
    (0, 0.1),
]
INVALID_ROWS = [(None, 0.7), (1, None), (0, float("nan"))]


def scored(spark, rows):
    return create_df(spark, "y_true bigint, y_prob double", rows)


def test_classification_metrics_match_worked_example(spark):
    row = compute_classification_metrics(
        scored(spark, EIGHT_ROWS + INVALID_ROWS), []
    ).first()
    assert (row.n, row.tn, row.fp, row.fn, row.tp) == (8, 2, 2, 1, 3)
    assert (row.pr_auc, row.roc_auc) == pytest.approx((0.709524, 0.6875), abs=1e-6)
    assert (row.log_loss, row.brier_score) == pytest.approx(
        (0.674464, 0.24125), abs=1e-6
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((4018, 655, 583, 744), (0.793667, 0.710248, 0.531808, 0.560663, 0.545855)),
        ((3978, 695, 582, 745), (0.787167, 0.706345, 0.517361, 0.561417, 0.538489)),
        ((6, 0, 2, 0), (0.75, 0.5, 0, 0, 0)),
        ((3, 1, 0, 0), (0.75, 0.75, 0, 0, 0)),
    ],
)
def test_decision_metrics_from_counts(spark, counts, expected):
    metrics_df = create_df(
        spark, "tn bigint, fp bigint, fn bigint, tp bigint", [counts]
    ).withColumns(decision_metrics())
    row = metrics_df.select(
        "accuracy", "balanced_accuracy", "precision", "recall", "f1"
    ).first()
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_auc_matches_brute_force_and_mllib_and_is_invariant_to_monotonic_transform(
    spark,
):
    rng = np.random.default_rng(3)
    labels = rng.random(400) < 0.3
    scores = np.round(0.7 * rng.random(400) + 0.2 * labels, 2)
    scores_df = scored(spark, zip(labels.astype(int).tolist(), scores.tolist()))
    roc_auc = np.mean(np.sign(scores[labels][:, None] - scores[~labels]) / 2 + 0.5)
    pr_auc = np.mean([labels[scores >= score].mean() for score in scores[labels]])
    expected = [
        (int(labels.sum()), int((~labels).sum()), float(roc_auc), float(pr_auc))
    ]

    assert_rows(measure_ranking(scores_df, []), expected)
    assert_rows(
        measure_ranking(scores_df.withColumn("y_prob", F.pow("y_prob", 9)), []),
        expected,
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="y_prob", labelCol="y_true", numBins=0
    )
    assert evaluator.evaluate(scores_df) == pytest.approx(roc_auc)


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    scores_df = scored(spark, [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)])
    expected = [(None, 0, 0), (0.9, 1, 0), (0.7, 3, 0), (0.5, 3, 2)]
    assert_rows(roc_curve(scores_df, []).select("threshold", "tp", "fp"), expected)
    assert roc_curve(scores_df, [], drop_intermediate=False).count() == 6


def test_threshold_sweep_includes_equal_scores_and_excludes_lower_scores(spark):
    grid = [pct / 100 for pct in range(101)]
    rows = [(1, score) for score in grid] + [
        (0, float(np.nextafter(score, 0))) for score in grid[1:]
    ]
    expected = [(pct / 100, 101 - pct, 100 - pct) for pct in range(5, 96)]
    assert_rows(
        sweep_decision_metrics(scored(spark, rows), []).select("threshold", "tp", "fp"),
        expected,
    )


def test_selects_lowest_threshold_on_tie(spark):
    best_df = select_best_thresholds(
        sweep_decision_metrics(scored(spark, [(0, 0.28), (1, 0.8)]), []), []
    )
    assert_rows(
        best_df.select("criterion", "threshold"),
        [("f1", 0.29), ("balanced_accuracy", 0.29)],
    )


def test_pivots_default_and_tuned_metrics_into_one_row(spark):
    comparison_df = compare_default_and_tuned(
        sweep_all_metrics(scored(spark, EIGHT_ROWS), []), []
    )
    assert_rows(
        pivot_metric_sets(comparison_df, [], ["threshold", "f1"]),
        [(0.5, 0.11, 2 / 3, 8 / 11)],
    )
