"""Column expressions for predictions with a probability ``y_prob`` and a label ``y_true``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnan,
    least,
    lit,
    log,
    try_divide,
    when,
)

DEFAULT_THRESHOLD = 0.5

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
METRIC_NAMES = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "pr_auc",
    "log_loss",
    "brier_score",
    "positive_prediction_rate",
)

# Clip probabilities this far from 0 and 1 so that log loss stays finite for fully confident wrong predictions.
PROBABILITY_EPSILON = 2.0**-52


def has_score() -> Column:
    """Check that the score is not null or NaN. Spark orders NaN above every threshold, so it must be excluded."""
    return col("y_prob").isNotNull() & ~isnan("y_prob")


def has_score_and_label() -> Column:
    """Check that a row has both a valid score and a non-null label."""
    return has_score() & col("y_true").isNotNull()


def predicted_label(threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if it is below, and null if it is missing."""
    return when(has_score(), (col("y_prob") >= threshold).cast("int"))


def confusion_category(predicted: Column) -> Column:
    """Return ``TP``, ``TN``, ``FP`` or ``FN``, or ``UNKNOWN`` if the predicted or true label is missing."""
    actual = col("y_true")
    return (
        when(actual == predicted, when(predicted == 1, "TP").otherwise("TN"))
        .when(actual == 1 - predicted, when(predicted == 1, "FP").otherwise("FN"))
        .otherwise("UNKNOWN")
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions for the class counts ``positives`` and ``negatives``."""
    actual = col("y_true")
    return [
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    ]


def class_indicators() -> tuple[Column, Column]:
    """Return per-row 0/1 indicators for the positive and negative classes."""
    return col("y_true"), 1 - col("y_true")


def confusion_counts(
    predicted_positive: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``, weighted by per-row class counts."""
    return [
        F.sum(when(predicted_positive, 0).otherwise(negatives)).alias("tn"),
        F.sum(when(predicted_positive, negatives).otherwise(0)).alias("fp"),
        F.sum(when(predicted_positive, 0).otherwise(positives)).alias("fn"),
        F.sum(when(predicted_positive, positives).otherwise(0)).alias("tp"),
    ]


def clipped_probability() -> Column:
    """Clip the score to lie strictly between 0 and 1."""
    return least(
        greatest("y_prob", lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )


def mean_losses(positives: Column, negatives: Column) -> list[Column]:
    """Return aggregate expressions for ``log_loss`` and ``brier_score``, weighted by per-row class counts."""
    score = col("y_prob")
    clipped = clipped_probability()
    cross_entropy = -positives * log(clipped) - negatives * log(1 - clipped)
    squared_error = positives * (1 - score) * (1 - score) + negatives * score * score
    n = F.sum(positives + negatives)
    return [
        (F.sum(cross_entropy) / n).alias("log_loss"),
        (F.sum(squared_error) / n).alias("brier_score"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def decision_metrics() -> dict[str, Column]:
    """Derive the row count and six classification metrics from the ``tn``, ``fp``, ``fn`` and ``tp`` columns."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n = tn + fp + fn + tp
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    return {
        "n": n,
        "accuracy": safe_divide(tp + tn, n),
        "balanced_accuracy": coalesce(
            (sensitivity + specificity) / 2, sensitivity, specificity
        ),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "positive_prediction_rate": safe_divide(tp + fp, n),
    }


def class_balance(label: Column) -> list[Column]:
    """Return aggregate expressions for ``count_0``, ``count_1`` and ``positive_rate``; absent classes count as 0."""
    return [
        count_if(label == 0).alias("count_0"),
        count_if(label == 1).alias("count_1"),
        try_divide(count_if(label == 1), count("*")).alias("positive_rate"),
    ]
