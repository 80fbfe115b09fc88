"""DuckDB statements for the results of :mod:`riskloom.queries.evaluation`."""

from riskloom.queries.inputs_sql import LABELED_SCORES, SCORED, VALIDATION

_METRIC_COLUMNS = """accuracy, balanced_accuracy, "precision", recall, f1, roc_auc, pr_auc, log_loss, brier_score,
    positive_prediction_rate"""


def decisions(source: str) -> str:
    """Build a subquery that computes confusion counts, decision metrics and losses per run, split and ``threshold``."""
    return f"""(
    SELECT run_id, split, threshold, count(*) AS n,
        count(*) FILTER (y_true = 0 AND y_prob < threshold) AS tn,
        count(*) FILTER (y_true = 0 AND y_prob >= threshold) AS fp,
        count(*) FILTER (y_true = 1 AND y_prob < threshold) AS fn,
        count(*) FILTER (y_true = 1 AND y_prob >= threshold) AS tp,
        (tp + tn) / n AS accuracy,
        list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + fp) / n AS positive_prediction_rate,
        avg(-ln(abs(1 - y_true - least(greatest(y_prob, pow(2, -52)), 1 - pow(2, -52))))) AS log_loss,
        avg(pow(y_prob - y_true, 2)) AS brier_score
    FROM {source} GROUP BY run_id, split, threshold)"""


_AUC_METRICS = f"""(
    SELECT run_id, split, count(*) FILTER (y_true = 1) AS n_positive, count(*) FILTER (y_true = 0) AS n_negative,
        (sum(mid_rank * y_true) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
        coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc
    FROM (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(y_true) OVER down AS precision_here
        FROM {LABELED_SCORES}
        WINDOW up AS (PARTITION BY run_id, split ORDER BY y_prob),
            down AS (PARTITION BY run_id, split ORDER BY y_prob DESC)
    ) GROUP BY run_id, split)"""

_METRICS_AT_DEFAULT = decisions(
    f"(SELECT *, 0.5::DOUBLE AS threshold FROM {LABELED_SCORES})"
)
_METRICS = f"(FROM {_METRICS_AT_DEFAULT} JOIN {_AUC_METRICS} USING (run_id, split))"
_VALIDATION_RESULTS = (
    f"(FROM {_METRICS} JOIN model_runs USING (run_id) WHERE split = 'validation')"
)
_GRID_METRICS = decisions(
    f"(SELECT *, unnest(range(5, 96))::DOUBLE / 100 AS threshold FROM {VALIDATION})"
)
_SWEEP = f"(FROM {_GRID_METRICS} JOIN {_AUC_METRICS} USING (run_id, split))"


def _build_best_threshold_sql(*metrics: str) -> str:
    order_by = ", ".join(f'round("{metric}", 9) DESC' for metric in metrics)
    return f"(FROM {_SWEEP} QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {order_by}, threshold) = 1)"


METRICS_AT_BEST_F1 = _build_best_threshold_sql("f1", "balanced_accuracy", "precision")
METRICS_AT_LOCKED = decisions(
    f"(SELECT *, locked_threshold AS threshold FROM {LABELED_SCORES} JOIN model_runs USING (run_id))"
)

CONFUSION_MATRICES = f"SELECT run_id, split, tn, fp, fn, tp FROM {_METRICS_AT_DEFAULT}"

LOCKED_THRESHOLD_METRICS = f"""
SELECT run_id, split, threshold AS locked_threshold, n, accuracy, balanced_accuracy, "precision", recall, f1,
    positive_prediction_rate
FROM {METRICS_AT_LOCKED}"""

PROBABILITY_LOSSES = (
    f"SELECT run_id, split, n, log_loss, brier_score FROM {_METRICS_AT_DEFAULT}"
)

RANKING_METRICS = f"FROM {_AUC_METRICS}"

CLASSIFICATION_METRICS = f"SELECT run_id, split, n, {_METRIC_COLUMNS} FROM {_METRICS}"

_CUMULATIVE_COUNTS_CTE = f"""
WITH steps AS (
    SELECT run_id, split, y_prob AS threshold, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
        sum(pos) OVER whole AS all_pos, sum(neg) OVER whole AS all_neg,
        row_number() OVER down = 1 OR lead([pos, neg]) OVER down IS DISTINCT FROM [pos, neg] AS is_corner
    FROM (SELECT run_id, split, y_prob, sum(y_true) AS pos, sum(1 - y_true) AS neg FROM {LABELED_SCORES} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY run_id, split), down AS (PARTITION BY run_id, split ORDER BY y_prob DESC)
)"""

ROC_POINTS = f"""{_CUMULATIVE_COUNTS_CTE}
SELECT run_id, split, threshold, tp, fp, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr
FROM (FROM steps WHERE is_corner
      UNION ALL SELECT DISTINCT run_id, split, NULL, 0, 0, all_pos, all_neg, true FROM steps)"""

PRECISION_RECALL_POINTS = f"""{_CUMULATIVE_COUNTS_CTE}
SELECT run_id, split, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS "precision",
    tp / nullif(all_pos, 0) AS recall, all_pos / (all_pos + all_neg) AS baseline
FROM steps
UNION ALL SELECT DISTINCT run_id, split, NULL, 0, 1, 0, all_pos / (all_pos + all_neg) FROM steps"""

THRESHOLD_SWEEP = f"SELECT run_id, threshold, {_METRIC_COLUMNS} FROM {_SWEEP}"

BEST_THRESHOLDS = f"""
SELECT run_id, criterion, threshold, f1, balanced_accuracy, "precision", recall
FROM (SELECT *, 'f1' AS criterion FROM {METRICS_AT_BEST_F1}
      UNION ALL SELECT *, 'balanced_accuracy' FROM {_build_best_threshold_sql("balanced_accuracy", "f1", "recall")})"""

DEFAULT_VS_TUNED = f"""
SELECT run_id, 'default_0.5' AS metric_set, threshold, {_METRIC_COLUMNS} FROM {_METRICS} WHERE split = 'validation'
UNION ALL SELECT run_id, 'tuned_threshold_f1', threshold, {_METRIC_COLUMNS} FROM {METRICS_AT_BEST_F1}"""

TRAIN_VS_VALIDATION = f"""
SELECT run_id, t.n AS train_n, v.n AS validation_n, t.pr_auc AS train_pr_auc, v.pr_auc AS validation_pr_auc,
    t.roc_auc AS train_roc_auc, v.roc_auc AS validation_roc_auc, t.f1 AS train_f1, v.f1 AS validation_f1,
    t.pr_auc - v.pr_auc AS pr_auc_gap
FROM {_METRICS} t JOIN {_METRICS} v USING (run_id) WHERE t.split = 'train' AND v.split = 'validation'"""

MODEL_LEADERBOARD = f"""
SELECT run_id, model_name, row_number() OVER (ORDER BY round(pr_auc, 9) DESC, model_name, run_id)::INT AS model_rank,
    pr_auc, roc_auc, balanced_accuracy, f1, recall, "precision", accuracy, log_loss, brier_score
FROM {_VALIDATION_RESULTS} WHERE stage = 'comparison'"""

METRICS_LONG = f"""
SELECT run_id, model_name, unnest(['pr_auc', 'roc_auc', 'balanced_accuracy', 'f1', 'recall', 'precision']) AS metric,
    unnest([pr_auc, roc_auc, balanced_accuracy, f1, recall, "precision"]) AS score
FROM {_VALIDATION_RESULTS}"""

RANK_CONFIGS = f"""
SELECT run_id, model_name, config_idx, n, pr_auc,
    row_number() OVER (PARTITION BY model_name ORDER BY round(pr_auc, 9) DESC, config_idx, run_id)::INT AS config_rank
FROM {_VALIDATION_RESULTS} WHERE stage = 'search'"""

_BEST_RUNS = f"""(
    FROM {_VALIDATION_RESULTS} WHERE stage = 'search'
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY round(pr_auc, 9) DESC, round(roc_auc, 9) DESC NULLS LAST,
            round(balanced_accuracy, 9) DESC, round(brier_score, 9), config_idx, run_id) = 1)"""

BEST_CONFIG = f"""
SELECT model_name, run_id, config_idx, params_json, pr_auc, roc_auc, balanced_accuracy, brier_score FROM {_BEST_RUNS}"""

TUNED_MODEL_RANKING = f"""
SELECT model_name, row_number() OVER (ORDER BY round(d.pr_auc, 9) DESC, model_name)::INT AS model_rank,
    run_id, config_idx, params_json, d.pr_auc, d.roc_auc, t.threshold, d.f1 AS default_f1, t.f1 AS tuned_f1,
    d.balanced_accuracy AS default_balanced_accuracy, t.balanced_accuracy AS tuned_balanced_accuracy
FROM {_BEST_RUNS} d JOIN {METRICS_AT_BEST_F1} t USING (run_id)"""

_TEST_METRICS = decisions(
    f"(SELECT p.*, threshold FROM {LABELED_SCORES} p JOIN {METRICS_AT_BEST_F1} USING (run_id) WHERE p.split = 'test')"
)

HELD_OUT_METRICS_AT_TUNED_THRESHOLD = f"""
SELECT run_id, v.threshold, v.f1 AS validation_f1, t.tn, t.fp, t.fn, t.tp, t."precision", t.recall, t.f1,
    t.balanced_accuracy
FROM {METRICS_AT_BEST_F1} v JOIN {_TEST_METRICS} t USING (run_id)"""

EXPORT_PREDICTIONS = f"""
SELECT DISTINCT p.*, (y_prob >= 0.5)::INT AS y_pred_default, locked_threshold,
    (y_prob >= locked_threshold)::INT AS y_pred_locked
FROM {SCORED} p JOIN model_runs USING (run_id)"""
