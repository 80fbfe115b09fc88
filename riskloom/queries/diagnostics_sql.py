"""DuckDB statements for the results of :mod:`riskloom.queries.diagnostics`."""

from riskloom.queries.inputs_sql import (
    AGE_BAND,
    ALL_BANDS,
    LIMIT_BAND,
    SCORED,
    VALIDATION,
    build_box_stats_sql,
    build_histogram_sql,
)

_ACCOUNT_COLUMNS = "limit_bal, age, sex, education, marriage, pay_0"

_OUTCOMES = f"""(
    SELECT *, (y_prob >= locked_threshold)::INT AS y_pred,
        coalesce(['TN', 'FP', 'FN', 'TP'][1 + 2 * y_true + y_pred], 'UNKNOWN') AS error_type,
        error_type IN ('FP', 'FN') AS is_error
    FROM {SCORED} JOIN model_runs USING (run_id) WHERE split = 'validation')"""

_OUTCOMES_WITH_ACCOUNTS = f"""(
    SELECT *, {LIMIT_BAND} AS limit_bal_bin, {AGE_BAND} AS age_bin FROM {_OUTCOMES} JOIN accounts USING (id))"""

_LABELED_OUTCOMES = f"(FROM {_OUTCOMES_WITH_ACCOUNTS} WHERE y_true IS NOT NULL)"

ERRORS_BY_STATUS = f"""(
    SELECT run_id, pay_0, count(*) AS n, count(*) FILTER (error_type = 'FP') AS fp_count,
        count(*) FILTER (error_type = 'FN') AS fn_count, (fp_count + fn_count) / n AS error_rate
    FROM {_LABELED_OUTCOMES} GROUP BY run_id, pay_0)"""

DIAGNOSE_VALIDATION_ERRORS = f"""
SELECT run_id, model_name, locked_threshold, sum(n)::BIGINT AS n_validation, sum(e.fp_count)::BIGINT AS fp_count,
    sum(e.fn_count)::BIGINT AS fn_count, sum(e.fp_count + e.fn_count)::BIGINT AS n_errors,
    n_errors / n_validation AS error_rate,
    first(pay_0 ORDER BY e.error_rate DESC, pay_0) FILTER (pay_0 IS NOT NULL) AS worst_pay_0,
    max(e.error_rate) FILTER (pay_0 IS NOT NULL) AS worst_error_rate
FROM {ERRORS_BY_STATUS} e JOIN model_runs USING (run_id) GROUP BY run_id, model_name, locked_threshold"""

PREDICTIONS_WITH_ERRORS = f"""
SELECT DISTINCT run_id, id, y_true, y_prob, y_pred, error_type, is_error, {_ACCOUNT_COLUMNS}, limit_bal_bin, age_bin
FROM {_OUTCOMES_WITH_ACCOUNTS}"""

CALIBRATION_TABLE = f"""
SELECT run_id, len([k FOR k IN range(1, 10) IF k * (size - 1) < 10 * lower_scores])::INT AS bin_no, count(*) AS n,
    avg(y_prob) AS mean_predicted_probability, avg(y_true) AS fraction_positive
FROM (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY y_prob) - 1 AS lower_scores,
          count(*) OVER (PARTITION BY run_id) AS size
      FROM {VALIDATION})
GROUP BY run_id, bin_no"""

_VALIDATION_SCORES = (
    f"(SELECT run_id, y_prob AS x FROM {SCORED} WHERE split = 'validation')"
)

SCORE_HISTOGRAM = f"SELECT * EXCLUDE (density) FROM ({build_histogram_sql(_VALIDATION_SCORES, 'run_id', 'run_id', 25)})"

SCORE_BOX_BY_OUTCOME = build_box_stats_sql(
    f"(SELECT run_id, error_type, y_prob AS x FROM {_OUTCOMES} WHERE y_true IS NOT NULL)",
    "run_id, error_type",
)

SEGMENT_ERROR_RATES = f"""
SELECT run_id, segment, segment_value, count(y_true) AS n, avg(is_error::INT) AS error_rate,
    avg((error_type = 'FP')::INT) AS fp_rate, avg((error_type = 'FN')::INT) AS fn_rate,
    avg(y_true) AS actual_default_rate, avg(y_pred) AS predicted_positive_rate,
    n >= 30 OR segment LIKE '%_bin' AS is_supported
FROM (
    SELECT *, unnest(['pay_0', 'education', 'limit_bal_bin', 'age_bin']) AS segment,
        coalesce(unnest([pay_0::TEXT, education::TEXT, limit_bal_bin, age_bin]), 'missing') AS segment_value
    FROM {_LABELED_OUTCOMES}
    UNION ALL BY NAME
    SELECT run_id, feature || '_bin' AS segment, bin_label AS segment_value
    FROM (SELECT run_id, unnest((SELECT list(all_bands) FROM {ALL_BANDS}), recursive := true)
          FROM (SELECT DISTINCT run_id FROM {_LABELED_OUTCOMES}))
) GROUP BY run_id, segment, segment_value"""

WORST_SEGMENTS = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY error_rate DESC, pay_0 NULLS LAST)::INT AS segment_rank,
    pay_0, n, error_rate, fp_count / n AS fp_rate, fn_count / n AS fn_rate
FROM {ERRORS_BY_STATUS} QUALIFY segment_rank <= 10"""


def _build_top_errors_sql(error_type: str, direction: str) -> str:
    return f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY y_prob {direction}, id)::INT AS case_rank,
        id, y_prob, {_ACCOUNT_COLUMNS}
    FROM ({PREDICTIONS_WITH_ERRORS}) WHERE error_type = '{error_type}' QUALIFY case_rank <= 25"""


TOP_FALSE_POSITIVES = _build_top_errors_sql("FP", "DESC")

TOP_FALSE_NEGATIVES = _build_top_errors_sql("FN", "ASC")
