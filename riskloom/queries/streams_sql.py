"""DuckDB statements for the tables that :mod:`riskloom.queries.streams` holds once it has caught up."""

from riskloom.cards import ACCOUNTS
from riskloom.queries.diagnostics_sql import ERRORS_BY_STATUS
from riskloom.queries.evaluation_sql import METRICS_AT_BEST_F1, METRICS_AT_LOCKED
from riskloom.queries.features_sql import PREPROCESSING_CTES, build_features_sql
from riskloom.queries.inputs_sql import DEDUPLICATED_INCOMING, build_unpivot_sql

STREAM_PREPARED_FEATURES = build_features_sql(DEDUPLICATED_INCOMING, "record_id, id")

STREAM_LATEST_ACCOUNTS = """
SELECT id, * EXCLUDE (id, observed_at) FROM incoming_accounts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, record_id DESC) = 1"""

STREAM_DAILY_INPUT_QUALITY = f"""{PREPROCESSING_CTES}, quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM train_numbers GROUP BY ALL
)
SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_date, c.feature, count(*) AS n_records,
    count(*) - count(x) AS n_missing,
    count(x) FILTER (
        (c.feature IN {ACCOUNTS.codes} AND code IS NULL)
        OR (q3 > q1 AND x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
    ) AS n_unusual
FROM {build_unpivot_sql(DEDUPLICATED_INCOMING, ACCOUNTS.features, "observed_at")} c
LEFT JOIN quartiles q ON q.feature = c.feature LEFT JOIN train_codes t ON t.feature = c.feature AND code = x
GROUP BY ALL"""

STREAM_RUNNING_METRICS = f"SELECT run_id, split, tn, fp, fn, tp, f1, log_loss, brier_score FROM {METRICS_AT_LOCKED}"

STREAM_BEST_THRESHOLD = f'SELECT run_id, n, threshold, f1, balanced_accuracy, "precision", recall FROM {METRICS_AT_BEST_F1}'

STREAM_SEGMENT_ERRORS = f"""
SELECT run_id, coalesce(pay_0::TEXT, 'missing') AS pay_status, n, fp_count, fn_count, error_rate
FROM {ERRORS_BY_STATUS}"""
