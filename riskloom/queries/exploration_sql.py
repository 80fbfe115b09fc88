"""DuckDB statements for the results of :mod:`riskloom.queries.exploration`."""

from riskloom.cards import ACCOUNT_SCHEMA, ACCOUNTS
from riskloom.queries.inputs_sql import (
    AGE_BAND,
    ALL_BANDS,
    LABEL,
    LIMIT_BAND,
    build_box_stats_sql,
    build_histogram_sql,
    build_unpivot_sql,
)

_UNPIVOTED_ACCOUNTS = build_unpivot_sql("accounts", ACCOUNT_SCHEMA.names)
_NUMERIC_VALUES = build_unpivot_sql("accounts", ACCOUNTS.numeric)
_KEY_FEATURE_VALUES = build_unpivot_sql(
    "accounts", ["limit_bal", "age", "bill_amt1", "pay_amt1"], f"id, {LABEL} AS y_true"
)
_CLASS_BALANCE = f"""count(*) FILTER ({LABEL} = 0) AS count_0, count(*) FILTER ({LABEL} = 1) AS count_1,
    avg({LABEL}) AS positive_rate"""

PREVIEW_ACCOUNTS = "FROM accounts ORDER BY id LIMIT 5"

PROFILE_ACCOUNTS = f"""
SELECT count(*) AS n_rows, {len(ACCOUNT_SCHEMA)} AS n_columns,
    (SELECT count(*) FROM {_UNPIVOTED_ACCOUNTS} WHERE x IS NULL) AS missing_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts)) AS duplicate_rows_without_id,
    {_CLASS_BALANCE}
FROM accounts"""

DUPLICATE_ACCOUNTS = f"""
SELECT min(id) AS first_id, count(*) AS n_accounts, sum({LABEL})::BIGINT AS n_positive,
    count(DISTINCT {LABEL}) > 1 AS labels_differ
FROM accounts GROUP BY {", ".join(ACCOUNTS.features)} HAVING count(*) > 1"""

COLUMN_SUMMARY = f"""
SELECT feature AS column_name, lower(typeof(x)) AS dtype, count(*) - count(x) AS n_missing,
    count(DISTINCT [x]) AS n_unique
FROM {_UNPIVOTED_ACCOUNTS} GROUP BY ALL"""

CLASS_IMBALANCE_SUMMARY = f"""
SELECT count(*) AS n_samples, {_CLASS_BALANCE}, (count_1 > count_0)::BIGINT AS majority_class,
    greatest(count_0, count_1) / n_samples AS majority_accuracy, positive_rate AS baseline_pr_auc,
    0.5::DOUBLE AS baseline_balanced_accuracy
FROM accounts"""

DEFAULT_RATE_BY_CODE = f"""
SELECT feature, x AS code, count(*) AS n, avg(y_true) AS default_rate, 100 * avg(y_true) AS default_rate_pct
FROM {build_unpivot_sql("accounts", ["sex", "education", "marriage"])} GROUP BY ALL"""

DEFAULT_RATE_BY_PAY_STATUS = f"""
SELECT feature AS pay_col, x AS status, count(*) AS n, avg(y_true) AS default_rate, count(*) >= 50 AS is_supported
FROM {build_unpivot_sql("accounts", ACCOUNTS.status_columns)} WHERE x IS NOT NULL GROUP BY ALL"""

DEFAULT_RATE_BY_BAND = f"""
SELECT feature, coalesce(bin_label, 'missing') AS bin_label, coalesce(bin_no, 0) AS bin_no,
    count(y_true) AS n, avg(y_true) AS default_rate
FROM {ALL_BANDS} FULL JOIN (
    SELECT 'limit_bal' AS feature, {LIMIT_BAND} AS bin_label, {LABEL} AS y_true FROM accounts
    UNION ALL SELECT 'age', {AGE_BAND}, {LABEL} FROM accounts
) USING (feature, bin_label) GROUP BY ALL"""

UNEXPECTED_CODES = f"""
SELECT feature, code, n FROM ({DEFAULT_RATE_BY_CODE})
WHERE code NOT BETWEEN 1 AND CASE feature WHEN 'sex' THEN 2 WHEN 'education' THEN 4 ELSE 3 END"""

_OUTLIERS = f"""(
    SELECT feature, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        count(*) FILTER (q3 > q1 AND x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers,
        n_outliers / greatest(count(x), 1) AS iqr_outlier_rate
    FROM {_NUMERIC_VALUES} JOIN (
        SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM {_NUMERIC_VALUES} GROUP BY ALL
    ) USING (feature) GROUP BY feature, q1, q3
)"""

CONTINUOUS_DIAGNOSTICS = f"""
SELECT feature, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew,
    count(*) FILTER (x = 0) / count(*) AS zero_rate, count(*) FILTER (x < 0) / count(*) AS negative_rate,
    iqr_outlier_rate
FROM {_NUMERIC_VALUES} JOIN {_OUTLIERS} USING (feature) GROUP BY ALL"""

TOP_SKEWED_FEATURES = f"""
SELECT feature, row_number() OVER (ORDER BY round(abs(skew), 9) DESC NULLS LAST, feature)::INT AS feature_rank,
    skew, zero_rate, negative_rate, iqr_outlier_rate
FROM ({CONTINUOUS_DIAGNOSTICS}) QUALIFY feature_rank <= 10"""

TOP_OUTLIER_FEATURES = f"""
SELECT feature, row_number() OVER (ORDER BY iqr_outlier_rate DESC, feature)::INT AS feature_rank,
    * EXCLUDE (feature)
FROM {_OUTLIERS} QUALIFY feature_rank <= 12"""

SUMMARY_BY_CLASS = " UNION ALL ".join(
    f"""SELECT feature, '{stat}' AS stat, {stat}(x) FILTER (y_true = 0) AS target_0,
        {stat}(x) FILTER (y_true = 1) AS target_1
    FROM {_NUMERIC_VALUES} GROUP BY ALL""" for stat in ("mean", "median")
)

LOG_SCALED_AMOUNTS = "SELECT id, {} FROM accounts".format(
    ", ".join(
        f"ln(1 + if({name} < 0, 0, {name})) AS {name}_log"
        for name in ("limit_bal", "bill_amt1", "pay_amt1")
    )
)

_CLIPPED = f"""(
    SELECT id, y_true, feature, CASE WHEN x > cap THEN cap WHEN x < low AND feature = 'age' THEN low ELSE x END AS x
    FROM {_KEY_FEATURE_VALUES} JOIN (
        SELECT feature, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS cap FROM {_KEY_FEATURE_VALUES} GROUP BY ALL
    ) USING (feature)
)"""

CLIP_TO_QUANTILES = f"""
PIVOT {_CLIPPED} ON feature IN ('limit_bal', 'age', 'bill_amt1', 'pay_amt1') USING max(x) GROUP BY id"""

CLASS_BOX_STATS = build_box_stats_sql(
    f"(FROM {_CLIPPED} WHERE x IS NOT NULL)", "feature, y_true"
)

CLASS_HISTOGRAMS = build_histogram_sql(
    f"""(SELECT feature, y_true, if(feature = 'age', x::DOUBLE, ln(1 + greatest(x, 0))) AS x
        FROM {_KEY_FEATURE_VALUES} WHERE x IS NOT NULL)""",
    by="feature",
    series="feature, y_true",
    bins=40,
)

_CORRELATION_INPUTS = build_unpivot_sql("accounts", [*ACCOUNTS.features, LABEL], "id")

CORRELATION_MATRIX = f"""
SELECT a.feature AS column_a, b.feature AS column_b, count(*) FILTER (a.x IS NOT NULL AND b.x IS NOT NULL) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM {_CORRELATION_INPUTS} a JOIN {_CORRELATION_INPUTS} b USING (id) GROUP BY ALL"""

LABEL_CORRELATIONS = f"""
SELECT feature, correlation,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS feature_rank
FROM (SELECT feature, nullif(corr(x, y_true), 'NaN'::DOUBLE) AS correlation
      FROM {build_unpivot_sql("accounts", ACCOUNTS.features)} GROUP BY ALL)"""

TOP_CORRELATION_MATRIX = f"""
WITH kept AS (
    SELECT feature, feature_rank FROM ({LABEL_CORRELATIONS}) WHERE feature_rank <= 12 UNION ALL SELECT '{LABEL}', 13
)
SELECT column_a, column_b, a.feature_rank AS rank_a, b.feature_rank AS rank_b, correlation
FROM ({CORRELATION_MATRIX}) JOIN kept a ON a.feature = column_a JOIN kept b ON b.feature = column_b"""

EXPLORE_ACCOUNTS = f"""
SELECT 'imbalance' AS section, unnest(['n_samples', 'positive_rate', 'majority_class', 'majority_accuracy']) AS item,
    unnest([n_samples, positive_rate, majority_class, majority_accuracy]) AS value, NULL::INT AS item_rank
FROM ({CLASS_IMBALANCE_SUMMARY})
UNION ALL SELECT 'unexpected_code', feature || '_' || code, code, NULL FROM ({UNEXPECTED_CODES})
UNION ALL SELECT 'correlation', feature, correlation, feature_rank FROM ({LABEL_CORRELATIONS}) WHERE feature_rank <= 10
UNION ALL SELECT 'skew', feature, skew, feature_rank FROM ({TOP_SKEWED_FEATURES})"""
