"""DuckDB statements for the results of :mod:`riskloom.queries.splits`."""

from riskloom.queries.inputs_sql import LABEL, SPLIT_ACCOUNTS

SPLIT_SUMMARY = """
SELECT coalesce(split, 'overall') AS split, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM saved_splits) AS row_share,
    count(*) FILTER (y_true = 0) AS count_0, count(*) FILTER (y_true = 1) AS count_1, avg(y_true) AS positive_rate
FROM saved_splits GROUP BY ROLLUP (split)"""

_VIOLATIONS = f"""
SELECT snapshot_name, count(*) AS n_rows, (SELECT count(*) FROM accounts) AS n_accounts,
    count(*) FILTER (s.id IS NULL) AS null_ids,
    count(DISTINCT s.id) FILTER (copies > 1) AS repeated_ids,
    (SELECT count(*) FROM accounts) - count(DISTINCT a.id) AS missing_ids,
    count(DISTINCT s.id) FILTER (a.id IS NULL) AS extra_ids,
    count(a.id) FILTER (y_true IS DISTINCT FROM {LABEL}) AS label_mismatches,
    count(*) FILTER (split IS NULL OR split NOT IN ('train', 'validation', 'test')) AS bad_splits
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_name, id) AS copies FROM archived_splits) s
LEFT JOIN accounts a ON a.id = s.id GROUP BY snapshot_name"""

CHECK_SPLIT_ALIGNMENT = f"""
SELECT *, null_ids + repeated_ids + missing_ids + extra_ids + label_mismatches + bad_splits = 0 AS is_aligned
FROM ({_VIOLATIONS})"""

MODEL_INPUTS_BY_SPLIT = f"SELECT id, split, y_true, * EXCLUDE (id, split, y_true, {LABEL}) FROM {SPLIT_ACCOUNTS}"

BALANCED_WEIGHTS = f"""
SELECT *, count(*) OVER whole / (count(DISTINCT y_true) OVER whole * count(*) OVER class) AS weight
FROM (SELECT 'train' AS fit_set, id, y_true FROM {SPLIT_ACCOUNTS} WHERE split = 'train'
      UNION ALL SELECT 'refit', id, y_true FROM {SPLIT_ACCOUNTS} WHERE split <> 'test')
WINDOW whole AS (PARTITION BY fit_set), class AS (PARTITION BY fit_set, y_true)"""
