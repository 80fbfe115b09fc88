"""DuckDB statements for the results of :mod:`riskloom.queries.features`."""

from collections.abc import Sequence

from riskloom.cards import ACCOUNTS
from riskloom.queries.inputs_sql import (
    DEDUPLICATED_INCOMING,
    SPLIT_ACCOUNTS,
    TRAIN_ACCOUNTS,
    build_unpivot_sql,
)

PREPROCESSING_CTES = f"""
WITH train_numbers AS {build_unpivot_sql(TRAIN_ACCOUNTS, ACCOUNTS.numeric, "id")},
number_rules AS (
    SELECT feature, place, fill,
        coalesce(nullif(quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25), 0), 1) AS divisor
    FROM (SELECT *, coalesce(x, fill) AS filled FROM train_numbers
          JOIN (SELECT feature, median(x) AS fill FROM train_numbers GROUP BY ALL) USING (feature))
    WHERE fill IS NOT NULL GROUP BY ALL
), train_codes AS (
    SELECT feature, place, x AS code, count(*) AS n
    FROM {build_unpivot_sql(TRAIN_ACCOUNTS, ACCOUNTS.codes, "id")} WHERE x IS NOT NULL GROUP BY ALL
), code_rules AS (
    SELECT feature, place, first(code ORDER BY n DESC, code) AS fill FROM train_codes GROUP BY ALL
)"""


def _build_account_transform_sql(
    columns: Sequence[str], rules_cte: str, value_expr: str
) -> str:
    transformed_sql = f"""(
        SELECT id, feature, {value_expr} AS x FROM {build_unpivot_sql("accounts", columns, "id")} LEFT JOIN {rules_cte} USING (feature))"""
    return f"{PREPROCESSING_CTES} PIVOT {transformed_sql} ON feature IN {tuple(columns)} USING max(x) GROUP BY id"


def build_features_sql(source: str, passthrough_cols: str) -> str:
    """Build a query returning ``passthrough_cols`` and the preprocessed ``features`` vector for each row."""
    return f"""{PREPROCESSING_CTES}
    SELECT {passthrough_cols}, list(x ORDER BY part, place, code) AS features FROM (
        SELECT {passthrough_cols}, 0 AS part, place, 0 AS code, (coalesce(x, fill) - fill) / divisor AS x
        FROM {build_unpivot_sql(source, ACCOUNTS.numeric, passthrough_cols)} JOIN number_rules USING (feature, place)
        UNION ALL
        SELECT {passthrough_cols}, 1, place, code, (coalesce(x, fill) = code)::DOUBLE
        FROM {build_unpivot_sql(source, ACCOUNTS.codes, passthrough_cols)}
        JOIN code_rules USING (feature, place) JOIN train_codes USING (feature, place)
    ) GROUP BY ALL"""


FILL_MISSING_NUMBERS = _build_account_transform_sql(
    ACCOUNTS.numeric, "number_rules", "coalesce(x, fill)"
)

ROBUST_SCALED_NUMBERS = _build_account_transform_sql(
    ACCOUNTS.numeric, "number_rules", "(coalesce(x, fill) - fill) / divisor"
)

FILL_MISSING_CODES = _build_account_transform_sql(
    ACCOUNTS.codes, "code_rules", "coalesce(x, fill)"
)

ONE_HOT_CODES = f"""{PREPROCESSING_CTES}, cells AS {build_unpivot_sql(DEDUPLICATED_INCOMING, ACCOUNTS.codes, "record_id")}
FROM (
    SELECT record_id, list((coalesce(x, fill) = code)::INT ORDER BY place, code) AS indicators
    FROM cells JOIN code_rules USING (feature, place) JOIN train_codes USING (feature, place) GROUP BY ALL
) JOIN (
    SELECT record_id, (count(x) - count(code))::INT AS n_unseen
    FROM cells c LEFT JOIN train_codes t ON t.feature = c.feature AND code = x GROUP BY ALL
) USING (record_id)"""

PREPARED_FEATURES = build_features_sql(SPLIT_ACCOUNTS, "id, split, y_true")

RESUME_FROM_SAVED_PREPARATION = build_features_sql(
    f"(FROM {SPLIT_ACCOUNTS} WHERE split <> 'train')", "id, split"
)

FEATURE_CATALOGUE = f"""{PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY part, place, code) - 1)::INT AS feature_no,
    concat_ws('_', feature, code) AS feature_name, feature AS source_column, fill AS fill_value, divisor
FROM (SELECT *, 0 AS part FROM number_rules
      UNION ALL BY NAME SELECT *, 1 AS part FROM code_rules JOIN train_codes USING (feature, place))"""

TRANSFORM_AUDIT = f"""{PREPROCESSING_CTES}
SELECT split, count(DISTINCT id) AS n_rows,
    ((SELECT count(*) FROM number_rules) + (SELECT count(*) FROM train_codes))::INT AS n_features,
    count(*) - count(x) AS n_null_inputs,
    count(x) FILTER (c.feature IN {ACCOUNTS.codes} AND code IS NULL) AS n_unseen_codes,
    0::BIGINT AS n_missing
FROM {build_unpivot_sql(SPLIT_ACCOUNTS, ACCOUNTS.features, "id, split")} c
LEFT JOIN train_codes t ON t.feature = c.feature AND code = x GROUP BY split"""

POPULATION_DRIFT = f"""
WITH cells AS (
    FROM {build_unpivot_sql(TRAIN_ACCOUNTS, ACCOUNTS.features, "'train' AS part")} UNION ALL
    FROM {build_unpivot_sql(DEDUPLICATED_INCOMING, ACCOUNTS.features, "strftime(make_timestamp(epoch_us(observed_at)), '%Y-%m') AS part")}
), sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE part = 'train' AND x IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT feature, [xs[ceil(k * len(xs) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges FROM sorted
), shares AS (
    SELECT part, feature, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY part, feature) AS share
    FROM (
        SELECT part, feature,
            if(x IS NULL OR feature IN {ACCOUNTS.codes}, x, coalesce(len([e FOR e IN edges IF e < x]), 0)) AS bin
        FROM cells LEFT JOIN edges USING (feature)
    ) GROUP BY part, feature, bin
), compared AS (
    SELECT m.part, feature, sum(n) FILTER (s.part = m.part) AS n,
        greatest(max(share) FILTER (s.part = m.part), 0.0001) AS a,
        greatest(max(share) FILTER (s.part = 'train'), 0.0001) AS e
    FROM (SELECT DISTINCT part FROM shares WHERE part != 'train') m JOIN shares s ON s.part IN (m.part, 'train')
    GROUP BY m.part, feature, bin
)
SELECT part AS observed_month, feature, sum(n)::BIGINT AS n_records,
    if(EXISTS {TRAIN_ACCOUNTS}, sum((a - e) * ln(a / e)), NULL) AS psi
FROM compared GROUP BY part, feature"""
