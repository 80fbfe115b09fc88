"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from riskloom.cards import ACCOUNTS

LABEL = ACCOUNTS.label

SPLIT_ACCOUNTS = f"(SELECT a.*, s.split, a.{LABEL} AS y_true FROM accounts a JOIN saved_splits s USING (id))"
TRAIN_ACCOUNTS = f"(FROM {SPLIT_ACCOUNTS} WHERE split = 'train')"
DEDUPLICATED_INCOMING = "(SELECT DISTINCT * FROM incoming_accounts)"

SCORED = "(FROM predictions WHERE NOT isnan(y_prob))"
LABELED_SCORES = f"(FROM {SCORED} WHERE y_true IS NOT NULL)"
VALIDATION = f"(FROM {LABELED_SCORES} WHERE split = 'validation')"

LIMIT_BAND = """CASE WHEN limit_bal <= 50000 THEN '<=50k' WHEN limit_bal <= 100000 THEN '50k-100k'
    WHEN limit_bal <= 200000 THEN '100k-200k' WHEN limit_bal <= 500000 THEN '200k-500k'
    WHEN limit_bal > 500000 THEN '>500k' END"""
AGE_BAND = """CASE WHEN age > 55 THEN '56+' WHEN age > 45 THEN '46-55' WHEN age > 35 THEN '36-45'
    WHEN age > 25 THEN '26-35' WHEN age > 0 THEN '<=25' END"""
ALL_BANDS = "(VALUES {}) AS all_bands(feature, bin_label, bin_no)".format(
    ", ".join(
        f"('{bands.column}', '{label}', {bin_no})"
        for bands in ACCOUNTS.bands
        for bin_no, label in enumerate(bands.labels, start=1)
    )
)


def build_unpivot_sql(
    source: str, columns: Iterable[str], passthrough_cols: str = f"{LABEL} AS y_true"
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``passthrough_cols``, ``feature``, ``place`` and ``x``."""
    selects = (
        f"SELECT {passthrough_cols}, '{name}' AS feature, {position} AS place, {name} AS x FROM {source}"
        for position, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def build_box_stats_sql(source: str, by: str) -> str:
    """Build a query for the box plot quartiles and whiskers of ``x`` per group."""
    return f"""
    SELECT {by}, n, q1, median, q3,
        least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
    FROM {source} JOIN (
        SELECT {by}, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
        FROM {source} GROUP BY ALL
    ) USING ({by})
    GROUP BY {by}, n, q1, median, q3"""


def build_histogram_sql(source: str, by: str, series: str, bins: int) -> str:
    """Build a query for the histogram of ``x`` per series, with equal-width bins over each ``by`` group's range."""
    return f"""
    WITH ends AS (
        SELECT {by}, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM {source} GROUP BY ALL
    ), bins AS (
        SELECT {by}, unnest(range({bins}))::INT AS bin_no, low, (high - low) / {bins} AS width FROM ends
    ), edges AS (
        SELECT *, low + bin_no * width AS bin_low FROM bins
    ), placed AS (
        SELECT {series}, x, copies, max(bin_no) AS bin_no
        FROM (SELECT {series}, x, count(*) AS copies FROM {source} GROUP BY ALL) JOIN edges USING ({by})
        WHERE x >= bin_low GROUP BY ALL
    )
    SELECT {series}, bin_no, bin_low, bin_low + width AS bin_high, coalesce(sum(copies), 0)::BIGINT AS n,
        n / (width * total) AS density
    FROM (SELECT {series}, count(*) AS total FROM {source} GROUP BY ALL)
    JOIN edges USING ({by}) LEFT JOIN placed USING ({series}, bin_no)
    GROUP BY {series}, bin_no, bin_low, width, total"""
