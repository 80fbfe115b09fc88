"""DuckDB statements for the results of :mod:`riskloom.queries.extracts`."""

from riskloom.cards import ACCOUNT_SCHEMA
from riskloom.queries.inputs_sql import LABEL

_COLUMN_NAMES = ACCOUNT_SCHEMA.names
_CAST_COLUMNS = ", ".join(
    f"try_cast(wanted[{position}] AS BIGINT) AS {name}"
    for position, name in enumerate(_COLUMN_NAMES, start=1)
)

_PARSED_LINES = f"""
WITH lines AS (
    SELECT DISTINCT *, [trim(cell, ' ') FOR cell IN string_split(line_text, ',')] AS cells FROM account_sheets
), header_names AS (
    SELECT file_id, coalesce([replace(lower(cell), ' ', '_') FOR cell IN max(cells) FILTER (line_no = 2)], []) AS names
    FROM lines GROUP BY ALL
), headers AS (
    SELECT *, len([name FOR name IN {_COLUMN_NAMES} IF NOT list_contains(names, name)])::INT AS n_missing_columns,
        list_sort([name FOR name IN names IF list_contains({_COLUMN_NAMES}, name)]) = list_sort({_COLUMN_NAMES}) AS header_ok
    FROM header_names
), typed AS (
    SELECT *, {_CAST_COLUMNS}
    FROM (SELECT *, [cells[list_position(names, name)] FOR name IN {_COLUMN_NAMES}] AS wanted
          FROM lines JOIN headers USING (file_id) WHERE line_no > 2)
), parsed AS (
    SELECT *, CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN cells IS NULL OR len(cells) <> len(names) THEN 'bad_shape'
        WHEN len([cell FOR cell IN wanted IF NOT regexp_full_match(cell, '|NaN|-?[0-9]{{1,18}}')]) > 0 THEN 'bad_cell'
        WHEN id IS NULL THEN 'missing_id'
        WHEN {LABEL} IS NULL OR {LABEL} NOT IN (0, 1) THEN 'bad_label' END AS reason
    FROM typed
)"""

LOAD_ACCOUNT_SHEETS = f"{_PARSED_LINES} SELECT file_id, line_no, {', '.join(_COLUMN_NAMES)} FROM parsed WHERE reason IS NULL"

QUARANTINED_SHEET_LINES = f"""{_PARSED_LINES}
SELECT file_id, line_no, reason, line_text FROM parsed WHERE reason IS NOT NULL"""

AUDIT_ACCOUNT_SHEETS = f"""{_PARSED_LINES}
SELECT file_id, h.header_ok, h.n_missing_columns, count(line_no) AS n_lines,
    count(line_no) FILTER (reason IS NULL) AS n_good,
    count(*) FILTER (reason = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (reason NOT IN ('bad_header', 'bad_shape')) AS n_bad_value
FROM headers h LEFT JOIN parsed USING (file_id) GROUP BY ALL"""

MERGE_SHEETS_INTO_ACCOUNTS = f"""{_PARSED_LINES}, latest AS (
    SELECT {", ".join(_COLUMN_NAMES)} FROM parsed WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, file_id DESC, line_no DESC) = 1
), changed AS (FROM latest EXCEPT FROM accounts)
SELECT *, if(id IN (SELECT id FROM accounts), 'updated', 'inserted') AS merge_result FROM changed
UNION ALL SELECT *, 'unchanged' FROM accounts ANTI JOIN changed USING (id)"""
