"""Small test datasets with edge cases that can occur in real tables. All rows added here are synthetic."""

from pathlib import Path

import duckdb

from riskloom.cards import ACCOUNT_SCHEMA
from tests.support import TABLES, connect_duckdb

HEADER = (
    ",".join(ACCOUNT_SCHEMA.names)
    .upper()
    .replace("DEFAULT_PAYMENT_NEXT_MONTH", "default payment next month")
)


def make_sheet_line(key="1", limit="1000", label="0") -> str:
    return ",".join([key, limit, *["1"] * 22, label])


EDGE_CASE_SHEETS = {
    1: [
        "banner",
        HEADER,
        *(make_sheet_line(limit=cell) for cell in ("", "NaN", " 7 ", "-0")),
        *(
            make_sheet_line(limit=cell)
            for cell in ("nan", "\t7", "+7", "-", "7.0", "1e3", "٣", "7 7")
        ),
        *(
            make_sheet_line(limit=sign + "9" * digits)
            for sign in ("", "-")
            for digits in (18, 19)
        ),
        *(
            make_sheet_line(key="2", label=cell)
            for cell in ("01", "-0", "2", "", "NaN", "1\n", "1\r")
        ),
        *(make_sheet_line(key=cell) for cell in ("", "NaN", "x")),
        make_sheet_line() + ",",
        HEADER,
        "",
        None,
    ],
    2: ["only a banner"],
    3: ["banner", None, make_sheet_line()],
    4: ["banner", HEADER + ",Id", make_sheet_line() + ",1"],
    5: [None, f" note ,{HEADER}, note,", f"größer,{make_sheet_line('3')},,"],
    6: ["banner", HEADER.replace("next month", "next  month"), make_sheet_line()],
    7: ["banner", HEADER],
    8: ["banner", HEADER, make_sheet_line("3", "5"), make_sheet_line("3", "")],
}

EDGE_CASE_ROWS_SQL = """
INSERT INTO accounts (id, default_payment_next_month) VALUES (-1, 0), (-2, 1), (-3, 1);
INSERT INTO accounts (id, limit_bal, age, sex, pay_0, bill_amt2, default_payment_next_month) VALUES
    (-4, -5, 0, 9, 10, 900000000000, 0), (-5, 50000, 25, -9, 77, -900000000000, 1), (-6, 500001, -3, 0, -2, 0, 0);
INSERT INTO saved_splits SELECT id, default_payment_next_month, ['train', 'validation', 'test'][1 - (id + 1) % 3]
    FROM accounts WHERE id < 0;
INSERT INTO archived_splits SELECT 'current', * FROM saved_splits;
INSERT INTO archived_splits VALUES ('nulls', NULL, NULL, NULL), ('nulls', NULL, 1, 'train'),
    ('repeats', -1, 0, 'Train'), ('repeats', -1, 7, 'test '), ('repeats', 5, 0, ''), ('repeats', 5, 0, '');

INSERT INTO model_runs SELECT run, 'search', 'odd', 9 - run // 2, NULL, 0.57 FROM range(1, 8) runs(run);
INSERT INTO predictions SELECT run, id, split, y_true, CASE run
        WHEN 1 THEN (abs(id) % 101) / 100
        WHEN 2 THEN 0.5 + (abs(id) % 97 + 40 * y_true) * 1e-12
        WHEN 3 THEN 1 - y_true
        WHEN 4 THEN pow(10, -(abs(id) % 300))
        WHEN 99 THEN 0.29 END
    FROM (SELECT *, unnest([1, 2, 3, 4, 99]) AS run FROM saved_splits);
INSERT INTO predictions SELECT 1, 7, 'validation', 0, 0.58 FROM range(400);
INSERT INTO predictions SELECT 5, -2, 'validation', 0, 0.57 FROM range(40);
INSERT INTO predictions VALUES (6, -5, 'validation', 1, 0.1), (6, -6, 'test', 0, 0.05),
    (7, -5, 'validation', NULL, 0.9), (7, -4, 'validation', 1, 'NaN');

INSERT INTO incoming_accounts (record_id, id, observed_at, sex) VALUES
    (1, 5, '1969-12-31 23:59:59.999999+00', 44), (2, 5, '2025-03-01 23:59:59.999999+00', 1),
    (3, 5, '2025-03-01 23:59:59.999999+00', NULL), (3, 5, '2025-03-01 23:59:59.999999+00', NULL);
"""

DEGENERATE_COLUMNS_SQL = """
UPDATE accounts SET pay_amt1 = NULL, marriage = NULL, limit_bal = 50000, pay_6 = 0,
    bill_amt3 = if(id % 11 = 0, 9, 0), bill_amt4 = if(id % 3 = 0, bill_amt4, NULL),
    bill_amt5 = if(default_payment_next_month = 1, bill_amt5, NULL),
    pay_amt2 = if(id = (SELECT min(id) FROM accounts), 5, NULL),
    pay_amt3 = if(id IN (SELECT id FROM saved_splits WHERE split = 'train' ORDER BY id LIMIT 2), id % 1000, NULL);
UPDATE accounts SET age = NULL, sex = NULL WHERE id IN (SELECT id FROM saved_splits WHERE split = 'train');
"""


def _load_into_duckdb(source: Path) -> duckdb.DuckDBPyConnection:
    connection = connect_duckdb(source)
    for name in TABLES:
        connection.execute(
            f"CREATE TABLE copied AS FROM {name}; DROP VIEW {name}; ALTER TABLE copied RENAME TO {name}"
        )
    return connection


def _write_tables(
    connection: duckdb.DuckDBPyConnection, target: Path, n_files: int = 3
) -> Path:
    """Write each table round-robin across Parquet part files, so duplicate rows land in different files."""
    for name in TABLES:
        (target / f"{name}.parquet").mkdir()
        for index in range(n_files):
            part = connection.sql(f"FROM {name} WHERE rowid % {n_files} = {index}")
            part.write_parquet(
                str(target / f"{name}.parquet" / f"part-{index}.parquet")
            )
    return target


def copy_with_sql_edits(source: Path, target: Path, statements: str) -> Path:
    """Copy a dataset to ``target``, applying the given SQL statements to the copy."""
    with _load_into_duckdb(source) as connection:
        return _write_tables(connection.execute(statements), target)


def copy_with_edge_cases(source: Path, target: Path) -> Path:
    with _load_into_duckdb(source) as connection:
        lines = [
            (file_id, line_no, text)
            for file_id, texts in EDGE_CASE_SHEETS.items()
            for line_no, text in enumerate(texts, 1)
        ]
        connection.executemany(
            "INSERT INTO account_sheets VALUES (?, ?, '2025-03-01 00:00:00+00', ?)",
            lines * 2,
        )
        return _write_tables(connection.execute(EDGE_CASE_ROWS_SQL), target)
