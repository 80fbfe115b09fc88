"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from riskloom.models.training import BoostedTrees, Logistic, Network
from riskloom.runtime import create_local_table

# One fast learner per model family, for testing the workflow around training.
QUICK_LEARNERS = (
    Logistic(max_iterations=20),
    BoostedTrees(learning_rate=0.3, max_iterations=4, max_leaves=4),
    Network(hidden_layers=(8,), max_epochs=4),
)

TABLES = (
    "accounts",
    "account_sheets",
    "saved_splits",
    "archived_splits",
    "model_runs",
    "predictions",
    "incoming_accounts",
)


def create_df(spark, schema: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_local_table(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(expected, (list, tuple)):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(_values_match, actual, expected))
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_same_scores(first_model, second_model, df) -> None:
    """Assert that two fitted models predict the same probabilities for the DataFrame."""
    assert_rows(
        first_model.score(df).select("id", "y_prob"),
        second_model.score(df).select("id", "y_prob").collect(),
    )


def assert_matches_sql(df, sql: str, data_dir: Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def count_reads(df):
    """Return an instrumented DataFrame and a function that reports how many times it has been scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
