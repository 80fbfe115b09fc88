import duckdb
import pandas as pd
import pytest

from riskloom.llm.repeated_spans import (
    REPEATED_PASSAGE_REMOVAL_SQL,
    repeated_passage_removal,
)
from riskloom.llm.warc import ARCHIVED_PAGES_SQL, archived_pages
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("job", "statement", "table", "column"),
    [
        (archived_pages, ARCHIVED_PAGES_SQL, "pages", "html"),
        (repeated_passage_removal, REPEATED_PASSAGE_REMOVAL_SQL, "documents", "text"),
    ],
    ids=["archived_pages", "repeated_passage_removal"],
)
def test_job_matches_reference_sql_with_nulls_and_duplicates(
    spark, small_dir, tmp_path, job, statement, table, column
):
    rows = pd.read_parquet(small_dir / f"{table}.parquet")
    rows.loc[[3, 5, 8, 13], column] = [None, "", None, rows[column][21]]
    rows.to_parquet(tmp_path / f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / f"{table}.parquet")).create_view(table)
        expected = connection.sql(statement)
        actual = job(spark, str(tmp_path))
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
