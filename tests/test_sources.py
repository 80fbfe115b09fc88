import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from riskloom import ACCOUNTS
from riskloom.cards import ACCOUNT_SCHEMA
from riskloom.queries.extracts import (
    load_sheets,
    merge_sheets,
    read_csv_table,
    read_sheet_files,
)
from riskloom.sources.folders import CSV_OPTIONS, MissingOutput
from tests.awkward_tables import HEADER, make_sheet_line
from tests.support import assert_rows, session_settings, create_df


def test_rerun_replaces_output_only_on_success(out):
    with pytest.raises(MissingOutput, match="no finished output"):
        out.current()
    for run_number in (1, 2):
        with out.new_version() as folder:
            folder.write_document(f"run-{run_number}.json", run_number)
    with pytest.raises(InterruptedError), out.new_version() as folder:
        folder.write_document("run-3.json", 3)
        raise InterruptedError
    assert out.current().read_document("run-2.json") == 2
    with pytest.raises(MissingOutput, match="run-1.json"):
        out.current().read_document("run-1.json")


@pytest.mark.parametrize(
    ("kind", "options"),
    [("csv", CSV_OPTIONS), ("json", {"ignoreNullFields": False}), ("parquet", {})],
)
def test_tables_round_trip_losslessly(spark, out, kind, options):
    rows = [
        (2**63 - 1, 0.1 + 0.2, ' {"a": [1, 2]} '),
        (-1, 5e-324, None),
        (None, 1 - 2**-53, "größer\\"),
    ]
    df = create_df(spark, "key bigint, score double, text string", rows)
    df.write.save(out.path, kind, **options)
    assert set(
        spark.read.load(out.path, kind, df.schema, mode="FAILFAST", **options).collect()
    ) == set(rows)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "7.csv": [f"line {n}" * (n % 4) for n in range(2000)],
        "march.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    (tmp_path / "april.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    files["april.csv.gz"] = ["x", "y"]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_sheet_files(spark, str(tmp_path)).withColumn(
            "file_name", substring_index("file_path", "/", -1)
        )
    expected = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert lines.rdd.getNumPartitions() > 5
    assert_rows(lines.select("file_name", "line_no", "line_text"), expected)
    file_ids = dict(lines.select("file_name", "file_id").distinct().collect())
    assert file_ids["7.csv"] == 7 and len(set(file_ids.values())) == 3


def test_rejects_duplicate_file_ids(spark, tmp_path):
    for month in ("march", "april"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "7.csv").write_text("banner")
    with pytest.raises(ValueError, match="have the number 7"):
        read_sheet_files(spark, f"{tmp_path}/*")


def test_load_quarantines_invalid_lines_with_reason(spark, tmp_path, out):
    invalid = {
        "bad_shape": "1,2",
        "bad_cell": make_sheet_line(limit="n/a"),
        "missing_id": make_sheet_line(key=""),
        "bad_label": make_sheet_line(label="2"),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(
        "\n".join(["banner", HEADER, make_sheet_line("5", " 70 "), *invalid.values()])
    )
    (tmp_path / "in" / "2.csv").write_text(
        "\n".join([HEADER, make_sheet_line(), make_sheet_line()])
    )
    published = load_sheets(
        read_sheet_files(spark, str(tmp_path / "in")),
        ACCOUNT_SCHEMA.names,
        ACCOUNTS,
        out,
    )
    assert_rows(published.table, [(1, 3, 5, 70, *[1] * 22, 0)])
    rejected_rows = [
        (1, line_no, *case) for line_no, case in enumerate(invalid.items(), start=4)
    ]
    quarantine_df = spark.read.parquet((out.current() / "quarantine").path)
    quarantine_df = quarantine_df.select("file_id", "line_no", "reason", "line_text")
    assert_rows(
        quarantine_df, [*rejected_rows, (2, 3, "bad_header", make_sheet_line())]
    )


def test_merge_sheets_is_idempotent(spark, odd_dir, accounts, out):
    lines_df = spark.read.parquet(f"{odd_dir}/account_sheets.parquet")
    first_df = merge_sheets(accounts, lines_df, ACCOUNTS, out).table
    second_df = merge_sheets(
        spark.read.parquet((out.current() / "accounts").path), lines_df, ACCOUNTS, out
    ).table
    assert {row.merge_result for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_rows(second_df, [(*row[:-1], "unchanged") for row in first_df.collect()])


def test_csv_columns_are_matched_by_header_and_cast_to_schema(spark, tmp_path: Path):
    path = tmp_path / "table.csv"
    schema = StructType.fromDDL("id bigint, next_month bigint")
    path.write_text("next month,note, ID\n1,x,10\nNaN,,11\n,,12\n")
    assert_rows(
        read_csv_table(spark, str(path), schema), [(10, 1), (11, None), (12, None)]
    )
    path.write_text("id,next month\n10,soon\n")
    with pytest.raises(PySparkException, match="soon"):
        read_csv_table(spark, str(path), schema).collect()
