"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import shutil
from itertools import count
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom import ACCOUNTS
from riskloom.cards import PREDICTION_SCHEMA, RECORD_SCHEMA
from riskloom.models.catalog import Lock
from riskloom.queries import streams, streams_sql
from riskloom.queries.modelling import publish_model, score_records
from riskloom.sources.folders import Folder
from riskloom.streaming import keyed_lookup, live_table, partitioned_table
from riskloom.streaming.live_table import VersionedTable, read_parquet_stream
from riskloom.streaming.partitioned_table import KeyedTable
from tests.support import (
    QUICK_LEARNERS,
    assert_matches_sql,
    assert_rows,
    count_reads,
    session_settings,
    create_df,
)

STREAMING_TABLES = ("incoming_accounts.parquet", "predictions.parquet")


@pytest.fixture
def live_dir(odd_dir, tmp_path) -> Path:
    """Return a directory with copies of the static tables and an empty subdirectory for each streaming table."""
    target = shutil.copytree(
        odd_dir, tmp_path / "live", ignore=shutil.ignore_patterns(*STREAMING_TABLES)
    )
    for table in STREAMING_TABLES:
        (target / table).mkdir()
    return target


def copy_part_files(source: Path, target: Path, *parts: int) -> None:
    for table in STREAMING_TABLES:
        for part in parts:
            shutil.copy(source / table / f"part-{part}.parquet", target / table)


def remove_checkpoint_commit(out, batch_id: int) -> None:
    """Delete a batch's commit marker to simulate a crash between writing the batch and committing it."""
    for marker in Path(out.path, "checkpoint", "commits").glob(f"*{batch_id}*"):
        marker.unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_prepared_features",
        "stream_latest_accounts",
        "stream_daily_input_quality",
        "stream_running_metrics",
        "stream_best_threshold",
        "stream_segment_errors",
    ],
)
def test_resumed_stream_does_not_lose_or_duplicate_rows(
    spark, odd_dir, live_dir, out, name
):
    job = getattr(streams, name)
    copy_part_files(odd_dir, live_dir, 2)
    job(spark, str(live_dir), out.path)
    remove_checkpoint_commit(out, 0)
    copy_part_files(odd_dir, live_dir, 0, 1)
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            job(spark, str(live_dir), out.path),
            getattr(streams_sql, name.upper()),
            odd_dir,
        )


def test_streaming_scores_match_batch_scores_of_first_model(
    spark, accounts, splits, odd_dir, live_dir, out
):
    first_model = publish_model(
        accounts, splits, ACCOUNTS, Lock(QUICK_LEARNERS[1], 0.57), out / "model"
    )
    copy_part_files(odd_dir, live_dir, 1)
    streams.stream_score_accounts(spark, str(live_dir), out.path)
    remove_checkpoint_commit(out, 0)
    publish_model(
        accounts, splits, ACCOUNTS, Lock(QUICK_LEARNERS[2], 0.1), out / "model"
    )
    copy_part_files(odd_dir, live_dir, 2, 0)
    incoming_df = spark.read.parquet(f"{odd_dir}/incoming_accounts.parquet")
    batch_scores = score_records(
        incoming_df, ["record_id", "id"], first_model, out / "bulk"
    ).table.collect()
    assert len(batch_scores) == incoming_df.select("record_id").distinct().count()
    assert sorted(
        streams.stream_score_accounts(spark, str(live_dir), out.path).collect()
    ) == sorted(batch_scores)


def test_running_stream_processes_new_files_one_per_batch(
    spark, odd_dir, live_dir, out
):
    stream_df = read_parquet_stream(
        spark, str(live_dir / STREAMING_TABLES[0]), RECORD_SCHEMA, files_per_batch=1
    )
    query = streams.upsert_latest_stream(stream_df, ACCOUNTS, out, every="1 second")
    try:
        copy_part_files(odd_dir, live_dir, 1, 0, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    latest_df = (
        streams.get_latest_records_table(ACCOUNTS, out).read().drop("observed_at")
    )
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_ACCOUNTS, odd_dir)


@pytest.mark.parametrize("batches", [3, 7])
def test_latest_records_are_readable_as_plain_parquet(
    spark, odd_dir, tmp_path, out, monkeypatch, batches
):
    monkeypatch.setattr(partitioned_table, "ROWS_PER_BUCKET", 40)
    incoming_df = spark.read.parquet(f"{odd_dir}/incoming_accounts.parquet")
    incoming_df.repartition(batches).write.parquet(str(tmp_path / "arriving"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "arriving"), RECORD_SCHEMA, files_per_batch=1
    )
    streams.upsert_latest_stream(stream_df, ACCOUNTS, out).awaitTermination()
    remove_checkpoint_commit(out, batches - 1)
    streams.upsert_latest_stream(stream_df, ACCOUNTS, out).awaitTermination()
    stored_pdf = pd.read_parquet((out / "table").path)
    expected = (
        incoming_df.toPandas()
        .sort_values(["observed_at", "record_id"])
        .groupby("id")
        .record_id.last()
    )
    assert sorted(zip(stored_pdf.id, stored_pdf.record_id)) == list(expected.items())


def list_parquet_files(folder: Folder) -> set[Path]:
    return {
        path.relative_to(folder.path) for path in Path(folder.path).glob("*/*.parquet")
    }


def make_versioned_df(spark, ids: range, version: int):
    return spark.range(ids.start, ids.stop, ids.step).withColumn(
        "version", lit(version)
    )


def test_small_upsert_reads_and_rewrites_only_affected_buckets(spark, out, monkeypatch):
    monkeypatch.setattr(partitioned_table, "ROWS_PER_BUCKET", 1000)
    KeyedTable(out, "id", ["version"]).upsert(
        make_versioned_df(spark, range(100_000), 1), 0
    )
    files_before = list_parquet_files(out / "table")
    paths_read = []
    table = KeyedTable(out, "id", ["version"])
    original_read = table._read
    monkeypatch.setattr(
        table,
        "_read",
        lambda paths, schema: paths_read.extend(paths) or original_read(paths, schema),
    )
    table.upsert(
        make_versioned_df(spark, range(99_995, 100_003), 2).union(
            make_versioned_df(spark, range(2), 0)
        ),
        1,
    )

    files_after = list_parquet_files(out / "table")
    assert (
        len(files_before) == len(files_after) == 128
        and len(paths_read) == len(files_after - files_before) <= 10
    )
    assert (
        list_parquet_files(out / "replaced" / (out / "changes").current().name)
        == files_before - files_after
    )
    stored_pdf = pd.read_parquet((out / "table").path).sort_values("id")
    assert list(zip(stored_pdf.id, stored_pdf.version)) == [
        (n, 1 + (n >= 99_995)) for n in range(100_003)
    ]


@pytest.mark.parametrize("moves", [0, 1, 4])
def test_interrupted_swap_during_rebucketing_reads_consistently_and_recovers(
    spark, out, monkeypatch, moves
):
    monkeypatch.setattr(partitioned_table, "ROWS_PER_BUCKET", 1)
    KeyedTable(out, "id", ["version"]).upsert(make_versioned_df(spark, range(6), 1), 0)
    move_counter = count()
    original_move = Folder.move_into

    def move_or_interrupt(folder, parent):
        if next(move_counter) == moves:
            raise InterruptedError
        original_move(folder, parent)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_into", move_or_interrupt)
        KeyedTable(out, "id", ["version"]).upsert(
            make_versioned_df(spark, range(4, 9), 2), 1
        )
    resumed_table = KeyedTable(out, "id", ["version"])
    expected = [(n, 1 + (n >= 4)) for n in range(9)]
    assert_rows(resumed_table.read(), expected)
    resumed_table.upsert(make_versioned_df(spark, range(4, 9), 2), 1)
    resumed_table.upsert(make_versioned_df(spark, range(0), 3), 2)
    assert_rows(resumed_table.read(), expected)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        resumed_table.upsert(make_versioned_df(spark, range(1), 1), 0)


def test_empty_first_batch_creates_empty_table(spark, out):
    table = KeyedTable(out, "id", ["version"])
    table.upsert(make_versioned_df(spark, range(0), 1), 0)
    assert table.read().columns == ["id", "version"] and table.read().isEmpty()


def test_batch_with_late_data_rewrites_only_affected_date_partitions(
    spark, odd_dir, live_dir, out
):
    copy_part_files(odd_dir, live_dir, 0, 1, 2)
    streams.stream_daily_input_quality(spark, str(live_dir), out.path)
    files_before = list_parquet_files(out / "table")
    processed_df = spark.read.schema(RECORD_SCHEMA).parquet(
        str(odd_dir / STREAMING_TABLES[0])
    )
    late_df = (
        processed_df.orderBy("observed_at")
        .limit(1)
        .withColumn("record_id", lit(-(2**50)))
    )
    late_df.union(processed_df).write.mode("append").parquet(
        str(live_dir / STREAMING_TABLES[0])
    )
    report_df = streams.stream_daily_input_quality(spark, str(live_dir), out.path)

    (rewritten_file,) = list_parquet_files(out / "table") - files_before
    assert len(files_before) > 30 and rewritten_file.parent == min(files_before).parent
    n_records = processed_df.select("record_id").distinct().count() + 1
    assert_rows(
        report_df.groupBy("feature").sum("n_records"),
        [(name, n_records) for name in ACCOUNTS.features],
    )


def test_segments_are_read_once_then_served_from_state_store(
    spark, accounts, odd_dir, live_dir, out, monkeypatch
):
    monkeypatch.setattr(keyed_lookup, "KEYS_PER_ENTRY", 10)
    tracked_df, get_read_count = count_reads(accounts)
    stream_df = read_parquet_stream(
        spark, str(live_dir / STREAMING_TABLES[1]), PREDICTION_SCHEMA, files_per_batch=1
    )
    runs_df = spark.read.parquet(f"{odd_dir}/model_runs.parquet")
    copy_part_files(odd_dir, live_dir, 0)
    streams.segment_stream(
        stream_df, runs_df, tracked_df, ACCOUNTS, "pay_0", out
    ).awaitTermination()
    # Deliberately corrupt the stored segments so that any further read would fail.
    for path in Path((out / "frozen").current().path).glob("lookup/*.parquet"):
        path.write_bytes(b"unreadable")
    copy_part_files(odd_dir, live_dir, 1, 2)
    resumed_query = streams.segment_stream(
        stream_df, runs_df, tracked_df, ACCOUNTS, "pay_0", out
    )
    resumed_query.awaitTermination()

    stored_df = spark.read.parquet((out / "table").current().path).selectExpr(
        "run_id", "tn + fp + fn + tp AS n"
    )
    assert_matches_sql(
        stored_df,
        f"SELECT run_id, n FROM ({streams_sql.STREAM_SEGMENT_ERRORS})",
        odd_dir,
    )
    assert get_read_count() == 1
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in resumed_query.recentProgress
    ] == [0, 0]


def test_single_file_can_be_streamed(spark, data_root):
    data_dir = data_root / "sf0.001"
    latest_df = streams.stream_latest_accounts(spark, str(data_dir))
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_ACCOUNTS, data_dir)


def test_upserts_are_idempotent_and_remove_only_their_own_stale_versions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(live_table, "GRACE_BATCHES", 0)
    batch_df = create_df(spark, "n bigint", [(1,)])

    def open_totals_table() -> VersionedTable:
        return VersionedTable(out, lambda df: df.agg(F.sum("n").alias("n")))

    open_totals_table().upsert(batch_df, 0)
    resumed_table = open_totals_table()
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        resumed_table.upsert(batch_df, batch_id)
    assert_rows(open_totals_table().read(), [(7,)])
    assert sorted(
        int(path.name[1:7]) for path in Path(out.path, "table").iterdir()
    ) == [1, 7]
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        resumed_table.upsert(batch_df, 0)
