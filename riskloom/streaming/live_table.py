"""Helpers for restartable streaming queries and the versioned tables they maintain.

Readers of these tables never see a partially applied micro-batch.
"""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources.folders import Folder, NewVersion

# Keep state on executor disks with RocksDB, and checkpoint only the changelog.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Transform = Callable[[DataFrame], DataFrame]

BATCH_FILE = "_batch.json"
# Retain a superseded version for this many batches so that in-flight reads can finish.
GRACE_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream existing and new Parquet files from a folder. ``path`` may also be a single file."""
    source = Folder(spark, path)
    if source.is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        source = source.parent / f"{{{source.name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source.path)
    )


def frozen(out: Folder, write_snapshot: Callable[[Folder], None]) -> Folder:
    """Return the snapshot folder, calling ``write_snapshot`` on first start only. Restarts reuse it unchanged."""
    versions = out / "frozen"
    if versions.find_current() is None:
        with versions.new_version() as folder:
            write_snapshot(folder)
    return versions.current()


def start(writer: DataStreamWriter, out: Folder, every: str | None) -> StreamingQuery:
    """Start the query, resuming from the checkpoint in ``out`` if there is one.

    ``every`` is the trigger interval, e.g. ``"1 minute"``. Without it, the query processes available data and stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", (out / "checkpoint").path).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, so state can exceed memory. Existing settings are kept."""
    unset_keys = [key for key in DISK_STATE if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class VersionedTable:
    """A table under ``out`` with one version per batch. Each committed version is a full snapshot in plain Parquet.

    ``merge_fn`` computes the next version from the union of the existing rows and the incoming batch.
    """

    def __init__(self, out: Folder, merge_fn: Transform = lambda rows: rows) -> None:
        self._folder = out / "table"
        self._merge = merge_fn
        self._written: deque[NewVersion] = deque()

    def exists(self) -> bool:
        return self._folder.find_current() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._folder.spark.read.parquet(self._folder.current().path)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with ``rows``. This is idempotent."""
        with self._folder.new_version() as version:
            rows.write.parquet(version.path)
            version.write_document(BATCH_FILE, batch_id)
        self._written.append(version)
        if len(self._written) > GRACE_BATCHES + 1:
            self._written.popleft().discard()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch by rewriting the whole table. Skip a replayed batch that is already committed."""
        if current := self._folder.find_current():
            last_batch_id = current.read_document(BATCH_FILE)
            if last_batch_id > batch_id:
                raise RuntimeError(
                    f"{self._folder.path} is ahead of the stream's checkpoint"
                )
            if last_batch_id == batch_id:
                return
            rows = rows.unionByName(current.spark.read.parquet(current.path))
        self.replace(self._merge(rows), batch_id)


def start_report_stream(
    agg_df: DataFrame, report_fn: Transform, out: Folder, every: str | None
) -> StreamingQuery:
    """Start a query that replaces the table in ``out`` with a report on the streaming aggregation after each batch."""
    table = VersionedTable(out)
    writer = agg_df.writeStream.outputMode("complete")
    return start(
        writer.foreachBatch(
            lambda rows, batch_id: table.replace(report_fn(rows), batch_id)
        ),
        out,
        every,
    )
