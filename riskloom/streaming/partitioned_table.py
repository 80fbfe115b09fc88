"""Partitioned tables where each micro-batch reads and rewrites only the affected partitions.

``table/`` is a standard partitioned Parquet folder. A batch stages its partitions as a committed version under
``changes/`` and then swaps them in, so an interrupted swap is completed on restart. Until then, ``read`` loads pending
partitions from the staged version, while a direct reader of ``table/`` may find a partition stale, updated or missing.
Replaced partitions that were written by a previous run are archived in ``replaced/``.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from riskloom.functions.columns import column, rank_by, shuffle_key
from riskloom.runtime import cached
from riskloom.sources.folders import Folder, NewVersion
from riskloom.streaming.live_table import BATCH_FILE, Transform

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BUCKET = "bucket"
ROWS_PER_BUCKET = 500_000


class PartitionedTable:
    """A table under ``out``, partitioned by an integer or date column. Each batch is applied exactly once."""

    def __init__(self, out: Folder, partition_col: str) -> None:
        self._table = out / "table"
        self._changes = out / "changes"
        self._replaced = out / "replaced"
        self._partition = partition_col
        self._own_partitions: dict[str, NewVersion] = {}
        self._own_change: NewVersion | None = None

    def exists(self) -> bool:
        return self._changes.find_current() is not None

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch, even if its partition swap was interrupted."""
        staging = self._changes.current()
        metadata = staging.read_document(BATCH_FILE)
        pending = self._partitions_in(staging)
        schema = StructType.fromJson(metadata["schema"])
        stale = {*pending, *metadata["emptied"]}
        current_paths = [
            (self._table / name).path
            for name in self._partitions_in(self._table)
            if name not in stale
        ]
        rows = self._read(current_paths, schema)
        if pending:
            rows = rows.unionByName(
                self._read([(staging / name).path for name in pending], schema, staging)
            )
        return rows

    def merge(self, rows: DataFrame, batch_id: int, merge_fn: Transform) -> None:
        """Overwrite the affected partitions with ``merge_fn`` applied to the union of their new and existing rows."""
        # Materialize even a replayed batch, because evaluating it is what commits the stream's state.
        with cached(rows):
            if self._settle(batch_id).get("batch") != batch_id:
                merged_df = merge_fn(
                    rows.unionByName(self._stored(self._touched(rows), rows.schema))
                )
                self._replace(
                    merged_df.repartition(self._partition), {"batch": batch_id}
                )

    def _read(
        self, paths: Sequence[str], schema: StructType, base_dir: Folder | None = None
    ) -> DataFrame:
        df = (
            self._table.spark.read.schema(schema)
            .option("basePath", (base_dir or self._table).path)
            .parquet(*paths)
        )
        return df.select(*map(column, schema.names))

    def _touched(self, rows: DataFrame) -> list[str]:
        values = (
            rows.select(column(self._partition).cast("string")).distinct().collect()
        )
        return [f"{self._partition}={value or NULL_PARTITION}" for (value,) in values]

    def _stored(self, partitions: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        folders = (self._table / name for name in partitions)
        return self._read(
            [folder.path for folder in folders if folder.exists()], schema
        )

    def _partitions_in(self, folder: Folder) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self._partition}=")
        ]

    def _settle(self, batch_id: int) -> dict[str, Any]:
        """Complete any pending partition swap for the last committed batch and return that batch's metadata."""
        self._table.create()
        staging = self._changes.find_current()
        if staging is None:
            return {}
        metadata = staging.read_document(BATCH_FILE)
        if metadata["batch"] > batch_id:
            raise RuntimeError(
                f"{self._table.path} is ahead of the stream's checkpoint"
            )
        self._swap_in(staging, metadata["emptied"])
        return metadata

    def _replace(
        self, rows: DataFrame, metadata: dict[str, Any], stale: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any ``stale`` partitions that receive no rows."""
        with self._changes.new_version() as staging:
            rows.write.partitionBy(self._partition).parquet(staging.path)
            emptied = sorted(set(stale) - set(self._partitions_in(staging)))
            staging.write_document(
                BATCH_FILE,
                {**metadata, "emptied": emptied, "schema": rows.schema.jsonValue()},
            )
        self._swap_in(staging, emptied)
        if self._own_change:
            self._own_change.discard()
        self._own_change = staging

    def _swap_in(self, staging: Folder, emptied: Iterable[str]) -> None:
        for name in emptied:
            self._retire(name, staging)
        for name in self._partitions_in(staging):
            self._retire(name, staging)
            (staging / name).move_into(self._table)
            if isinstance(staging, NewVersion):
                self._own_partitions[name] = NewVersion(
                    staging.spark, (self._table / name).path
                )

    def _retire(self, name: str, staging: Folder) -> None:
        if name in self._own_partitions:
            self._own_partitions.pop(name).discard()
        elif (self._table / name).exists():
            (self._table / name).move_into(self._replaced / staging.name)


class KeyedTable(PartitionedTable):
    """A table hash-partitioned by ``key`` that keeps the row with the highest ``order_by`` values for each key.

    The bucket count doubles whenever the table outgrows it, which triggers one full rewrite. Otherwise a batch of
    k keys rewrites at most k buckets of up to about ``ROWS_PER_BUCKET`` rows each, regardless of the table size.
    """

    def __init__(self, out: Folder, key: str, order_by: Sequence[str]) -> None:
        super().__init__(out, BUCKET)
        self._key, self._order = key, order_by

    def read(self) -> DataFrame:
        """Read the current rows, with the key column first and the bucket column dropped."""
        rows = super().read()
        return rows.select(
            column(self._key), *map(column, rows.drop(self._key, BUCKET).columns)
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch by key. Skip a replayed batch that is already committed."""
        metadata = self._settle(batch_id)
        if metadata.get("batch") == batch_id:
            return
        n_rows = metadata.get("n_rows", 0)
        n_buckets = metadata.get("buckets", 0)
        with cached(self._greatest(rows)) as updates_df:
            target_buckets = max(
                n_buckets,
                1 << ((n_rows + updates_df.count()) // ROWS_PER_BUCKET).bit_length(),
            )
            bucket = pmod(
                shuffle_key(column(self._key), 0, BUCKET), lit(target_buckets)
            ).cast("int")
            bucketed_df = updates_df.withColumn(BUCKET, bucket)
            stale = (
                self._touched(bucketed_df)
                if target_buckets == n_buckets
                else self._partitions_in(self._table)
            )
            existing_df = self._stored(stale, bucketed_df.schema).withColumn(
                BUCKET, bucket
            )
            n_rows += updates_df.join(existing_df, self._key, "left_anti").count()
            merged_df = self._greatest(
                bucketed_df.unionByName(existing_df).repartition(BUCKET),
                within=[BUCKET],
            )
            self._replace(
                merged_df,
                {"batch": batch_id, "n_rows": n_rows, "buckets": target_buckets},
                stale,
            )

    def _greatest(self, rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Keep the top-ranked row per key. Each task deduplicates locally, reducing hot keys before the shuffle."""
        rank = rank_by(
            *[column(name).desc() for name in self._order],
            within=[*within, column(self._key)],
        )
        return rows.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")
