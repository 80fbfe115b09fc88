"""Utilities for materializing and joining intermediate results: checkpoints, caching, broadcasts and key salting."""

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.columns import column, count_true

# Maximum row count at which a table of fixed-width statistics can be collected and broadcast.
SMALL_TABLE_ROWS = 100_000
CONCURRENT_JOBS = 6
# Bounds scan memory: a scan buffers one row group at a time, regardless of row width.
ROW_GROUP_BYTES = 8 << 20

# A key is hot if it has at least HOT_KEY_ROWS rows and at least HOT_TASK_SHARE of the average rows per task.
# Hot keys are detected on a sample, with PROBE_SHARE as the sampling fraction.
HOT_KEY_ROWS = 50_000
HOT_TASK_SHARE = 0.25
PROBE_SHARE = 0.001
SALT = "_salt"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/output-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_to_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write compressed Parquet. Suits large tables and reads that prune columns."""
    spark = table.sparkSession
    path = make_scratch_path(table.sparkSession)
    table.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(table.schema).parquet(path)


def with_fixed_partitions(table: DataFrame) -> DataFrame:
    """Pin the physical plan so that every job sees the same partitions, without persisting the data."""
    jdf = table.sparkSession._jsparkSession.createDataFrame(
        table._jdf.javaRDD(), table._jdf.schema()
    )
    return DataFrame(jdf, table.sparkSession)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context, unless it is already cached.

    The cache is materialized eagerly so that concurrent jobs do not each recompute the DataFrame.
    """
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    table.persist()
    try:
        table.count()
        yield table
    finally:
        table.unpersist()


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def materialize_statistics(stats_df: DataFrame) -> DataFrame:
    """Materialize per-group statistics as a local relation if they are small, otherwise as a checkpoint."""
    if stats_df.isLocal():
        return stats_df
    checkpointed_df = checkpoint(stats_df)
    head = checkpointed_df.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if head.num_rows > SMALL_TABLE_ROWS:
        return checkpointed_df
    return stats_df.sparkSession.createDataFrame(head.combine_chunks(), stats_df.schema)


def records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary as dictionaries for JSON output. Raise if it has more than ``SMALL_TABLE_ROWS`` rows."""
    rows = summary_df.take(SMALL_TABLE_ROWS + 1)
    if len(rows) > SMALL_TABLE_ROWS:
        raise ValueError(
            f"A summary of {summary_df.columns} has more than {SMALL_TABLE_ROWS} rows"
        )
    return [row.asDict(recursive=True) for row in rows]


def fingerprint(table: DataFrame) -> list[int]:
    """Return the row count and an order-independent hash. Null flags are hashed too, as Spark's hashes skip nulls."""
    hash_inputs = [
        expr for name in table.columns for expr in (column(name), column(name).isNull())
    ]
    n_rows, hash_sum = table.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(28, 0)"))
    ).first()
    return [n_rows, int(hash_sum or 0) % 2**63]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-one join, and return both sides and the join keys.

    AQE measures skew by compressed size, so it misses millions of duplicates of one row. Duplicates differ
    only in location, so the salt is derived from the partition ID. Sampling affects load balance, never results.
    All hot keys are salted; the threshold limits them to a few per shuffle partition.
    """
    # Equal numbers of different types hash differently, so cast both sides to the key types of ``rows``.
    key_hash = xxhash64(
        *[column(name).try_cast(rows.schema[name].dataType) for name in by]
    )
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(PROBE_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    rows_per_task = sample_counts.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        rows.sparkSession
    )
    is_hot = col("count") >= greatest(
        lit(HOT_KEY_ROWS * PROBE_SHARE), HOT_TASK_SHARE * rows_per_task
    )
    hot_keys = sample_counts.where(is_hot).collect()
    if not hot_keys:
        return rows, lookup_df, list(by)
    n_salts = when(
        key_hash.isin([row.key for row in hot_keys]),
        get_shuffle_partitions(rows.sparkSession),
    ).otherwise(1)
    return (
        rows.withColumn(SALT, spark_partition_id() % n_salts),
        lookup_df.withColumn(SALT, explode(sequence(lit(0), n_salts - 1))),
        [*by, SALT],
    )


def join_group_statistics(
    rows: DataFrame, stats_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group statistics onto ``rows``, using null-safe key matching.

    The statistics are broadcast only if their actual row count is small enough. Otherwise this falls back to
    a shuffle join with salted hot keys.
    """
    stats_df = materialize_statistics(stats_df)
    has_null_key = not stats_df.where(
        count_true(column(name).isNull() for name in by) > 0
    ).isEmpty()
    equal = equal_null if has_null_key else operator.eq
    if stats_df.isLocal():
        stats_df = broadcast(stats_df)
    elif not rows.isStreaming:
        rows, stats_df, by = salt_hot_keys(rows, stats_df, by)
    key_aliases = {name: f"_key_{position}" for position, name in enumerate(by)}
    conditions = [
        equal(column(name), col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        stats_df.withColumnsRenamed(key_aliases), conditions or lit(True), how
    ).drop(*key_aliases.values())


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark jobs concurrently so short stages keep the cluster busy. Return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
