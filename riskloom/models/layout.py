"""Training data layout: the partition count and the row order within each partition.

MLlib samples split candidates per partition and stacks rows into blocks for neural networks, so the layout is
effectively a hyperparameter. It depends on the keys, seed and training row count, never on the cores or input files.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from riskloom.functions.columns import column, require_columns, shuffle_key
from riskloom.operators.splitting import SEED
from riskloom.runtime import checkpoint
from riskloom.spec import TableSpec

# Session config key that overrides the partition count heuristics below.
PARTITIONS_SETTING = "spark.riskloom.training.partitions"
BYTES_PER_INPUT = 32
UNIT_BYTES = 1 << 20
MAX_PARTITION_BYTES = 128 << 20
# Target rows per partition and minimum partition count when merging partitions for boosting.
BOOSTING_PARTITION_ROWS = 1 << 18
MIN_BOOSTING_PARTITIONS = 8
# The linear model also merges partitions on large datasets. Up to this count, Spark needs no intermediate aggregation.
MIN_LINEAR_PARTITIONS = 5
# Minimum and maximum rows per task for block-based training.
BINNED_PARTITION_ROWS = (1 << 15, 1 << 20)
# A tree level does so little work per row that a task needs this multiple of the rows to amortize its startup cost.
TREE_ROWS_FACTOR = 6

_ORDER = "_order"


def choose_partitions(spark: SparkSession, n_rows: int, spec: TableSpec) -> int:
    """Choose the training partition count, unless overridden in the session config.

    Each pass has a cost per partition and a cost per row of the largest partition, which balance at the square root
    of the data size. The result is rounded up to a power of two, so that small changes in row count rarely affect it,
    and increased if needed to cap the partition size.
    """
    size_bytes = BYTES_PER_INPUT * len(spec.features) * n_rows
    default_partitions = max(
        1 << isqrt(size_bytes // UNIT_BYTES).bit_length(),
        ceil(size_bytes / MAX_PARTITION_BYTES),
    )
    return int(spark.conf.get(PARTITIONS_SETTING, str(default_partitions)))


def choose_boosting_partitions(
    spark: SparkSession, n_rows: int, partitions: int
) -> int:
    """Choose the merged partition count for boosting, or keep ``partitions`` if the session config sets the count.

    Each tree level requires an all-to-all shuffle, while a row costs only a few additions. Boosting therefore needs
    much larger partitions than the other learners to amortize task overhead.
    """
    if spark.conf.get(PARTITIONS_SETTING, None):
        return partitions
    return min(
        partitions, max(MIN_BOOSTING_PARTITIONS, ceil(n_rows / BOOSTING_PARTITION_ROWS))
    )


def choose_linear_partitions(spark: SparkSession, n_rows: int, partitions: int) -> int:
    """Choose the linear model's task count per pass, or keep ``partitions`` if the session config sets the count.

    A row costs only one dot product, so at the layout's partition size, task startup takes longer than the computation.
    """
    if spark.conf.get(PARTITIONS_SETTING, None):
        return partitions
    return min(
        partitions, max(MIN_LINEAR_PARTITIONS, ceil(n_rows / BOOSTING_PARTITION_ROWS))
    )


def binned_partitions(
    spark: SparkSession, n_rows: int, concurrent_fits: int = 1, rows_factor: int = 1
) -> int:
    """Choose the partition count for block-based boosting, unless overridden in the session config.

    Its trees are independent of the layout, so this is the only partition count that depends on the cores: each pass
    runs in full task waves. Concurrent fits divide the cores between them, since extra tasks would only queue.
    """
    (min_rows, max_rows), cores = BINNED_PARTITION_ROWS, max(
        2, ceil(spark.sparkContext.defaultParallelism / concurrent_fits)
    )
    default_partitions = min(
        ceil(n_rows / (rows_factor * min_rows)),
        cores * ceil(n_rows / (cores * max_rows)),
    )
    return int(spark.conf.get(PARTITIONS_SETTING, str(default_partitions)))


def merge_partitions(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition into fewer, evenly sized partitions and checkpoint. The input layout determines the new layout."""
    indexed_df = rows.withColumn(_ORDER, monotonically_increasing_id())
    repartitioned_df = indexed_df.repartitionById(
        partitions, (col(_ORDER) % partitions).cast("int")
    )
    return checkpoint(repartitioned_df.sortWithinPartitions(_ORDER).drop(_ORDER))


def _repartition_by_key(
    rows: DataFrame, key: str, partitions: int, seed: int
) -> DataFrame:
    return rows.repartition(partitions, column(key)).withColumn(
        _ORDER, shuffle_key(column(key), seed, "training")
    )


def copartitioned_join(
    df: DataFrame, splits: DataFrame, spec: TableSpec, partitions: int, seed: int
) -> DataFrame:
    """Return the key, ``split``, ``y_true`` and features, reusing the join's shuffle for the training layout."""
    feature_cols = list(map(column, spec.features_of(df)))
    features_df = df.select(
        column(spec.id), column(spec.label).alias("y_true"), *feature_cols
    )
    assignments_df = splits.select(
        column(spec.id).try_cast(df.schema[spec.id].dataType).alias(spec.id), "split"
    )
    assignments_df = assignments_df.repartition(partitions, column(spec.id))
    joined_df = _repartition_by_key(features_df, spec.id, partitions, seed).join(
        assignments_df.hint("merge"), spec.id
    )
    if partitions == 1:
        # Spark may repartition a single-partition input for the join.
        joined_df = joined_df.coalesce(1)
    return joined_df.sortWithinPartitions(_ORDER).select(
        column(spec.id), "split", "y_true", *feature_cols
    )


@dataclass(frozen=True)
class LaidOut:
    """Labelled data checkpointed in its training layout, so that fitting and scoring only need to filter it."""

    rows: DataFrame
    partitions: int

    @classmethod
    def of(
        cls, rows: "DataFrame | LaidOut", spec: TableSpec, seed: int = SEED
    ) -> "LaidOut":
        """Partition, sort and checkpoint rows with a key, ``y_true`` and raw features, unless already ``LaidOut``."""
        if isinstance(rows, cls):
            return rows
        partitions = choose_partitions(rows.sparkSession, rows.count(), spec)
        sorted_df = (
            _repartition_by_key(rows, spec.id, partitions, seed)
            .sortWithinPartitions(_ORDER)
            .drop(_ORDER)
        )
        return cls(checkpoint(sorted_df), partitions)

    @classmethod
    def joined(
        cls,
        df: DataFrame,
        splits: DataFrame,
        spec: TableSpec,
        fitted: Sequence[str],
        scored: Sequence[str] = (),
        seed: int = SEED,
    ) -> "LaidOut":
        """Build the layout for the training (``fitted``) and ``scored`` splits with one scan and shuffle of ``df``."""
        spec.check(df)
        require_columns(splits, [spec.id, "split"], "The saved split")
        partitions = choose_partitions(
            df.sparkSession, splits.where(col("split").isin(*fitted)).count(), spec
        )
        selected_splits_df = splits.where(col("split").isin(*fitted, *scored))
        return cls(
            checkpoint(
                copartitioned_join(df, selected_splits_df, spec, partitions, seed)
            ),
            partitions,
        )

    def where(self, condition: Column) -> "LaidOut":
        return replace(self, rows=self.rows.where(condition))

    def split(self, *names: str) -> "LaidOut":
        return self.where(col("split").isin(*names))
