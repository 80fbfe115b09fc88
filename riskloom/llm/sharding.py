"""Partition documents into shards of roughly equal byte size, using the leaves of a k-d tree over their metadata.

Similar documents are co-located, so a job that filters by language, source or length range can prune most shards.
The tree is built level by level without shuffling rows: axis ranges and weighted medians come from aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil, inf
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    least,
    lit,
    log,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from riskloom.functions.columns import column, named
from riskloom.llm.skew import with_exclusive_prefix_sum
from riskloom.runtime import checkpoint, create_local_table
from riskloom.sources.folders import Folder

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# A coordinate stores the dimension value in its high bits and a tie-breaking row hash in its low bits, so a skewed
# value, such as a source or length shared by a third of the rows, can be split like any other range.
VALUE_BITS = 22
TIE_BITS = 40
# The tree is broadcast, and one pass of the median search returns at most max(HISTOGRAM_ROWS, 4 per node) rows.
MAX_SHARDS = 1 << 20
HISTOGRAM_ROWS = 1 << 15
MIN_CELLS = 4
POINTS_PER_TASK = 1_000_000


class Split(NamedTuple):
    """A node split: rows whose ``axis`` coordinate exceeds ``cut`` go to ``right``. A node's id is its first shard."""

    shard: int
    axis: int
    cut: int
    right: int


@dataclass
class _MedianSearch:
    """Search state for a node's weighted median: the candidate range and the bytes still to assign to the left child."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: float

    def narrow(self, buckets: Sequence[dict]) -> int | None:
        """Narrow the range to the bucket containing the median. Once it is a single point, return the nearer threshold."""
        for bucket in buckets:
            if bucket["size"] >= self.wanted or bucket is buckets[-1]:
                break
            self.wanted -= bucket["size"]
        self.low, self.high = bucket["low"], bucket["high"]
        if self.low < self.high:
            return None
        return self.low if 2 * self.wanted >= bucket["size"] else self.low - 1


def stored_size() -> Column:
    """Estimate a document's size in bytes as its UTF-8 text length plus a fixed row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def _join_node_values(
    points: DataFrame, nodes: Sequence[dict], columns: str
) -> DataFrame:
    """Broadcast-join per-node values (at most ``MAX_SHARDS`` rows) onto points. A single node skips the join."""
    nodes_df = create_local_table(points.sparkSession, nodes, f"shard int, {columns}")
    if len(nodes) != 1:
        return points.join(broadcast(nodes_df), "shard", "left")
    in_node = col("shard") == nodes[0]["shard"]
    return points.withColumns(
        {
            name: when(in_node, nodes[0][name]).cast(dtype)
            for name, dtype in nodes_df.dtypes[1:]
        }
    )


def _apply_splits(points: DataFrame, splits: Sequence[Split]) -> DataFrame:
    child_shard = when(col("point")[col("axis")] > col("cut"), col("right")).otherwise(
        col("shard")
    )
    joined_df = _join_node_values(
        points, [split._asdict() for split in splits], "axis int, cut long, right int"
    )
    return joined_df.withColumn("shard", child_shard).select(*points.columns)


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree: the expression that maps a row to its coordinates, and the splits at each level."""

    point: Column
    levels: Sequence[Sequence[Split]]
    n_shards: int

    def assign(self, documents: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with its ``size`` and ``shard``. Handles unseen rows; no shuffle."""
        root_columns = {
            "document": struct("*"),
            "size": stored_size(),
            "point": self.point,
            "shard": lit(0),
        }
        points = documents.select(*named(root_columns))
        for splits in self.levels:
            points = _apply_splits(points, splits)
        return points.drop("point")


def _encode_dimensions(
    documents: DataFrame, dimensions: Sequence[str | Column]
) -> list[Column]:
    """Encode each dimension as a finite double or null. Categorical values are hashed."""
    encoded_dims = []
    for dimension in dimensions:
        value = column(dimension) if isinstance(dimension, str) else dimension
        is_numeric = isinstance(documents.select(value).schema[0].dataType, NumericType)
        numeric_value = (value if is_numeric else xxhash64(value)).cast("double")
        encoded_dims.append(when(F.abs(numeric_value) < inf, numeric_value))
    return encoded_dims


def _scale_coordinates(
    encoded_dims: Sequence[Column],
    lows: Sequence[float | None],
    highs: Sequence[float | None],
) -> Column:
    """Min-max scale every dimension to the same coordinate range. Nulls map to the minimum."""
    tiebreaker = shiftrightunsigned(xxhash64("doc_id", stored_size()), 64 - TIE_BITS)
    coordinates = []
    for value, low, high in zip(encoded_dims, lows, highs):
        scaled = lit(0.0) if low == high else (value - low) / (high - low)
        scaled = least(greatest(scaled, lit(0.0)), lit(1.0))
        coordinates.append(
            shiftleft((scaled * ((1 << VALUE_BITS) - 1)).cast("long"), TIE_BITS)
            + tiebreaker
        )
    return array(*coordinates)


def _weighted_medians(
    points: DataFrame, searches: dict[int, _MedianSearch]
) -> dict[int, int]:
    """Find each node's exact split threshold. Each pass sums bytes by bucket, then narrows to one bucket per node."""
    thresholds: dict[int, int] = {}
    while pending_searches := [
        search for shard, search in searches.items() if shard not in thresholds
    ]:
        n_buckets = max(MIN_CELLS, HISTOGRAM_ROWS // len(pending_searches))
        coordinate = col("point")[col("axis")]
        # Use integer division for bucketing, because coordinates exceed the precision of a double.
        bucket_width = (
            call_function("div", col("high") - col("low"), lit(n_buckets)) + 1
        )
        histogram = (
            _join_node_values(
                points,
                list(map(vars, pending_searches)),
                "axis int, low long, high long",
            )
            .where(coordinate.between(col("low"), col("high")))
            .groupBy(
                "shard",
                call_function("div", coordinate - col("low"), bucket_width).alias(
                    "cell"
                ),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min(coordinate).alias("low"),
                F.max(coordinate).alias("high"),
            )
        )
        sorted_buckets = sorted(
            histogram.toArrow().to_pylist(), key=itemgetter("shard", "cell")
        )
        for shard, node_buckets in groupby(sorted_buckets, itemgetter("shard")):
            if (threshold := searches[shard].narrow(list(node_buckets))) is not None:
                thresholds[shard] = threshold
    return thresholds


def _split_level(
    points: DataFrame, leaf_counts: dict[int, int], n_axes: int
) -> list[Split]:
    """Split each multi-shard node along its widest axis, dividing bytes in proportion to each child's shard count."""
    bounds = [
        array(*[agg_fn(col("point")[axis]) for axis in range(n_axes)])
        for agg_fn in (F.min, F.max)
    ]
    searches = {}
    for shard, size, lows, highs in (
        points.groupBy("shard").agg(F.sum("size"), *bounds).collect()
    ):
        if leaf_counts[shard] > 1:
            widths = [high - low for low, high in zip(lows, highs)]
            axis = widths.index(max(widths))
            searches[shard] = _MedianSearch(
                shard,
                axis,
                lows[axis],
                highs[axis],
                size * (leaf_counts[shard] // 2) / leaf_counts[shard],
            )
    thresholds = _weighted_medians(points, searches)
    return [
        Split(shard, search.axis, thresholds[shard], shard + leaf_counts[shard] // 2)
        for shard, search in searches.items()
    ]


def fit_kd_tree(
    documents: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> KdTree:
    """Fit a k-d tree, splitting at weighted medians until leaves reach ``target_bytes`` or the size ``n_shards`` implies.

    Each split is within half a document of its target size. Null dimensions map to the minimum or form their own
    category, and null text is sized as an empty string. Rows with the same id, size and dimensions map to the same
    point and shard. If the input is empty or has fewer rows than shards, some shards stay empty.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or n_shards"
        )
    encoded_dims = _encode_dimensions(documents, dimensions)
    bounds = [array(*map(agg_fn, encoded_dims)) for agg_fn in (F.min, F.max)]
    n_rows, total_bytes, lows, highs = documents.agg(
        count("*"), F.sum(stored_size()), *bounds
    ).first()
    n_shards = ceil((total_bytes or 1) / target_bytes) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")

    point = _scale_coordinates(encoded_dims, lows, highs)
    points = documents.select(
        lit(0).alias("shard"), stored_size().alias("size"), point.alias("point")
    )
    # Points are much smaller than documents, so they need far fewer partitions.
    n_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / POINTS_PER_TASK),
    )
    leaf_counts, levels = {0: n_shards}, []
    for _ in range((n_shards - 1).bit_length()):
        points = checkpoint(points).coalesce(n_partitions)
        levels.append(_split_level(points, leaf_counts, len(encoded_dims)))
        for shard, _, _, right in levels[-1]:
            leaf_counts[right], leaf_counts[shard] = (
                shard + leaf_counts[shard] - right,
                right - shard,
            )
        points = _apply_splits(points, levels[-1])
    return KdTree(point, levels, n_shards)


def with_shard_row_numbers(sharded_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based row number, ``slot``, within each ``shard`` without moving the whole shard into one partition."""
    return with_exclusive_prefix_sum(
        checkpoint(sharded_df), "slot", lit(1), order_by, by=["shard"]
    )


def write_shards(
    documents: DataFrame, tree: KdTree, out: Folder, shard_column: str = "shard"
) -> Folder:
    """Write all document columns as Parquet to a new version of ``out``, partitioned by shard.

    Raises ``ValueError`` if ``shard_column`` already exists. Empty input produces a version with no data files.
    """
    if shard_column.lower() in map(str.lower, documents.columns):
        raise ValueError(
            f"The documents have a column {shard_column!r} already; choose another shard_column"
        )
    columns = [col("document")[name].alias(name) for name in documents.columns]
    sharded_df = tree.assign(documents).select(
        *columns, col("shard").alias(shard_column)
    )
    with out.new_version() as version:
        sharded_df.hint("rebalance", shard_column).write.partitionBy(
            shard_column
        ).parquet(f"{version.path}/shards")
    return version


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and row number across 40 size-balanced shards, split by language, source and length.

    Texts are not deduplicated. Adding a shard requires refitting the k-d tree, so ``grown_shard`` is null.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tree = fit_kd_tree(
        documents, ["lang", "source", log(stored_size())], n_shards=SHARDS
    )
    checksum = crc32(coalesce("document.text", lit("")).cast("binary")).alias(
        "text_crc32"
    )
    sharded_df = tree.assign(documents).select(
        "document.doc_id", "size", checksum, lit("bytes").alias("law"), "shard"
    )
    return with_shard_row_numbers(
        sharded_df, ["doc_id", "size", "text_crc32"]
    ).withColumn("grown_shard", lit(None).cast("int"))
