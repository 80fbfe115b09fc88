"""Approximate nearest neighbour search by inner product using shifted Hilbert curves.

Each curve defines a sort order for the vectors, which is range-partitioned into blocks. A query scores the window of
vectors around its position on each curve, and the per-window top-k results are merged. A curve separates nearby vectors
where it crosses an axis midpoint, so a query may also score the windows around its nearest mirror images across those
midpoints (based on the multi-probe search of Lv et al., 2007). Only a few curves are searched per pass, which bounds
the number of copies of the vectors on executor disks.

The size and number of windows are tuned on the data: a sample of queries is answered by brute force, and the cheapest
configuration that reaches the target recall on that sample is used. Clustered vectors need one narrow window per
curve. For unstructured vectors the windows must cover a large fraction of the data, as with any index.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    hypot,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.arrays import expand_ranges, run_starts, mix_hash64
from riskloom.llm.skew import with_exclusive_prefix_sum
from riskloom.runtime import join_group_statistics, checkpoint, create_local_table

# Keys must be exactly representable as doubles. Bits unused by the Hilbert index break ties within a grid cell.
KEY_BITS = 52
# Queries are mirrored across any subset of this many leading axes, which determine a key's most significant bits.
MIRRORED_AXES = 8
# Fixed cost per window, measured in vectors, used when choosing the number of windows.
WINDOW_OVERHEAD = 128

NEIGHBOURS = 20
QUERY_SPACING = 20
QUERIES_AT_ONCE = 128
VECTORS_AT_ONCE = 4096
CANDIDATES_AT_ONCE = 1 << 18
# To limit skew, a block gets another replica whenever its queries per replica exceed this multiple of the block size.
VISITORS_PER_ROW = 4
_WORK = ("curve", "block", "copy")
_SCORED = "query_id long, vec_id long, score double"


# Shifted Hilbert curves over random projections


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit grid coordinates (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class Curves:
    """Hilbert curve orderings that place a query near the vectors that have a large inner product with it.

    Vectors are scaled by the maximum norm and mapped onto the unit sphere with an extra dimension, and queries are
    normalised. This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    longest: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray
    bits: int

    @staticmethod
    def _on_sphere(
        vectors: np.ndarray, max_norm: float, is_query: np.ndarray
    ) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        scale = np.maximum(np.where(is_query, norms, max_norm), np.finfo(float).tiny)
        return np.column_stack(
            [vectors / scale[:, None], np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_norm: float,
        count: int,
        axes: int,
        bits: int,
        seed: int,
    ) -> "Curves":
        """Generate random orthogonal projections and shifts, scaling the axes to spread the sample over the grid."""
        rng = np.random.default_rng(seed)
        points = cls._on_sphere(sample, max_norm, np.zeros(len(sample), bool))
        u, _, vh = np.linalg.svd(
            rng.standard_normal((points.shape[1], count * axes)), full_matrices=False
        )
        directions = u @ vh
        directions /= np.maximum((points @ directions).std(axis=0), 1e-9)
        projections = np.stack(np.hsplit(directions, count))
        shifts = rng.random((count, axes))
        return cls(max_norm, points.mean(axis=0), projections, shifts, bits)

    def keys(
        self, vectors: np.ndarray, ids: np.ndarray, is_query: np.ndarray, mirrors: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each curve, yield the row index, mirror index and sort key of every vector and query mirror image.

        Mirror 0 is the original point, and the rest are ordered by increasing distance from it.
        """
        points = self._on_sphere(vectors, self.longest, is_query) - self.centre
        axes = self.shifts.shape[1]
        axis_masks = (
            np.arange(1 << min(axes, MIRRORED_AXES))[:, None] >> np.arange(axes) & 1
        )
        counts = np.where(is_query, min(mirrors, len(axis_masks)), 1)
        row_idx = np.repeat(np.arange(len(ids)), counts)
        mirror_idx = expand_ranges(np.zeros_like(counts), counts)
        grid_size = 1 << self.bits
        tie_bits = KEY_BITS - self.bits * axes
        tiebreakers = mix_hash64(ids[row_idx].view(np.uint64)).view(np.int64) & (
            (1 << tie_bits) - 1
        )
        for projection, shift in zip(self.projections, self.shifts):
            # Points span 80% of each axis, leaving 20% for the random shift.
            coords = np.nan_to_num(
                0.4 * (1 + np.tanh(0.8 * points @ projection)) + 0.2 * shift
            )
            nearest_mirrors = np.argsort(
                np.abs(coords[is_query] - 0.5) @ axis_masks.T, kind="stable"
            )[:, :mirrors]
            cells = (coords[row_idx] * grid_size).astype(np.int64)
            cells[is_query[row_idx]] ^= axis_masks[nearest_mirrors.ravel()] * (
                grid_size - 1
            )
            yield row_idx, mirror_idx, hilbert_index(
                cells, self.bits
            ) << tie_bits | tiebreakers


# Nearest neighbour search


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for ``curves`` orderings over ``axes`` projected axes of ``bits`` bits, in blocks of ``block_rows``.

    A query has at most ``mirrors`` windows per curve, including the unmirrored one. At most ``sample_rows`` vectors are
    used to scale the axes, and at most ``probe_queries`` queries to tune the windows. ``curves_at_once`` trades disk
    space against the number of passes and does not affect the result.
    """

    curves: int = 8
    axes: int = 8
    bits: int = 5
    mirrors: int = 16
    block_rows: int = 4096
    target_recall: float = 0.96
    sample_rows: int = 2048
    probe_queries: int = 256
    seed: int = 0
    curves_at_once: int = 2

    def __post_init__(self) -> None:
        if self.axes * self.bits > KEY_BITS or not 0 < self.target_recall <= 1:
            raise ValueError(
                f"axes * bits may be at most {KEY_BITS}, and target_recall lies in (0, 1]"
            )
        if min(self.mirrors, self.curves_at_once) < 1:
            raise ValueError(
                "A query needs at least one window on each curve, and a pass at least one curve"
            )


def get_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Drop null ids and null, zero or non-finite vectors, then deduplicate by id.

    If an id has several vectors, the lexicographically smallest is retained.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < inf, lit(False))
    )
    valid_df = embeddings_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    dedup_window = Window.partitionBy("vec_id").orderBy("embedding")
    vectors_df = valid_df.select(col("vec_id").cast("long"), "embedding")
    return (
        vectors_df.withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .drop("place")
    )


def _checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and immediately release its upstream shuffle dependencies."""
    checkpointed_df, rdd = checkpoint(df), df.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves the entire lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies()
    return checkpointed_df


def _to_matrix(
    rows: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a float64 matrix of the vectors, zero-padded to ``width``."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((rows.num_rows, width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return rows["vec_id"].to_numpy(), matrix


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    mask: np.ndarray | bool,
) -> pa.RecordBatch:
    """Return each query's top ``k`` vectors among those selected by ``mask``.

    Candidates are shortlisted with a matrix product, then rescored with a fixed summation order so that a pair gets
    the same score in every batch.
    """
    mask = mask & (query_ids[:, None] != ids)
    approx_scores = np.where(mask, queries @ vectors.T, -inf)
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(queries), -inf)
    )
    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    query_idx, vector_idx = np.nonzero(
        mask & (approx_scores >= (threshold - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for axis in range(queries.shape[1]):
        scores += queries[query_idx, axis] * vectors[vector_idx, axis]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _merged(
    candidates: Iterable[pa.RecordBatch], k: int, limit: int = CANDIDATES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Merge a task's per-window candidates into the top ``k`` per query.

    The buffer is compacted when it exceeds ``limit`` rows, and flushed if it is still more than half full.
    """

    def select_top_k(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        query_ids, ids, scores = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        order = np.lexsort((ids, -scores, query_ids))
        distinct = order[
            np.union1d(run_starts(query_ids[order]), run_starts(ids[order]))
        ]
        top_k = distinct[
            np.arange(len(distinct))
            - np.searchsorted(query_ids[distinct], query_ids[distinct])
            < k
        ]
        return pa.record_batch(
            {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
        )

    buffer, buffered_rows = [], 0
    for batch in candidates:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows > limit:
            buffer = [select_top_k(buffer)]
            if buffer[0].num_rows > limit // 2:
                yield buffer.pop()
            buffered_rows = sum(map(len, buffer))
    if buffer:
        yield select_top_k(buffer)


def _merge_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _brute_force_search(
    vectors_df: DataFrame, probe_queries: pa.Table, width: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded number of queries in one pass over the vectors."""
    query_ids, queries = _to_matrix(probe_queries, width)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                yield _find_top_k(
                    query_ids,
                    queries,
                    *_to_matrix(batch.slice(start, VECTORS_AT_ONCE), width),
                    k,
                    True,
                )

    return _merge_top_k(vectors_df.mapInArrow(score_partition, _SCORED), k)


def _compute_curve_positions(
    rows: DataFrame, curves: Curves, width: int, mirrors: int
) -> DataFrame:
    """Compute the position (number of preceding vectors) of every vector and query ``mirror`` on each curve."""

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _to_matrix(batch, width)
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for curve, (row_idx, mirror_idx, keys) in enumerate(
                curves.keys(vectors, ids, is_query, mirrors)
            ):
                key_columns = {
                    "mirror": mirror_idx,
                    "curve": np.full(len(row_idx), curve),
                    "key": keys,
                }
                yield pa.record_batch(
                    {
                        "vec_id": ids[row_idx],
                        "is_query": is_query[row_idx],
                        **key_columns,
                    }
                )

    keys_df = checkpoint(
        rows.mapInArrow(
            compute_keys,
            "vec_id long, is_query boolean, mirror long, curve long, key long",
        )
    )
    is_vector = (~col("is_query")).cast("long")
    positions_df = with_exclusive_prefix_sum(
        keys_df, "position", is_vector, ["key", "vec_id", "is_query"], ["curve"]
    )
    return _checkpoint_and_clean_shuffles(positions_df.drop("key"))


def _choose_windows(
    ground_truth_df: DataFrame,
    positions_df: DataFrame,
    k: int,
    settings: CurveSearchConfig,
) -> tuple[int, int]:
    """Return the mirror count and window radius that reach the target recall at the lowest scan cost."""
    # Both broadcast sides and the collected gaps have at most probe_queries * k rows per curve.
    neighbours_df = ground_truth_df.groupBy("query_id").agg(
        collect_list("vec_id").alias("neighbours")
    )
    pairs_df = (
        positions_df.where(col("is_query"))
        .withColumnRenamed("vec_id", "query_id")
        .join(broadcast(neighbours_df), "query_id")
        .groupBy("query_id", "neighbours", "curve")
        .agg(
            collect_list(struct("mirror", col("position").alias("own"))).alias("images")
        )
        .select("query_id", explode("neighbours").alias("vec_id"), "curve", "images")
    )
    mirror_counts = sorted(
        {
            min(1 << power, settings.mirrors)
            for power in range(settings.mirrors.bit_length() + 1)
        }
    )
    gap = F.abs(col("position") - col("own"))
    min_gaps_df = (
        positions_df.where(~col("is_query"))
        .join(broadcast(pairs_df), ["vec_id", "curve"])
        .select("query_id", "vec_id", "position", inline("images"))
        .groupBy("query_id", "vec_id")
        .agg(
            array(
                *[F.min(when(col("mirror") < count, gap)) for count in mirror_counts]
            ).alias("gaps")
        )
    )
    gaps = np.sort(
        [row.gaps for row in min_gaps_df.collect()] or [[0] * len(mirror_counts)],
        axis=0,
    )
    radii = np.maximum(
        gaps[ceil(settings.target_recall * len(gaps)) - 1], k + 1
    ).tolist()
    return min(
        zip(mirror_counts, radii),
        key=lambda choice: choice[0] * (2 * choice[1] + WINDOW_OVERHEAD),
    )


def _iter_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, batch) pairs for bounded runs of rows with the same (curve, block, copy, is_query) key."""
    for batch in batches:
        keys = [
            batch[name].to_numpy(zero_copy_only=False) for name in (*_WORK, "is_query")
        ]
        boundaries = np.unique(
            np.concatenate(
                [range(0, batch.num_rows, VECTORS_AT_ONCE), *map(run_starts, keys)]
            )
        )
        for start, stop in pairwise([*boundaries, batch.num_rows]):
            yield tuple(values[start] for values in keys), batch.slice(
                start, stop - start
            )


def _with_curve_positions(rows: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Add each vector's and query's positions as ``places``, sorted by curve, to avoid a join in every pass."""
    sorted_positions = sort_array(collect_list(struct("curve", "position")))["position"]
    position_lists_df = positions_df.groupBy("vec_id", "is_query").agg(
        sorted_positions.alias("places")
    )
    return _checkpoint_and_clean_shuffles(
        rows.join(position_lists_df, ["vec_id", "is_query"])
    )


def _assign_to_blocks(
    positioned_df: DataFrame, window: int, settings: CurveSearchConfig
) -> DataFrame:
    """Assign each vector to all replicas of its block, and each query to one replica of each block its windows overlap.

    ``places`` is filtered to the positions relevant to the block.
    """
    block_rows = settings.block_rows
    radius = when(col("is_query"), window).otherwise(0)

    def get_block_range(position: Column) -> tuple[Column, Column]:
        return floor(greatest(position - radius, lit(0)) / block_rows), floor(
            (position + radius) / block_rows
        )

    positions_per_curve = (size("places") / settings.curves).cast("int")
    overlapping_blocks = flatten(
        transform("places", lambda position: sequence(*get_block_range(position)))
    )
    assignments_df = (
        positioned_df.withColumn(
            "curve", explode(sequence(lit(0), lit(settings.curves - 1)))
        )
        .withColumn(
            "places",
            F.slice(
                "places", col("curve") * positions_per_curve + 1, positions_per_curve
            ),
        )
        .withColumn("block", explode(array_distinct(overlapping_blocks)))
        .withColumn(
            "places",
            F.filter(
                "places",
                lambda position: col("block").between(*get_block_range(position)),
            ),
        )
    )
    required_replicas = F.ceil(
        count_if("is_query") / (VISITORS_PER_ROW * block_rows)
    ).alias("copies")
    hot_blocks_df = (
        assignments_df.groupBy("curve", "block")
        .agg(required_replicas)
        .where(col("copies") > 1)
    )
    num_replicas = coalesce("copies", lit(1))
    hashed_replica = array(pmod(xxhash64("vec_id"), num_replicas))
    all_replicas = sequence(lit(0), num_replicas - 1)
    replica = explode(when(col("is_query"), hashed_replica).otherwise(all_replicas))
    return (
        join_group_statistics(assignments_df, hot_blocks_df, ["curve", "block"], "left")
        .withColumn("copy", replica)
        .drop("copies")
    )


def _search_windows(
    visits: DataFrame, window: int, block_rows: int, width: int, k: int
) -> DataFrame:
    """Score each query's windows. A task loads one block at a time and streams the queries assigned to it."""

    def search_block(
        query_batch: pa.RecordBatch,
        block_start: int,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        (query_ids, queries), positions = (
            _to_matrix(query_batch, width),
            pc.list_flatten(query_batch["places"]).to_numpy() - block_start,
        )
        window_to_query = np.repeat(
            np.arange(len(query_ids)),
            pc.list_value_length(query_batch["places"]).to_numpy(),
        )
        for window_idx in np.array_split(
            np.argsort(positions), ceil(len(positions) / QUERIES_AT_ONCE)
        ):
            centres = positions[window_idx]
            query_idx = window_to_query[window_idx]
            vector_idx = np.arange(
                max(centres[0] - window, 0), min(centres[-1] + window + 1, len(ids))
            )
            in_window = abs(vector_idx - centres[:, None]) <= window
            yield _find_top_k(
                query_ids[query_idx],
                queries[query_idx],
                ids[vector_idx],
                vectors[vector_idx],
                k,
                in_window,
            )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (curve, block, replica, is_query), group in groupby(
            _iter_block_batches(batches), itemgetter(0)
        ):
            if not is_query:
                loaded_key = (curve, block, replica)
                block_data = _to_matrix(
                    pa.Table.from_batches(rows for _, rows in group), width
                )
            elif (curve, block, replica) == loaded_key:
                for _, rows in group:
                    yield from search_block(rows, block * block_rows, *block_data)

    sorted_df = visits.repartitionByRange(*_WORK).sortWithinPartitions(
        *_WORK, "is_query", get("places", 0)
    )
    return sorted_df.mapInArrow(
        lambda batches: _merged(search_partition(batches), k), _SCORED
    )


def nearest_neighbours(
    embeddings_df: DataFrame,
    queries_df: DataFrame,
    k: int = NEIGHBOURS,
    settings: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Both inputs need ``vec_id`` and ``embedding``
    and are filtered by :func:`get_valid_vectors`. A query never matches its own id, ties go to the smaller id, and all
    candidates are returned if there are ``k`` or fewer. Among identical vectors only the ``k + 1`` smallest ids are
    searched, as the rest could never be returned. Other columns are ignored regardless of their names. If either input
    is empty, so is the result.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors_df = _checkpoint_and_clean_shuffles(
        get_valid_vectors(embeddings_df)
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .drop("copy")
    )
    queries_df = checkpoint(get_valid_vectors(queries_df))
    sample = (
        vectors_df.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(settings.sample_rows)
        .toArrow()
    )
    probe_queries = (
        queries_df.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(settings.probe_queries)
        .toArrow()
    )
    top_k_df = _merge_top_k(
        create_local_table(embeddings_df.sparkSession, [], _SCORED), k
    )
    if not (sample.num_rows and probe_queries.num_rows):
        return top_k_df

    combined_df = vectors_df.withColumn("is_query", lit(False)).unionByName(
        queries_df.withColumn("is_query", lit(True))
    )
    norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
    width, max_norm = combined_df.agg(
        F.max(size("embedding")), F.max(when(~col("is_query"), norm))
    ).first()
    _, sample_vectors = _to_matrix(sample, width)
    curves = Curves.fit(
        sample_vectors,
        max_norm,
        settings.curves,
        settings.axes,
        settings.bits,
        settings.seed,
    )
    positions_df = _compute_curve_positions(
        combined_df, curves, width, settings.mirrors
    )
    mirrors, radius = _choose_windows(
        _brute_force_search(vectors_df, probe_queries, width, k),
        positions_df,
        k,
        settings,
    )
    assignments_df = _assign_to_blocks(
        _with_curve_positions(combined_df, positions_df.where(col("mirror") < mirrors)),
        radius,
        settings,
    )
    for first_curve in range(0, settings.curves, settings.curves_at_once):
        pass_df = assignments_df.where(
            col("curve").between(first_curve, first_curve + settings.curves_at_once - 1)
        )
        candidates_df = _search_windows(pass_df, radius, settings.block_rows, width, k)
        top_k_df = _checkpoint_and_clean_shuffles(
            _merge_top_k(candidates_df.unionByName(top_k_df.drop("rank")), k)
        )
    return top_k_df


def measure_recall(
    results_df: DataFrame,
    embeddings_df: DataFrame,
    queries_df: DataFrame,
    k: int = NEIGHBOURS,
    limit: int = 1000,
) -> float:
    """Compute recall@k against brute-force ground truth for at most ``limit`` queries.

    Queries are sampled in descending hash order to minimise overlap with those used to tune the search windows.
    """
    vectors_df = get_valid_vectors(embeddings_df)
    queries_df = get_valid_vectors(queries_df)
    probe_queries = (
        queries_df.orderBy(desc(xxhash64("vec_id")), "vec_id").limit(limit).toArrow()
    )
    width = (
        vectors_df.unionByName(queries_df).agg(F.max(size("embedding"))).first()[0] or 0
    )
    ground_truth_df = checkpoint(
        _brute_force_search(vectors_df, probe_queries, width, k)
    )
    return 1 - ground_truth_df.join(
        results_df, ["query_id", "vec_id"], "left_anti"
    ).count() / max(ground_truth_df.count(), 1)


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings_df,
        embeddings_df.where(col("vec_id") % QUERY_SPACING == 0),
        NEIGHBOURS,
    )
