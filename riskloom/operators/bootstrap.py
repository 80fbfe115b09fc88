"""Compute exact average precision over hundreds of bootstrap resamples without duplicating rows.

Each resample assigns every key a Poisson(1) weight derived from a hash of the key, so groups that share keys get
paired resamples regardless of partitioning. Scores are split into buckets of bounded size. The first pass sums the
weights per bucket, a window over those sums gives the cumulative totals of all higher-scoring buckets, and the
second pass sums the precision values within each bucket.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, pmod, when
from pyspark.sql.types import StructType

from riskloom.functions.columns import array_literal, column, shuffle_key
from riskloom.functions.scores import has_score_and_label, safe_divide
from riskloom.operators.running_totals import with_range_number
from riskloom.runtime import checkpoint

# Pickle this module's functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 2_000_000
WEIGHTS_AT_ONCE = 1 << 17
DRAW_BITS = 16


def resample_weights(hashes: np.ndarray, resamples: int) -> Iterator[np.ndarray]:
    """Yield batches of Poisson weights per 64-bit hash for resamples 0 to ``resamples``. Resample 0 is all ones."""
    cdf = np.cumsum([exp(-1) / factorial(weight) for weight in range(12)])
    poisson_lookup = np.repeat(
        np.arange(len(cdf)), np.diff(np.rint(cdf * 2**DRAW_BITS).astype(int), prepend=0)
    )
    batch_size = ceil(WEIGHTS_AT_ONCE / len(hashes))
    for start in range(0, resamples + 1, batch_size):
        resample_ids = np.arange(
            start, min(start + batch_size, resamples + 1), dtype=np.uint64
        )
        # The increment, shifts and multipliers come from the SplitMix64 generator.
        bits = hashes.view(np.uint64) + resample_ids[:, None] * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        weights = poisson_lookup[(bits >> (64 - DRAW_BITS)).view(np.int64)]
        weights[resample_ids == 0] = 1
        yield weights


def _with_salted_buckets(rows: DataFrame) -> DataFrame:
    """Add an ascending score bucket (``place``) and a ``salt`` so that no (bucket, salt) group is heavily skewed.

    A very frequent score always becomes a bucket edge. Each edge gets its own even-numbered bucket, which can be
    salted because row order within it does not matter. Scores between two edges go to the odd bucket in between.
    """
    n_ranges = ceil((rows.count() + 1) / ROWS_PER_RANGE)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    edge_counts = Counter(
        [
            0.0,
            *(
                rows.approxQuantile("y_prob", quantiles, 0.25 / n_ranges)
                if quantiles
                else []
            ),
        ]
    )
    edges, salt_counts = zip(*sorted(edge_counts.items()))
    edge, n_salts = (
        get(array_literal(values), col("range_no") - 1)
        for values in (edges, salt_counts)
    )
    is_edge = col("y_prob").eqNullSafe(edge)
    bucket_cols = {
        "place": 2 * col("range_no") + when(is_edge, 0).otherwise(1),
        "salt": when(is_edge, pmod("draw", n_salts)).otherwise(0),
    }
    return (
        with_range_number(rows, "y_prob", edges)
        .withColumns(bucket_cols)
        .drop("range_no")
    )


def resampled_average_precision(
    df: DataFrame, by: Sequence[str], key: str, resamples: int, seed: int
) -> DataFrame:
    """Compute ``pr_auc`` per group and ``resample``. Resample 0 is the original data; the rest are bootstrapped.

    Rows without a score or label are skipped. A resample with no positives scores 0. Groups with identical keys,
    labels and scores get identical results.
    """
    key_hash = shuffle_key(column(key), seed, "bootstrap").alias("draw")
    bucketed = _with_salted_buckets(
        checkpoint(
            df.where(has_score_and_label()).select(*by, "y_true", "y_prob", key_hash)
        )
    )
    bucket_keys = [*by, "place"]

    def build_schema(columns_ddl: str) -> StructType:
        value_fields = StructType.fromDDL(f"resample long, {columns_ddl}")
        return StructType(
            [*bucketed.select(*bucket_keys).schema.toNullable(), *value_fields]
        )

    def build_resample_table(bucket: pa.Table, **values: np.ndarray) -> pa.Table:
        key_cols = {
            name: pa.repeat(bucket[name][0], resamples + 1) for name in bucket_keys
        }
        return pa.table({**key_cols, "resample": np.arange(resamples + 1), **values})

    def sum_weights(bucket: pa.Table) -> pa.Table:
        labels = bucket["y_true"].to_numpy()
        sums = [
            (batch @ labels, batch.sum(axis=1))
            for batch in resample_weights(bucket["draw"].to_numpy(), resamples)
        ]
        positives, weight = np.concatenate(sums, axis=1)
        return build_resample_table(bucket, positives=positives, weight=weight)

    def sum_precisions(bucket: pa.Table, offsets: pa.Table) -> pa.Table:
        bucket, offsets = bucket.sort_by([("y_prob", "descending")]), offsets.sort_by(
            "resample"
        )
        labels = bucket["y_true"].to_numpy()
        tie_ends = np.flatnonzero(np.diff(bucket["y_prob"], append=-np.inf))
        tp_offset, flagged_offset = (
            offsets[name].to_numpy()[:, None] for name in ("tp", "flagged")
        )
        sums: list[float] = []
        for weights in resample_weights(bucket["draw"].to_numpy(), resamples):
            batch_slice = slice(len(sums), len(sums) + len(weights))
            tp, flagged = (
                np.cumsum(counts, axis=1)[:, tie_ends]
                for counts in (weights * labels, weights)
            )
            precision = (tp + tp_offset[batch_slice]) / np.maximum(
                flagged + flagged_offset[batch_slice], 1
            )
            sums += (np.diff(tp, axis=1, prepend=0) * precision).sum(axis=1).tolist()
        return build_resample_table(bucket, precisions=np.array(sums))

    salted = bucketed.groupBy(*bucket_keys, "salt").applyInArrow(
        sum_weights, build_schema("positives long, weight long")
    )
    totals = salted.groupBy(*bucket_keys, "resample").agg(
        *[F.sum(name).alias(name) for name in ("positives", "weight")]
    )
    window = Window.partitionBy(*by, "resample").orderBy(desc("place"))
    positives = col("positives")
    weight = col("weight")
    is_interval = col("place") % 2 == 1
    offset_cols = {
        "tp": F.sum(positives).over(window) - positives,
        "flagged": F.sum(weight).over(window) - weight,
    }
    totals = checkpoint(totals.withColumns(offset_cols))

    cogrouped = (
        bucketed.where(is_interval)
        .groupBy(*bucket_keys)
        .cogroup(totals.where(is_interval).groupBy(*bucket_keys))
    )
    interval_sums = cogrouped.applyInArrow(
        sum_precisions, build_schema("precisions double")
    )
    edge_sum = when(
        ~is_interval,
        positives * safe_divide(col("tp") + positives, col("flagged") + weight),
    )
    partial_sums = totals.withColumn("precisions", edge_sum).unionByName(
        interval_sums, allowMissingColumns=True
    )
    # Sum as decimals so the result does not depend on the order of addition.
    precision_sum = F.sum(col("precisions").cast("decimal(38, 18)")).cast("double")
    return partial_sums.groupBy(*by, "resample").agg(
        safe_divide(precision_sum, F.sum(positives)).alias("pr_auc")
    )
