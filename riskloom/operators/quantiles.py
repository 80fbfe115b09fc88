"""Compute per-group quantiles of the ``value`` column without collecting a group into a single task.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module instead
counts values in coarse buckets to locate the bucket containing each target rank, then refines only those
buckets until each holds a single distinct value. Only counts are shuffled. Two passes suffice for groups of
up to about a hundred million values, and each additional pass supports groups thousands of times larger.

An optional ``copies`` column acts as a frequency weight: each row represents that many equal values.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    call_function,
    col,
    count,
    exists,
    lit,
    percentile_approx,
    when,
    width_bucket,
)

from riskloom.functions.columns import magnitude_bucket, named
from riskloom.runtime import join_group_statistics, materialize_statistics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A bucket with at most this many values is sorted in one task; a larger one is split into SUBCELLS sub-buckets.
SORTABLE_CELL = 1_000_000
SUBCELLS = 4096
# Approximate quantiles have a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


class Position(NamedTuple):
    """A quantile's position in sorted data: its bounding ranks and the interpolation ``weight`` between them."""

    below: Column
    above: Column
    weight: Column

    @classmethod
    def of(cls, quantile: float | Fraction, n: Column) -> "Position":
        """Locate a quantile among ``n`` values. Ranks are 0-based and use integer math to avoid rounding errors."""
        if not 0 <= quantile <= 1:
            raise ValueError(f"A quantile must lie from 0 to 1, not at {quantile}")
        numerator, denominator = (
            Fraction(quantile).limit_denominator(100_000).as_integer_ratio()
        )
        scaled_rank = (n - 1) * numerator
        below = call_function("div", scaled_rank, lit(denominator))
        remainder = scaled_rank % denominator
        return cls(
            below, below + (remainder > 0).cast("bigint"), remainder / denominator
        )

    def interpolate(self, value_below: Column, value_above: Column) -> Column:
        interpolated = value_below + (value_above - value_below) * self.weight
        return when(value_below == value_above, value_below).otherwise(interpolated)


def value_columns(values: DataFrame) -> list[str]:
    return ["value", "copies"] if "copies" in values.columns else ["value"]


def row_count(values: DataFrame) -> Column:
    """Return an aggregate expression that counts rows, weighted by ``copies`` if present."""
    return F.sum("copies") if "copies" in values.columns else count("*")


def summarise_buckets(
    values: DataFrame, by: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute the count (``size``), minimum (``low``) and maximum (``high``) per group and bucket."""
    grouped = values.where(col("value").isNotNull()).groupBy(*by, bucket.alias("cell"))
    aggs = {"size": row_count(values), "low": F.min("value"), "high": F.max("value")}
    return grouped.agg(*named(aggs)).drop("cell")


def values_at_ranks(
    values: DataFrame, by: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's non-null count ``n`` and the value at each named rank.

    Ranks are 0-based in ascending order, given as expressions over ``n`` and the ``by`` columns. An
    out-of-range rank yields null, and groups with no rank in range are omitted.
    """
    value, low, high, size, offset = map(
        col, ("value", "low", "high", "size", "offset")
    )
    values = values.select(*by, *value_columns(values))
    parent_window = (
        Window.partitionBy(*by, "offset")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def contains_rank(rank: Column) -> Column:
        return (rank >= offset) & (rank < offset + size)

    def prune_buckets(buckets: DataFrame) -> DataFrame:
        """Replace the parent's ``offset`` with each bucket's starting rank and keep buckets with a target rank."""
        with_offsets = buckets.withColumn(
            "offset", offset + F.sum(size).over(parent_window) - size
        )
        # A cheap range check against the parent's first and last target ranks filters out most buckets.
        candidates = with_offsets.where(
            (offset <= col("last")) & (offset + size > col("first"))
        )
        pruned = candidates.withColumn("ranks", array(*ranks.values())).where(
            exists("ranks", contains_rank)
        )
        targets = F.filter("ranks", contains_rank)
        return materialize_statistics(
            pruned.withColumns(
                {"first": array_min(targets), "last": array_max(targets)}
            )
        )

    n = F.sum(size).over(Window.partitionBy(*by))
    search_state = {"n": n, "offset": lit(0), "first": lit(0), "last": n}
    buckets = prune_buckets(
        summarise_buckets(values, by, magnitude_bucket(value)).withColumns(search_state)
    )
    while not buckets.where(low < high).isEmpty():
        # width_bucket cannot separate integers that cast to the same double, but there are few enough to sort.
        is_sortable = (size <= SORTABLE_CELL) | (
            low.cast("double") == high.cast("double")
        )
        sub_bucket = when(is_sortable, value).otherwise(
            width_bucket(value, low, high, lit(SUBCELLS))
        )
        bucket_values = join_group_statistics(values, buckets, by).where(
            value.between(low, high)
        )
        buckets = prune_buckets(
            summarise_buckets(bucket_values, [*by, *search_state], sub_bucket)
        )
    rank_values = {
        name: F.max(when(contains_rank(col("ranks")[index]), low))
        for index, name in enumerate(ranks)
    }
    return buckets.groupBy(*by).agg(F.max("n").alias("n"), *named(rank_values))


def exact_quantiles(
    values: DataFrame, by: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the exact, linearly interpolated quantiles for each group with non-null values."""
    ranks, quantile_cols = {}, {}
    for name, quantile in shares.items():
        position = Position.of(quantile, col("n"))
        ranks |= {f"{name}_below": position.below, f"{name}_above": position.above}
        below = col(f"{name}_below").cast("double")
        above = col(f"{name}_above").cast("double")
        quantile_cols[name] = position.interpolate(below, above)
    return values_at_ranks(values, by, ranks).select(*by, "n", *named(quantile_cols))


def estimated_quantiles(
    values: DataFrame, by: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass with a mergeable sketch. Quantiles 0 and 1 are exact."""
    value = col("value").cast("double")
    sketches = (
        values.where(value.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(
                value,
                [float(quantile) for quantile in shares.values()],
                SKETCH_ACCURACY,
            ).alias("at"),
        )
    )
    return sketches.select(
        *by, "n", *[col("at")[index].alias(name) for index, name in enumerate(shares)]
    )
