"""Compute per-group running totals that stay distributed even when group sizes are heavily skewed."""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by

from riskloom.functions.columns import named
from riskloom.runtime import get_shuffle_partitions

RANGES_PER_PARTITION = 4
PROBE_SHARE = 0.01


def balanced_edges(df: DataFrame, order_col: str, min_ranges: int = 1) -> list[float]:
    """Return edges that split a column into ranges of roughly equal row count, at least a few per shuffle partition.

    Edges are estimated in a single pass, using a bounded-size sketch over a sample of the rows. They are computed
    once, so retried tasks see the same ranges. They only affect load balancing, never the results.
    """
    n_ranges = max(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), min_ranges
    )
    sample = df.select(order_col).sample(PROBE_SHARE, seed=0)
    return sample.approxQuantile(
        order_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )


def with_range_number(
    df: DataFrame, order_col: str, edges: Sequence[float], name: str = "range_no"
) -> DataFrame:
    """Bucket rows by ``edges`` and add the ascending range index. Each range includes its lower edge."""
    bucketed = Bucketizer(
        splits=sorted({-inf, 0.0, *edges, inf}), inputCol=order_col, outputCol=name
    ).transform(df)
    return bucketed.withColumn(name, col(name).cast("int").alias(name, metadata={}))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    edges: Sequence[float],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums by ascending ``order_col``. Expects one row per group and non-null order value.

    For each count column ``c``, adds ``c_through`` (the cumulative sum including the current row), ``c_total``
    (the group total) and ``c_previous`` (the previous row's value; null for the first row). Columns other than
    the grouping, order and count columns are dropped unless listed in ``keep``.

    No window spans all rows of a group. Groups are range-partitioned at ``edges``, and each range starts
    with a synthetic row holding the offsets and totals it needs from the other ranges.
    """
    df = with_range_number(df, order_col, edges)

    group_window = Window.partitionBy(*by).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_window = Window.partitionBy(*by, "range_no").orderBy(
        col(order_col).asc_nulls_first()
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    range_aggs, offset_cols, total_cols = {}, {}, {}
    for name in count_cols:
        range_aggs[f"{name}_sum"] = F.sum(name)
        range_aggs[f"{name}_last"] = max_by(name, order_col)
        offset_cols[name] = lag(f"{name}_last").over(group_window)
        offset_cols[f"{name}_before"] = coalesce(
            F.sum(f"{name}_sum").over(preceding_window), lit(0)
        )
        offset_cols[f"{name}_all"] = F.sum(f"{name}_sum").over(unbounded_window)
        total_cols[f"{name}_through"] = F.sum(coalesce(f"{name}_before", name)).over(
            cumulative_window
        )
        total_cols[f"{name}_total"] = F.max(f"{name}_all").over(cumulative_window)
        total_cols[f"{name}_previous"] = lag(name).over(range_window)

    range_stats = df.groupBy(*by, "range_no").agg(*named(range_aggs))
    offset_rows = range_stats.select(*by, "range_no", *named(offset_cols))
    return (
        df.unionByName(offset_rows, allowMissingColumns=True)
        .select(*by, order_col, *keep, *count_cols, *named(total_cols))
        .where(col(order_col).isNotNull())
    )
