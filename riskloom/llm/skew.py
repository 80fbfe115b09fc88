"""Skew-resistant joins, aggregations and prefix sums for data in which one hot key has most of the rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskloom.functions.columns import column
from riskloom.operators.running_totals import RANGES_PER_PARTITION, with_range_number
from riskloom.runtime import join_group_statistics, get_shuffle_partitions

MIN_SALTS = 16

# Maximum Bloom filter size in 64-bit words. Exceeding its key capacity only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 22
KEYS_PER_WORD = 8
BITS_PER_KEY = 4

ROW_OVERHEAD_BYTES = 16


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting the join key to spread its rows across tasks.

    The salt is a hash of ``salt_by``. Lookup rows are replicated only for the salts that occur with their key, so rare
    keys add no overhead and hot keys need not be detected first. ``rows`` is scanned twice. Null keys never match.
    """
    salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession) // 2)
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(salts)))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def salted_totals(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, tuple[Column, Callable[[str], Column]]],
    salt_by: str,
    salts: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the salted rows, their per-key aggregates, and the join keys for joining the two without skew.

    Each aggregate is a per-salt partial aggregate paired with a function that combines the partial results. A task
    therefore processes either one salt of a key or one row per salt. With a single salt, the second stage is skipped.
    """
    join_keys = [key]
    if salts > 1:
        rows = rows.withColumn("_salt", pmod(salt_by, lit(salts)))
        join_keys = [key, "_salt"]
    rows = rows.repartition(*join_keys)
    totals = rows.groupBy(*join_keys).agg(
        *[partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items()]
    )
    if salts > 1:
        key_window = Window.partitionBy(key)
        totals = totals.withColumns(
            {
                name: combine(name).over(key_window)
                for name, (_, combine) in aggregates.items()
            }
        )
    return rows, totals, join_keys


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column, salt_by: str, salts: int
) -> DataFrame:
    """Return the rows whose key occurs more than once, counting each row as ``weight`` (one or more) occurrences.

    Duplicates are detected within each salt first, so only the first row of each salt is compared across salts.
    """
    if salts > 1:
        salt_window = Window.partitionBy(*keys, "_salt")
        merge_salt = when(
            row_number().over(salt_window.orderBy(salt_by)) == 1, -1
        ).otherwise(col("_salt"))
        rows = rows.withColumn("_salt", pmod(salt_by, lit(salts)))
        rows = rows.withColumns(
            {"_copies": F.sum(weight).over(salt_window), "_salt": merge_salt}
        )
        keys, weight = [*keys, "_salt"], col("_copies")
    counted = rows.withColumn("_copies", F.sum(weight).over(Window.partitionBy(*keys)))
    return counted.where(col("_copies") > 1).drop("_copies", "_salt")


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Flag the rows whose ``key`` is in ``lookup``, with some false positives. ``rows`` is not shuffled."""
    keys = lookup.select(col(key).try_cast(rows.schema[key].dataType).alias(key))
    word_index = pmod(
        xxhash64(key), lit(min(keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    bit_positions = [
        shiftright(F.hash(key), 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    ]
    one = lit(1).cast("long")
    mask = reduce(
        lambda acc, pos: acc.bitwiseOR(call_function("shiftleft", one, pos)),
        bit_positions,
        lit(0),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        output_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def with_doc_id_salt(
    rows: DataFrame, skew_threshold_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``ticket`` salt column that splits skewed ``doc_id`` groups, and their total size in bytes.

    The salt is 0 unless several rows share an id (including null) and hold more than ``skew_threshold_bytes`` of
    ``text``. Those rows are grouped, counted and regenerated with a sequence number each, so the salts depend only on
    the data and are deterministic across task retries.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES
    is_skewed = (count("*") > 1) & (F.sum(row_bytes) > skew_threshold_bytes)
    id_stats = rows.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("_bytes"), is_skewed.alias("_is_crowd")
    )
    total_bytes, n_skewed_ids = id_stats.agg(
        F.sum("_bytes"), count_if("_is_crowd")
    ).first()
    if not n_skewed_ids:
        return rows.withColumn("ticket", lit(0).cast("long")), total_bytes or 0

    columns = list(map(column, rows.columns))
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    flagged = join_group_statistics(
        rows, id_stats.where(col("_is_crowd")), ["doc_id"], "left"
    )
    salted = (
        flagged.where(col("_is_crowd"))
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), least("_copies", lit(n_partitions))))
        )
        .repartition(n_partitions, "doc_id", "text", "_first")
        .withColumn("_copy", explode(sequence("_first", "_copies", lit(n_partitions))))
        .select(*columns, xxhash64(to_json(struct(*columns)), "_copy").alias("ticket"))
    )
    unsalted = flagged.where(col("_is_crowd").isNull()).select(
        *columns, lit(0).alias("ticket")
    )
    return unsalted.union(salted), total_bytes


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group. The ``by`` columns must not be null.

    The first ``order_by`` column must be numeric, and nulls sort first. Its quantiles split each group into ranges, so
    a window covers either one range or the per-range totals, never a whole group. ``rows`` is scanned three times.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    keyed = rows.withColumns(
        {
            "_place": coalesce(col(order_by[0]).cast("double"), lit(-inf)),
            "_amount": amount,
        }
    )
    boundaries = keyed.approxQuantile(
        "_place", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    bucketed = with_range_number(keyed, "_place", boundaries, "_range")

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    keys = [*by, "_range"]
    range_totals = bucketed.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    offsets = range_totals.select(
        *keys, sum_preceding(by, ["_range"]).alias("_carried")
    )
    return bucketed.join(offsets, keys).select(
        *rows.columns,
        (col("_carried") + sum_preceding(keys, order_by)).alias(output_col)
    )
