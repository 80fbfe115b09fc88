from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from riskloom.llm import skew
from riskloom.llm.skew import salted_lookup, with_exclusive_prefix_sum
from tests.support import session_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = salted_lookup(
            df, spark.range(1000).selectExpr("id AS key", "-id AS value"), "key", "id"
        )
        actual = joined.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(3000)) and actual.value.equals(
        -actual.key.where(actual.key < 1000)
    )
    assert actual.task[actual.key == 7].value_counts(normalize=True).max() < 0.4


def test_exclusive_prefix_sum_is_correct_per_group_across_range_partitions(spark):
    columns = (
        "if(id = 0, NULL, id * 7919 % 2003) AS place",
        "int(id % 10 = 0) AS part",
        "id % 5 AS n",
    )
    df = spark.range(2000).selectExpr(*columns)
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        prefix_sums = with_exclusive_prefix_sum(
            df, "before", col("n"), ["place"], ["part"]
        )
        actual = (
            prefix_sums.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("place", na_position="first")
        )
    assert (actual.before == actual.groupby("part").n.cumsum() - actual.n).all()
    assert actual.task.value_counts(normalize=True).max() < 0.4


def test_bloom_filter_has_no_false_negatives_regardless_of_size(spark, monkeypatch):
    df = spark.range(20_000)
    keys_df = df.where(col("id") < 2000).select(col("id").cast("int"))
    for filter_words, max_flagged in ((skew.MAX_FILTER_WORDS, 3000), (3, 20_000)):
        monkeypatch.setattr(skew, "MAX_FILTER_WORDS", filter_words)
        flagged = {
            row.id
            for row in skew.with_bloom_filter_flag(df, keys_df, "id", "flag").collect()
            if row.flag
        }
        assert flagged >= set(range(2000)) and len(flagged) <= max_flagged


def skewed_block_keys(spark):
    """Build (block, key) rows with hot key 0 in all 3,000 blocks, 100 keys in two adjacent blocks, and the rest in one."""
    cold_key = when(col("id") < 200, -1 - floor(col("id") / 2)).otherwise(col("id"))
    return spark.range(3000).select(
        col("id").alias("block"), explode(array(lit(0), cold_key)).alias("key")
    )


def test_salted_totals_aggregate_all_salts_and_spread_hot_key_across_partitions(spark):
    aggregations = {"size": (count("block"), F.sum), "max": (F.max("block"), F.max)}
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        salted_df, totals_df, join_keys = skew.salted_totals(
            skewed_block_keys(spark), "key", aggregations, "block", salts=30
        )
        actual = (
            salted_df.join(totals_df, join_keys)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(actual) == 6000
    assert all(
        actual[name].equals(actual.groupby("key").block.transform(name))
        for name in aggregations
    )
    assert actual.task[actual.key == 0].value_counts(normalize=True).max() < 0.4


def test_finds_duplicate_keys_across_salts_and_spreads_hot_key_across_partitions(spark):
    occurrence_count = when(col("key") == 2999, 2).otherwise(1)
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        duplicates = skew.filter_duplicate_keys(
            skewed_block_keys(spark), ["key"], occurrence_count, "block", salts=30
        )
        actual = duplicates.withColumn("task", spark_partition_id()).toPandas()
    assert actual.key.value_counts().to_dict() == {
        0: 3000,
        2999: 1,
        **dict.fromkeys(range(-100, 0), 2),
    }
    assert actual.task[actual.key == 0].value_counts(normalize=True).max() < 0.4
