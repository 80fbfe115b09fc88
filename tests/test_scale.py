"""Test query plan properties and Spark session usage that matter on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import col

from riskloom import runtime
from riskloom.queries import evaluation, exploration
from riskloom.queries.exploration import correlate_columns
from riskloom.queries.streams import quality_stream
from tests.support import assert_rows, count_reads, session_settings, create_df


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_are_broadcast_only_when_small(spark, monkeypatch):
    df = create_df(spark, "name string, x int", [("a", 1), (None, 2), ("c", 3)])
    stats_df = df.groupBy("name").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            runtime.join_group_statistics(df, stats_df, ["name"])
        )
        monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 2)
        joined_df = runtime.join_group_statistics(df, stats_df, ["name"])
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert_rows(joined_df, [("a", 1, 1), (None, 2, 1), ("c", 3, 1)])


def test_salted_join_spreads_hot_key_across_tasks_and_preserves_rows(spark):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS id"
    )
    lookup_df = spark.range(200_000).selectExpr("int(id) AS id", "id * 2 AS doubled")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        salted, replicated, keys = runtime.salt_hot_keys(skewed_df, lookup_df, ["id"])
        joined = (
            salted.join(replicated, keys)
            .selectExpr("id", "doubled", "spark_partition_id() AS task")
            .toPandas()
        )
    assert sorted(joined.id) == sorted(
        row.id for row in skewed_df.join(lookup_df, "id").collect()
    )
    assert (joined.doubled == joined.id * 2).all()
    assert joined.task[joined.id == 7].value_counts(normalize=True).max() < 0.5


def test_all_hot_keys_are_salted_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(runtime, "HOT_KEY_ROWS", 4)
    df = spark.range(4400, numPartitions=4).selectExpr("id % 1100 AS id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        salted_df, _, join_keys = runtime.salt_hot_keys(df, spark.range(1100), ["id"])
    assert salted_df.select(*join_keys).distinct().count() == 4400


def test_large_statistics_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 10)
    df, get_read_count = count_reads(spark.range(100))
    assert runtime.materialize_statistics(df).count() == 100 and get_read_count() == 1


def test_filters_validation_scores_when_runs_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    scores_df = spark.read.parquet(f"{odd_dir}/predictions.parquet")
    runs_df = spark.read.parquet(f"{odd_dir}/model_runs.parquet").where(
        col("stage") == "search"
    )
    expected_df = (
        scores_df.where(col("split") == "validation")
        .join(runs_df, "run_id", "left_semi")
        .drop("y_prob")
    )
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 2)
    assert_rows(
        evaluation.filter_validation_scores(scores_df, runs_df).drop("y_prob"),
        expected_df.collect(),
    )


def test_checkpoints_and_scratch_outputs_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert runtime.make_scratch_path(spark).startswith(checkpoint_dir)


def test_rejects_cluster_without_checkpoint_directory():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster)


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(41)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize(
    "job", [evaluation.classification_metrics, evaluation.roc_points]
)
def test_scores_are_sorted_per_range_not_per_run(spark, odd_dir, job):
    plan = get_executed_plan(job(spark, str(odd_dir)))
    score_sorts = [
        line for line in plan.splitlines() if "Sort [" in line and "y_prob" in line
    ]
    assert score_sorts and all("range_no" in line for line in score_sorts)
    assert not any(node in plan for node in ("SinglePartition", "Python", "Join"))


@pytest.mark.parametrize("job", [exploration.clip_to_quantiles])
def test_row_wise_jobs_do_not_shuffle(spark, odd_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, str(odd_dir)))


def test_correlations_merge_accurately_across_batches_and_partitions(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        rng.integers(0, 1000, (300, 3)), columns=list("abc"), dtype=float
    )
    pdf["b"] += pdf.a
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3).sort_values("a")
    pdf["d"] = np.where(pdf.c.isna(), pdf.a, 0.125)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = correlate_columns(
            spark.createDataFrame(pdf + 1e9), list("abcd")
        ).collect()
    expected = pdf.corr()
    assert len(rows) == 16 and np.isnan(expected.c.d)
    for a, b, n_pairs, correlation in rows:
        assert n_pairs == (pdf[a] + pdf[b]).count()
        assert correlation == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-8)
        )
