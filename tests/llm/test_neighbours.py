import time
from dataclasses import replace
from itertools import product
from math import inf, nan
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from riskloom.llm import neighbours
from riskloom.llm.neighbours import (
    KEY_BITS,
    Curves,
    CurveSearchConfig,
    hilbert_index,
    measure_recall,
    find_nearest_embeddings,
    nearest_neighbours,
)
from tests.support import create_df

SCHEMA = "vec_id long, embedding array<double>"


def recall(results: pd.DataFrame, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k against an exact NumPy search and check the scores and ranks. Ids must be 0-based indices."""
    hits = 0
    assert sorted(set(results.query_id)) == list(query_ids)
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        hits += len(set(rows.vec_id) & set(np.argsort(-scores)[:k]))
    return hits / len(results)


def compute_held_out_recall(
    results: pd.DataFrame,
    vectors: np.ndarray,
    queries,
    k: int,
    config: CurveSearchConfig,
) -> float:
    """Return recall@k for the queries that were not used to tune the window size."""
    ordered_ids = [
        row.vec_id
        for row in queries.orderBy(xxhash64("vec_id")).select("vec_id").collect()
    ]
    held_out_ids = sorted(ordered_ids[config.probe_queries :])
    return recall(
        results[results.query_id.isin(held_out_ids)], vectors, held_out_ids, k
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_narrow_windows(
    spark, monkeypatch
):
    random = np.random.default_rng(11)
    search_spy = Mock(wraps=neighbours._search_windows)
    vectors = random.normal(size=(60, 24))[
        random.integers(0, 60, 3000)
    ] + 0.1 * random.normal(size=(3000, 24))
    vectors *= random.uniform(0.95, 1, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    queries = df.where(col("vec_id") % 10 == 0)
    results = nearest_neighbours(
        df, queries, 10, CurveSearchConfig(block_rows=100, probe_queries=100)
    ).toPandas()
    measured_recall = recall(results, vectors, range(0, 3000, 10), 10)
    assert measured_recall >= 0.9 and search_spy.call_args.args[1] < 60
    assert measure_recall(
        spark.createDataFrame(results), df, queries, 10
    ) == pytest.approx(measured_recall)


def test_first_mirror_is_original_query_and_mirrors_cover_all_orthants():
    vectors = np.random.default_rng(12).normal(size=(50, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    curves = Curves.fit(vectors, 1.0, count=2, axes=3, bits=4, seed=0)
    ids = np.arange(50)
    unmirrored = curves.keys(vectors, ids, ids < 10, mirrors=1)
    for (_, _, original_keys), (row, mirror, keys) in zip(
        unmirrored, curves.keys(vectors, ids, ids < 10, mirrors=16)
    ):
        assert list(np.bincount(row)) == [8] * 10 + [1] * 40 and list(
            keys[mirror == 0]
        ) == list(original_keys)
        assert all(
            sorted(keys[row == query] >> KEY_BITS - 3) == list(range(8))
            for query in range(10)
        )


def test_mirrors_reach_target_recall_with_fewer_candidates_on_unclustered_data(
    spark, monkeypatch
):
    vectors = np.random.default_rng(13).normal(size=(40_000, 16))
    search_spy = Mock(wraps=neighbours._search_windows)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    queries = df.where(col("vec_id") % 100 == 0)
    candidate_counts = {}
    for mirrors in (1, 16):
        config = CurveSearchConfig(curves=2, mirrors=mirrors)
        results = nearest_neighbours(df, queries, 10, config).toPandas()
        assert recall(results, vectors, range(0, 40_000, 100), 10) >= 0.9
        assert compute_held_out_recall(results, vectors, queries, 10, config) >= 0.9
        assignments, window = search_spy.call_args.args[:2]
        query_blocks = (
            assignments.where(col("is_query"))
            .select("vec_id", "curve", "block", "places")
            .toPandas()
        )
        assert not query_blocks.duplicated(["vec_id", "curve", "block"]).any()
        windows = query_blocks.explode("places").drop_duplicates(
            ["vec_id", "curve", "places"]
        )
        candidate_counts[mirrors] = len(windows) * (2 * window + 1)
    assert candidate_counts[16] < 0.6 * candidate_counts[1]


@pytest.mark.parametrize("limit", [10, 200, 10_000])
def test_map_side_merge_preserves_top_k_for_any_buffer_limit(limit):
    random = np.random.default_rng(14)
    candidates = pd.DataFrame(
        {
            "query_id": random.integers(0, 20, 2000),
            "vec_id": random.integers(0, 60, 2000),
        }
    )
    candidates["score"] = (candidates.query_id * candidates.vec_id % 7).astype(float)

    def get_top_k(rows: pd.DataFrame) -> list:
        ranked = rows.drop_duplicates().sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
        return ranked.groupby("query_id").head(3).values.tolist()

    merged = pa.Table.from_batches(
        neighbours._merged(pa.table(candidates).to_batches(30), 3, limit)
    ).to_pandas()
    assert get_top_k(merged) == get_top_k(candidates) and (len(merged) == 60) == (
        limit > 10
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [nan, 1.0]),
        (6, [inf, 1.0]),
    ]
    duplicates = [(n, [1.0, 1.0]) for n in range(10, 40)]
    rows = [
        *invalid_rows,
        (None, [9.0, 9.0]),
        (7, [3.0]),
        (7, [3.0]),
        (8, [-1.0, 0.5]),
        *duplicates,
    ]
    df = create_df(
        spark, f"{SCHEMA}, score int, place int", [(*row, 0, 0) for row in rows]
    )
    queries = df.where((col("vec_id") <= 10) | (col("vec_id") == 39))
    results = sorted(nearest_neighbours(df, queries, 3).collect())
    assert [(query_id, vec_id, score) for query_id, _, vec_id, score in results] == [
        *[
            (7, 10, 3.0),
            (7, 11, 3.0),
            (7, 12, 3.0),
            (8, 10, -0.5),
            (8, 11, -0.5),
            (8, 12, -0.5),
        ],
        *[
            (10, 7, 3.0),
            (10, 11, 2.0),
            (10, 12, 2.0),
            (39, 7, 3.0),
            (39, 10, 2.0),
            (39, 11, 2.0),
        ],
    ]


def test_skewed_queries_are_spread_across_block_replicas(spark, monkeypatch):
    search_spy = Mock(wraps=neighbours._search_windows)
    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    embedding_expr = "if(id < 400, array(1D, 0D), array(cos(id), sin(id))) AS embedding"
    df = spark.range(600).selectExpr("id AS vec_id", embedding_expr)
    results = nearest_neighbours(df, df, 2, CurveSearchConfig(curves=2, block_rows=10))
    skewed_results = sorted(results.where(col("query_id").between(2, 399)).collect())
    assert skewed_results == [
        (query_id, n + 1, n, 1.0) for query_id in range(2, 400) for n in (0, 1)
    ]
    query_counts = (
        search_spy.call_args.args[0]
        .where(col("is_query"))
        .groupBy("curve", "block", "copy")
        .count()
    )
    assert max(row["count"] for row in query_counts.collect()) < 70


def test_checkpoint_remains_readable_after_shuffle_cleanup(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    checkpointed = neighbours._checkpoint_and_clean_shuffles(
        spark.range(1000).repartition(3).groupBy(col("id") % 10).count()
    )
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert sorted(checkpointed.collect()) == [
        (remainder, 100) for remainder in range(10)
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    df = create_df(spark, SCHEMA, [(n, [1.0, float(n)]) for n in range(size)])
    assert nearest_neighbours(df, df).count() == size * (size - 1)


def test_find_nearest_embeddings_reaches_target_recall(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1/embeddings.parquet").sort_values(
        "vec_id"
    )
    results = find_nearest_embeddings(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        recall(
            results,
            np.stack(embeddings.embedding).astype(float),
            range(0, len(embeddings), 20),
            20,
        )
        >= 0.9
    )


def test_tuned_windows_generalize_to_held_out_queries_for_any_pass_count(
    spark, data_root
):
    df = spark.read.parquet(str(data_root / "sf0.1/embeddings.parquet"))
    vectors = np.stack(df.toPandas().sort_values("vec_id").embedding).astype(float)
    queries = df.where(col("vec_id") % 10 == 0)
    config = CurveSearchConfig(probe_queries=100, curves_at_once=5)
    results = nearest_neighbours(df, queries, 20, config).toPandas()
    assert compute_held_out_recall(results, vectors, queries, 20, config) >= 0.9
    single_pass_results = nearest_neighbours(
        df, queries, 20, replace(config, curves_at_once=8)
    )
    assert sorted(single_pass_results.collect()) == sorted(
        results.itertuples(index=False)
    )
