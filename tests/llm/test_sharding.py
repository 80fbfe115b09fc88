import zlib
from math import ceil, inf, nan

import numpy as np
import pandas as pd
import pytest

from riskloom.llm import sharding
from riskloom.llm.sharding import (
    assign_document_shards,
    fit_kd_tree,
    with_shard_row_numbers,
    write_shards,
)
from tests.llm.corpus import as_multiset
from tests.support import create_df


def test_every_split_is_at_weighted_median_of_widest_axis(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HISTOGRAM_ROWS", 64)
    documents = spark.range(1500).selectExpr(
        "id AS doc_id",
        "repeat('é', int(id * id % 97)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "sin(id) AS x",
    )
    tree = fit_kd_tree(documents, ["source", "x"], n_shards=5)
    rows = (
        tree.assign(documents.withColumn("at", tree.point))
        .select("document.at", "size", "shard")
        .collect()
    )
    points, sizes, shards = map(np.array, zip(*rows))

    def check_subtree(indices: np.ndarray, first_shard: int, n_leaves: int) -> None:
        if n_leaves == 1:
            assert set(shards[indices]) == {first_shard}
            return
        indices = indices[
            np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
        ]
        split = (
            np.abs(
                np.cumsum(sizes[indices])
                - sizes[indices].sum() * (n_leaves // 2) / n_leaves
                - 1e-6
            ).argmin()
            + 1
        )
        check_subtree(indices[:split], first_shard, n_leaves // 2)
        check_subtree(
            indices[split:], first_shard + n_leaves // 2, n_leaves - n_leaves // 2
        )

    check_subtree(np.arange(len(rows)), 0, 5)
    assert np.ptp(np.bincount(shards, sizes)) <= 2 * sizes.max()


def test_edge_case_rows_are_written_once_with_shard_count_from_target_size(
    spark, odd_docs, odd_rows, out
):
    tree = fit_kd_tree(odd_docs, ["lang", "odd.name", "doc_id"], target_bytes=60_000)
    assert tree.n_shards == ceil(
        sum(len((row[1] or "").encode()) + 16 for row in odd_rows) / 60_000
    )
    with pytest.raises(ValueError, match="choose another shard_column"):
        write_shards(odd_docs, tree, out)
    stored = spark.read.parquet(
        (write_shards(odd_docs, tree, out, "part") / "shards").path
    )
    assert as_multiset(stored.drop("part").collect()) == as_multiset(odd_rows)
    stored = stored.drop("shard").withColumnRenamed("part", "shard")
    for _, shard in (
        with_shard_row_numbers(stored.select("doc_id", "shard"), ["doc_id"])
        .toPandas()
        .groupby("shard")
    ):
        assert list(
            shard.sort_values(["doc_id", "slot"], na_position="first").slot
        ) == list(range(len(shard)))


@pytest.mark.parametrize(
    "values", [[], [1.0], [None, nan, inf, 2.0]], ids=["none", "one", "not-finite"]
)
def test_assignment_handles_fewer_rows_than_shards(spark, values):
    documents = create_df(
        spark,
        "doc_id long, text string, x double",
        [(n, None, x) for n, x in enumerate(values)],
    )
    assigned = (
        fit_kd_tree(documents, ["x"], n_shards=4)
        .assign(documents)
        .select("document.doc_id", "shard")
    )
    rows = with_shard_row_numbers(assigned, ["doc_id"]).collect()
    assert len({row.shard for row in rows}) == len(values) and all(
        0 <= row.shard < 4 and row.slot == 0 for row in rows
    )


def test_sharding_job_produces_forty_balanced_shards(spark, data_root):
    shards = assign_document_shards(spark, str(data_root / "sf0.01")).toPandas()
    rows = shards.merge(
        pd.read_parquet(data_root / "sf0.01/documents.parquet"),
        how="outer",
        validate="1:1",
    )
    expected = [
        (len(text) + 16, zlib.crc32(text)) for text in rows.text.str.encode("utf-8")
    ]
    assert list(zip(rows["size"], rows.text_crc32)) == expected
    sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(40))
        and (sizes - sizes.mean()).abs().max() < rows["size"].max()
    )
    assert (rows.slot == rows.groupby("shard").doc_id.rank() - 1).all()
    assert rows.groupby("shard").source.nunique().mean() < rows.source.nunique() / 2
