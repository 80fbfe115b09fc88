"""Test that each training pass function is pickled once per fit rather than once per level of each tree."""

from collections import Counter

from pyspark import cloudpickle

from riskloom.models.training import BoostedTrees
from tests.block_rows import in_blocks


def test_boosting_pickles_each_pass_function_once(spark, monkeypatch):
    data = in_blocks(spark)
    pickle_counts = Counter()
    original_reducer = cloudpickle.Pickler.reducer_override

    def counting_reducer(pickler, value):
        pickle_counts[getattr(value, "__name__", None)] += 1
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", counting_reducer)
    assert (
        BoostedTrees(max_iterations=3, max_leaves=8, min_leaf_rows=10)
        .fit(data)
        .work["trees_kept"]
        == 3
    )
    assert [
        pickle_counts[name] for name in ("_histograms", "_advanced", "_root_totals")
    ] == [1, 1, 1]
