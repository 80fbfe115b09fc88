"""Test that boosted tree fits on the same data reuse their bin edges."""

from riskloom.models import training
from riskloom.models.fitted import FitStore
from tests.block_rows import in_blocks


def test_search_computes_bin_edges_once_per_bin_count(spark, monkeypatch):
    bin_counts = []
    original_bin_edges = training.bin_edges
    monkeypatch.setattr(
        training,
        "bin_edges",
        lambda *args: bin_counts.append(args[-1]) or original_bin_edges(*args),
    )
    settings = ((2, 17), (4, 17), (2, 19))
    learners = [
        training.BoostedTrees(max_iterations=1, max_leaves=leaves, max_bins=bins)
        for leaves, bins in settings
    ]
    assert len(FitStore().fit(learners, in_blocks(spark))) == 3 and sorted(
        bin_counts
    ) == [17, 19]
