"""Test that jointly aggregating features with few bins gives exact per-feature sums."""

import numpy as np
import pytest

from riskloom.models import boosting


@pytest.mark.parametrize(
    "sizes", [[255, 1, 3, 8, 5, 12, 12, 12], [1, 255, 256], [300, 2, 2], [1] * 70]
)
@pytest.mark.parametrize("counts", [[500], [0], [200, 0, 300]])
def test_joint_bin_sums_match_per_feature_sums(sizes, counts):
    rng = np.random.default_rng(0)
    node_ids = np.repeat(np.arange(len(counts)), counts)
    bins = np.array(
        [rng.integers(n_bins, size=len(node_ids)) for n_bins in sizes],
        np.min_scalar_type(max(sizes) - 1),
    )
    weights = rng.integers(-(10**9), 10**9, len(node_ids)).astype(float)
    per_feature_sums = [
        np.bincount(node_ids * n_bins + bin_ids, weights, len(counts) * n_bins)
        for bin_ids, n_bins in zip(bins, sizes)
    ]
    expected = np.hstack([sums.reshape(len(counts), -1) for sums in per_feature_sums])
    assert np.array_equal(boosting._bin_sums(sizes, bins, counts, weights), expected)
