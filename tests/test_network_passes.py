"""Test that neural network training uses few tasks per pass and that the task count does not affect results."""

from riskloom.models import network, training
from tests.block_rows import in_blocks


def test_network_is_bitwise_identical_across_partition_counts(spark, monkeypatch):
    data = in_blocks(spark)
    learner = training.Network(hidden_layers=(6, 4), max_epochs=2, first_epoch_steps=5)
    fits = []
    partition_counts = set()
    original_summarise = network.summarise
    monkeypatch.setattr(
        network,
        "summarise",
        lambda *args: partition_counts.add(args[0].getNumPartitions())
        or original_summarise(*args),
    )
    for n_partitions in (1, 3):
        monkeypatch.setattr(
            training, "binned_partitions", lambda *_, count=n_partitions: count
        )
        fits.append(learner.fit(data))
    assert data.partitions == 8 and partition_counts == {1, 3}
    assert (
        fits[0].curves == fits[1].curves
        and fits[0].model.weights == fits[1].model.weights
    )
