"""A small training set forced into the block layout used for large datasets."""

from functools import cache

import pytest

from riskloom import TableSpec
from riskloom.models import layout, training

SPEC = TableSpec("key", "label", numeric=("amount", "paid"), codes=("grade", "region"))


def accounts(spark, n_rows=1500):
    # Synthetic accounts. Rows with id >= 1500 have a grade that is unseen in training.
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS key",
        "'train' AS split",
        "int(sin(id) + (id % 5) * (id % 3) / 5 + sin(id * id) > 1) AS y_true",
        "if(id % 50 = 0, null, 1000 * sin(id)) AS amount",
        "if(id % 90 = 0, double('nan'), greatest(0, cos(3 * id))) AS paid",
        "if(id % 70 = 0, null, if(id < 1500, id % 5 - 2, 99)) AS grade",
        "id % 3 AS region",
    )


@cache
def in_blocks(spark) -> training.TrainingSet:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "MANY_ROWS", 1000)
        patch.setattr(layout, "UNIT_BYTES", 10_000)
        return training.TrainingSet(accounts(spark), SPEC)
