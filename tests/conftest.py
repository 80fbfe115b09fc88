import os
from pathlib import Path

import pytest

from riskloom import build_session
from riskloom.sources.folders import Folder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> Path:
    """Return a copy of the smallest dataset with edge-case rows added."""
    return awkward_tables.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def degenerate_dir(data_root, tmp_path_factory) -> Path:
    """Return a copy of the smallest dataset with all-null, mostly null and constant columns."""
    target = tmp_path_factory.mktemp("degenerate")
    return awkward_tables.copy_with_sql_edits(
        data_root / "sf0.001", target, awkward_tables.DEGENERATE_COLUMNS_SQL
    )


@pytest.fixture(scope="session")
def accounts(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/accounts.parquet")


@pytest.fixture(scope="session")
def splits(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/saved_splits.parquet")
