import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents
from tests.support import create_df


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return create_df(spark, DOCUMENT_SCHEMA, odd_rows).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return data_root / "sf0.001"
