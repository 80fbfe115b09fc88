"""Test that failed write attempts leave no partial or duplicate output visible to readers."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext

from riskloom.llm import token_store, warc
from riskloom.llm.storage import create_file
from riskloom.llm.token_store import STORE_TOKENIZER
from riskloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import as_multiset


@pytest.fixture(params=["while-writing", "after-publishing"])
def first_attempts_fail(request, monkeypatch) -> str:
    failure_point = request.param

    @contextmanager
    def create_file_with_failure(uri):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        with create_file(uri) as stream:
            yield stream
            if is_first_attempt and failure_point == "while-writing":
                raise ConnectionError
        if is_first_attempt:
            raise ConnectionError

    for module in (warc, token_store):
        monkeypatch.setattr(module, "create_file", create_file_with_failure)
    return failure_point


def test_retried_tasks_write_each_row_exactly_once(
    odd_docs, odd_rows, out, first_attempts_fail
):
    expected_ids = as_multiset(row[:1] for row in odd_rows)
    pages = odd_docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    archives = warc.write_archives(pages, out / "archives", archive_bytes=10_000)
    assert (
        as_multiset(
            warc.index_records(warc.recover_archives(archives))
            .select("page_id")
            .collect()
        )
        == expected_ids
    )
    store = token_store.write_token_store(
        odd_docs, out / "tokens", get_tokenizer_path(STORE_TOKENIZER), 2
    )
    assert (
        as_multiset(token_store.read_token_store(store).select("doc_id").collect())
        == expected_ids
    )
    assert any(Path(store.path).glob(".part-*")) == (
        first_attempts_fail == "while-writing"
    )
