import hashlib
from collections import Counter, defaultdict
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from riskloom.llm import repeated_spans
from riskloom.llm.repeated_spans import (
    _Graph,
    find_repeated_spans,
    remove_repeated_spans,
    repeated_passage_removal,
)
from tests.llm.corpus import as_multiset, generate_prose, split_words
from tests.support import create_df

SCHEMA = "doc_id long, text string"


def remove_spans_reference(texts, window: int) -> list[list[str]]:
    documents = [split_words(text) for text in texts]
    ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in documents
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    starts = [
        [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    ]
    covered = [
        {pos + offset for pos in doc_starts for offset in range(window)}
        for doc_starts in starts
    ]
    return [
        [word for pos, word in enumerate(words) if pos not in removed]
        for words, removed in zip(documents, covered)
    ]


def make_repetitive_texts() -> list[str]:
    """Generate texts over a three-word vocabulary, plus mutated copies, so the graph has many branches and cycles."""
    random = Random(10)
    texts = [random.choices("abc", k=random.randrange(120)) for _ in range(30)]
    texts += [
        [word if random.random() > 0.04 else "x" for word in random.choice(texts)]
        for _ in range(30)
    ]
    return [" ".join(words) for words in texts] + ["a b " * 20]


def test_removes_only_repeated_spans_and_preserves_columns_for_edge_cases(
    odd_docs, odd_rows
):
    result = remove_repeated_spans(odd_docs, 35, block_bytes=20_000)
    expected = [
        (
            row[0],
            remaining,
            *row[2:],
            len(split_words(row[1])),
            len(split_words(row[1])) - len(remaining),
        )
        for row, remaining in zip(
            odd_rows, remove_spans_reference([row[1] for row in odd_rows], 35)
        )
    ]
    rows = result.collect()
    actual = [
        (doc[0], split_words(doc.text), *doc[2:], *counts) for doc, *counts in rows
    ]
    assert as_multiset(actual) == as_multiset(expected)
    assert all(tuple(row.document) in odd_rows for row in rows if row.n_removed == 0)
    assert result.select("document.*").columns == odd_docs.columns


@pytest.mark.parametrize(("window", "key_bits"), [(1, 64), (7, 64), (16, 64), (16, 9)])
def test_branching_cyclic_graphs_match_brute_force_despite_key_collisions(
    spark, window, key_bits
):
    texts = make_repetitive_texts()
    rows = remove_repeated_spans(
        create_df(spark, SCHEMA, enumerate(texts)), window, 2000, key_bits
    ).collect()
    assert [
        split_words(row.document.text) for row in sorted(rows)
    ] == remove_spans_reference(texts, window)


@pytest.mark.parametrize("blocks_per_salt", [repeated_spans.BLOCKS_PER_SALT, 2])
def test_spans_are_maximal_nonbranching_paths(spark, monkeypatch, blocks_per_salt):
    monkeypatch.setattr(repeated_spans, "BLOCKS_PER_SALT", blocks_per_salt)
    documents = [text.split() for text in make_repetitive_texts()]
    window = 14
    ngram_index = defaultdict(set)
    for doc_id, words in enumerate(documents):
        for pos in range(len(words) - window + 1):
            ngram_index[tuple(words[pos : pos + window])].add((doc_id, pos))
    expected = []
    for doc_id, words in enumerate(documents):
        successors = set()
        for pos in range(len(words) - window + 1):
            occurrences = ngram_index[tuple(words[pos : pos + window])]
            if len(occurrences) > 1 and occurrences == successors:
                expected[-1][2] += 1
            elif len(occurrences) > 1:
                expected.append([doc_id, pos, window, len(occurrences)])
            successors = {(other_id, start + 1) for other_id, start in occurrences}
    spans = find_repeated_spans(
        create_df(spark, SCHEMA, enumerate(map(" ".join, documents))), window, 2000
    )
    actual = spans.selectExpr(
        "doc_id", "start", "n_words", "count(*) OVER (PARTITION BY path)"
    ).collect()
    assert as_multiset(actual) == as_multiset(expected)


def test_heavily_duplicated_rows_are_distributed_across_bounded_blocks(spark):
    duplicates = spark.range(100_000).select(
        when(col("id") % 2 == 0, 7).alias("doc_id"), lit("a b c").alias("text")
    )
    documents = create_df(spark, SCHEMA, [(None, "x a b c"), (8, "a b y")]).union(
        duplicates
    )
    block_sizes = (
        _Graph(documents, 3, 100_000, 64)
        ._blocks.groupBy("block")
        .count()
        .toPandas()["count"]
    )
    assert block_sizes.max() < 1.1 * block_sizes.mean() < 6000
    actual = (
        remove_repeated_spans(documents, 3, 100_000)
        .groupBy("document.doc_id", "document.text")
        .count()
        .collect()
    )
    assert as_multiset(actual) == as_multiset(
        [(7, "", 50_000), (None, "", 50_000), (None, "x ", 1), (8, "a b y", 1)]
    )


def test_removes_passage_repeated_at_both_ends_of_very_long_text(spark):
    passage = generate_prose(Random(1), 40)
    middle = " ".join(map(str, range(500_000)))
    (row,) = remove_repeated_spans(
        create_df(spark, SCHEMA, [(1, f"{passage} {middle} {passage}")])
    ).collect()
    assert (row.document.text, row.n_removed) == (f"{middle} ", 80)


def test_preserves_whitespace_in_remaining_text(spark):
    documents = create_df(
        spark,
        SCHEMA,
        [(1, " Title\n\nx y\tz  end\n"), (2, "x  y\nz"), (3, None), (4, "  ")],
    )
    rows = sorted(remove_repeated_spans(documents, 3).collect())
    assert [row.document.text for row in rows] == [" Title\n\nend\n", "", None, "  "]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []


def test_passage_removal_job_matches_brute_force_and_shuffles_texts_and_edges_once(
    spark, small_dir
):
    documents = pd.read_parquet(small_dir / "documents.parquet")
    word_counts = [len(split_words(text)) for text in documents.text]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining in zip(
            documents.doc_id, word_counts, remove_spans_reference(documents.text, 35)
        )
    ]
    result = repeated_passage_removal(spark, str(small_dir))
    assert as_multiset(result.collect()) == as_multiset(expected)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
    assert any(
        "ReusedExchange" in line and "before" in line for line in plan.splitlines()
    )
