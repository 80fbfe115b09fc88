"""All repetitive texts in these tests are synthetic."""

from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.periodic_runs import (
    RepetitionDetector,
    find_periodic_runs,
    summarise_runs,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_multiset,
    document,
    generate_prose,
    split_words,
)
from tests.support import create_df


def find_runs_brute_force(words) -> list[tuple[int, int, int]]:
    """Return all runs as (start, length, period). Periods are tried in ascending order, so each run gets its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        breaks = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        for i in np.flatnonzero(np.diff(breaks) > period):
            periods.setdefault(
                (int(breaks[i]), int(breaks[i + 1] - breaks[i]) - 1 + period), period
            )
    return sorted((*span, period) for span, period in periods.items())


def summary(text: str | None) -> tuple:
    words = split_words(text)
    runs = sorted(
        (run for run in find_runs_brute_force(words) if run[1] >= max(24, 3 * run[2])),
        key=lambda run: run[::2],
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def find_runs_streaming(symbols) -> list[tuple[int, int, int]]:
    detector = RepetitionDetector()
    return sorted(
        [
            *detector.extend(str(symbol).encode() for symbol in symbols),
            *detector.open_runs(),
        ]
    )


nested_repeats = st.recursive(
    st.text("abc", max_size=5),
    lambda parts: st.tuples(
        st.lists(parts, max_size=3).map("".join), st.integers(1, 5)
    ).map(lambda p: p[0] * p[1]),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(nested_repeats, max_size=4).map("".join) | st.text("ab", max_size=200))
def test_streaming_runs_match_brute_force(symbols):
    assert find_runs_streaming(symbols[:1500]) == find_runs_brute_force(
        list(symbols[:1500])
    )


def test_square_rich_sequences_match_brute_force():
    previous, fibonacci = "b", "a"
    while len(fibonacci) < 4000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [number.bit_count() % 2 for number in range(8192)]
    for symbols in (
        fibonacci,
        thue_morse,
        ("a" * 300 + "b") * 4,
        "x" + ("ab" * 70 + "a") * 5,
    ):
        assert find_runs_streaming(symbols) == find_runs_brute_force(list(symbols))


def test_detects_isolated_square_at_every_alignment():
    for period in range(1, 70):
        for start in range(35):
            assert find_runs_streaming(
                [*range(-start, 0), *range(period), *range(period), "x"]
            ) == [(start, 2 * period, period)]


def test_reports_square_as_soon_as_it_is_complete():
    words = Random(3).choices([b"a", b"b"], k=60) * 3
    detector = RepetitionDetector()
    closed_runs = []
    for n, word in enumerate(words, 1):
        closed_runs += detector.extend([word])
        expected = find_runs_brute_force(words[:n])
        assert sorted(detector.open_runs()) == [
            run for run in expected if run[0] + run[1] == n
        ]
        assert sorted(closed_runs) == [run for run in expected if run[0] + run[1] < n]


def test_long_runs_do_not_take_quadratic_time():
    n = 30_000
    inner_runs = [(i * (n + 1), n, 1) for i in range(3)]
    assert find_runs_streaming(("a" * n + "b") * 3) == sorted(
        [*inner_runs, (0, 3 * n + 3, n + 1)]
    )


def test_edge_cases_ties_and_nested_runs_match_brute_force(spark, odd_rows):
    texts = [
        "a b " * 12 + "x " + "c d e " * 12,
        ("la " * 30 + "stop\n") * 3,
        "a " * 23,
        "a b c d e f g h i " * 3,
    ]
    rows = [
        *odd_rows,
        *(document(1, text) for text in [*texts, texts[-1][:-2], "a\xa0b\x1c " * 40]),
    ]
    actual = summarise_runs(
        find_periodic_runs(create_df(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    assert as_multiset(actual) == as_multiset(
        (row[0], *summary(row[1])) for row in rows
    )


def test_very_long_text_collapses_to_first_period(spark):
    words = split_words(generate_prose(Random(4), 100_000))
    documents = create_df(
        spark, DOCUMENT_SCHEMA, [document(1, "\t".join(["start", *words * 4, "end"]))]
    )
    (row,) = find_periodic_runs(documents).collect()
    assert row == (
        1,
        400_002,
        [(1, 400_000, 100_000)],
        " ".join(["start", *words, "end"]),
    )


def test_empty_input_returns_no_rows_and_min_repeats_below_two_raises(no_docs):
    assert summarise_runs(find_periodic_runs(no_docs)).collect() == []
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(no_docs, min_repeats=1.5)
