"""Detect and collapse periodic runs of words, such as text generation loops, using online square detection.

A square is a sequence followed immediately by a copy of itself. Words are processed one at a time, and each completed
aligned block of 1, 2, 4, ... words becomes a candidate (a "catcher" in the paper) that is compared with the suffix of
the text while it is two to four block lengths behind. The first half of a square with period q contains an aligned
block of q/4 to q/2 words, so one catcher matches and predicts where the square will end. A verified square is then
extended word by word into a run, merging overlapping squares. At most four catchers of each size are active at once.
Based on Kosolobov, "Online square detection" (2014).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)
from xxhash import xxh64_intdigest

from riskloom.llm.arrays import slice_batches

MIN_RUN_WORDS = 24
MIN_REPEATS = 3

# Maximum number of words compared directly. Longer spans use a polynomial rolling hash to bound the comparison cost.
DIRECT_WORDS = 32
HASH_MODULUS = 2**89 - 1
HASH_BASE = 0x9E3779B97F4A7C15

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class PeriodicRun(NamedTuple):
    """A span of ``length`` words starting at word index ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


class RepetitionDetector:
    """Detect periodic runs in a word stream. Each word costs a dictionary lookup, or O(log^2 n) in the worst case."""

    def __init__(self) -> None:
        self._words: list[bytes] = []
        self._prefix_prints = [0]
        # Block end offsets, keyed by the block's last word. Blocks with the same end offset share one entry.
        self._catchers: dict[bytes, list[int]] = {}
        # (start, period) pairs for candidate squares, keyed by expected end offset, and for open runs.
        self._foretold: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._growing: list[tuple[int, int]] = []

    def open_runs(self) -> list[PeriodicRun]:
        """Return the runs that extend to the last word, including any square that word completes."""
        return [
            PeriodicRun(start, len(self._words) - start, period)
            for start, period in self._growing
        ]

    def extend(self, new_words: Iterable[bytes]) -> list[PeriodicRun]:
        """Append words one at a time and return the runs they close, each at least two periods long."""
        words = self._words
        catchers = self._catchers
        candidates = self._foretold
        closed_runs = []
        for end, word in enumerate(new_words, len(words) + 1):
            if self._growing and any(
                words[-period] != word for _, period in self._growing
            ):
                closed_runs += [
                    run for run in self.open_runs() if words[-run.period] != word
                ]
                self._growing = [
                    (start, period)
                    for start, period in self._growing
                    if words[-period] == word
                ]
            words.append(word)
            active_ends = [end]
            for block_end in catchers.get(word, ()):
                max_block_size = block_end & -block_end
                if end - block_end < 4 * max_block_size - 1:
                    active_ends.append(block_end)
                    self._catch(block_end, end)
            catchers[word] = active_ends
            if end in candidates:
                self._growing += [
                    square
                    for square in candidates.pop(end)
                    if self._is_new_square(*square)
                ]
        return closed_runs

    def _catch(self, block_end: int, end: int) -> None:
        """Record a candidate square if the block matches the current suffix of the text."""
        period = end - block_end
        block_size = 1 << (period + 1).bit_length() - 2
        if not self._end_alike(block_end, end, block_size) or self._repeats_a_run(
            block_end, period
        ):
            return
        # If the preceding block also matches, its catcher has already handled this candidate.
        if self._end_alike(block_end, end, 2 * block_size):
            return
        match_length = step = block_size
        while step := step // 2:
            match_length += step * self._end_alike(block_end, end, match_length + step)
        self._foretold[end - match_length + period].append(
            (block_end - match_length, period)
        )

    def _repeats_a_run(self, start: int, period: int) -> bool:
        """Return whether the suffix from ``start`` is covered by an open run whose period divides ``period``."""
        return any(
            run_start <= start and period % run_period == 0
            for run_start, run_period in self._growing
        )

    def _is_new_square(self, start: int, period: int) -> bool:
        middle, words = start + period, self._words
        if self._repeats_a_run(middle, period) or not self._end_alike(
            middle, len(words), period
        ):
            return False
        return words[start:middle] == words[middle:]

    def _end_alike(self, left_end: int, right_end: int, length: int) -> bool:
        """Return whether the ``length`` words before ``left_end`` match those before the later offset ``right_end``."""
        words = self._words
        n_direct = min(length, DIRECT_WORDS)
        if (
            length > left_end
            or words[left_end - n_direct : left_end]
            != words[right_end - n_direct : right_end]
        ):
            return False
        if length == n_direct:
            return True
        hashes = self._prefix_prints
        for word in words[len(hashes) - 1 :]:
            hashes.append(
                (hashes[-1] * HASH_BASE + xxh64_intdigest(word)) % HASH_MODULUS
            )
        prefix_diff = (hashes[right_end - length] - hashes[left_end - length]) * pow(
            HASH_BASE, length, HASH_MODULUS
        )
        return (hashes[right_end] - hashes[left_end] - prefix_diff) % HASH_MODULUS == 0


def _collapse_runs(words: Sequence[bytes], runs: Iterable[PeriodicRun]) -> bytes:
    """Drop the words after the first period of each run and join the rest with spaces."""
    kept_words, position = [], 0
    for start, stop in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept_words += words[position:start]
        position = max(position, stop)
    return b" ".join([*kept_words, *words[position:]])


def find_periodic_runs(
    documents: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    min_repeats: float = MIN_REPEATS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row, without a shuffle.

    Text is split on ASCII whitespace into zero-indexed words. A run is a maximal periodic span of at least
    ``min_words`` words and at least ``min_repeats`` times its minimal period. Runs may overlap or nest, and are sorted
    by start, then period. The collapsed text drops the words after the first period of each run and joins the rest
    with single spaces. Every run is verified by direct word comparison.

    Null or empty text has no runs and collapses to an empty string. Each text is processed in full by one task, using
    up to 250 bytes per word. Null IDs and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice")

    def process_text(text: bytes) -> tuple[int, list[PeriodicRun], str]:
        words = text.split()
        detector = RepetitionDetector()
        all_runs = [*detector.extend(words), *detector.open_runs()]
        runs = [
            run
            for run in all_runs
            if run.length >= max(min_words, min_repeats * run.period)
        ]
        runs.sort(key=lambda run: (run.start, run.period))
        return len(words), runs, _collapse_runs(words, runs).decode(errors="replace")

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            n_words, runs, collapsed = map(list, zip(*map(process_text, texts)))
            columns = {
                "n_words": n_words,
                "runs": pa.array(runs, pa.list_(_RUN_TYPE)),
                "collapsed": collapsed,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        process_batches, _RUNS_SCHEMA
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise :func:`find_periodic_runs` output as ``n_runs``, the most repeated run, and digests of runs and text.

    Repeat counts are compared as exact fractions, with ties broken by smallest start, then period. For documents with
    no runs, ``start``, ``length``, ``period`` and ``exponent_milli`` (the repeat count times 1000) are null.
    """
    runs = col("runs")
    most_repeated_run = aggregate(
        runs,
        get(runs, 0),
        lambda best, run: when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    lines = transform(
        runs,
        lambda run: concat(
            concat_ws(",", *[run[name] for name in PeriodicRun._fields]), lit("\n")
        ),
    )
    return runs_df.withColumn("strongest", most_repeated_run).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "strongest.*",
        call_function(
            "div", 1000 * col("strongest.length"), col("strongest.period")
        ).alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
