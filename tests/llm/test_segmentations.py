import tracemalloc
from collections import Counter
from itertools import permutations
from math import exp
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import mix_hash64
from riskloom.llm.segmentations import (
    PIECE_MODEL,
    SegmentationSampler,
    Vocabulary,
    decode_pieces,
    encode_pieces,
    sample_segmentations,
    build_segmentation_samples,
    decode_to_bytes,
)
from riskloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, as_multiset, ids_of, generate_prose

ALPHA = 0.1


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary.of(model)


def enumerate_segmentations(
    model, vocabulary, text: str
) -> dict[tuple[int, ...], float]:
    def segment(suffix: str) -> list[tuple[int, ...]]:
        splits = [
            (model.piece_to_id(suffix[:size]), suffix[size:])
            for size in range(1, len(suffix) + 1)
        ]
        valid_splits = [
            (piece, tail) for piece, tail in splits if piece != model.unk_id()
        ]
        return (
            [
                (piece, *tail_pieces)
                for piece, tail in valid_splits
                for tail_pieces in segment(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        pieces: exp(ALPHA * vocabulary.log_probabilities[list(pieces)].sum())
        for pieces in segment(model.normalize(text))
    }
    return {
        pieces: weight / sum(weights.values()) for pieces, weight in weights.items()
    }


def run_sampling_trials(
    vocabulary, text: str, n_samples: int, n_trials: int, section_bytes: int
) -> list[list]:
    keys = mix_hash64(np.arange(1, n_trials + 1, dtype=np.uint64))
    return SegmentationSampler(vocabulary, n_samples, ALPHA, section_bytes).sample(
        [f" {text}".encode()] * n_trials, keys
    )


@pytest.fixture(params=[1, 1000], ids=["word-by-word", "whole"])
def section_bytes(request) -> int:
    return request.param


def test_sample_size_above_population_returns_each_segmentation_once(
    model, vocabulary, section_bytes
):
    exact_probs = enumerate_segmentations(model, vocabulary, "the  cat")
    for samples in run_sampling_trials(
        vocabulary, "the  cat", len(exact_probs) + 5, 3, section_bytes
    ):
        assert len(samples) == len(exact_probs) > 50
        assert {
            tuple(sample.pieces): exp(sample.log_probability) for sample in samples
        } == pytest.approx(exact_probs)
        assert {sample.log_inclusion for sample in samples} == {0}


def test_samples_are_without_replacement_and_inclusion_scores_are_unbiased(
    model, vocabulary, section_bytes
):
    exact_probs = enumerate_segmentations(model, vocabulary, "on it")
    n_trials = 12_000
    expected = [Counter() for _ in range(3)]
    for draws in permutations(exact_probs, 3):
        p1, p2, p3 = (exact_probs[pieces] for pieces in draws)
        for rank_probs, pieces in zip(expected, draws):
            rank_probs[pieces] += p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
    trials = run_sampling_trials(vocabulary, "on it", 3, n_trials, section_bytes)
    estimates = Counter()
    for rank, rank_probs in enumerate(expected):
        observed = Counter(tuple(samples[rank].pieces) for samples in trials)
        chi_square = sum(
            (observed[pieces] - n_trials * p) ** 2 / (n_trials * p)
            for pieces, p in rank_probs.items()
        )
        assert chi_square < 3 * len(exact_probs)
    for sample in (sample for samples in trials for sample in samples):
        estimates[tuple(sample.pieces)] += (
            exp(sample.log_probability - sample.log_inclusion) / n_trials
        )
    assert dict(estimates) == pytest.approx(exact_probs, abs=0.008)


def test_samples_entire_25mb_text_with_memory_proportional_to_output(vocabulary):
    text = f" {generate_prose(Random(5), 100_000)}".encode() * 34
    tracemalloc.start()
    (samples,) = SegmentationSampler(vocabulary, 2, 0.5).sample(
        [text], np.ones(1, np.uint64)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 25e6 and peak_bytes < 2 * sum(
        sample.pieces.nbytes for sample in samples
    ) + (64 << 20)
    assert samples[0].log_probability != samples[1].log_probability
    decoded = decode_to_bytes(
        pa.array(vocabulary.surfaces),
        pa.array([sample.pieces.tobytes() for sample in samples]),
    )
    assert decoded.to_pylist() == [text, text]


def test_edge_case_samples_are_distinct_deterministic_and_round_trip(
    odd_docs, odd_rows, path, model
):
    sampled = sample_segmentations(odd_docs, path)
    texts = {row[0]: row[1] or "" for row in odd_rows}
    rows = sampled.collect()
    assert all(
        row.round_trip and model.decode(ids_of(row.ids)) == texts[row.doc_id]
        for row in rows
    )
    # The whitespace-only text has just two segmentations: its two leading spaces form either one piece or two.
    sample_counts = {None: 1, "": 1, EDGE_CASE_TEXTS[2]: 2}
    expected = [
        (row[0], rank + 1)
        for row in odd_rows
        for rank in range(sample_counts.get(row[1], 3))
    ]
    assert as_multiset(row[:2] for row in rows) == as_multiset(expected)
    assert len({(row.doc_id, row.ids) for row in rows}) == len(set(expected))
    assert as_multiset(
        sample_segmentations(odd_docs.orderBy("text").coalesce(1), path).collect()
    ) == as_multiset(rows)
    assert as_multiset(
        sample_segmentations(odd_docs, path, seed=1).collect()
    ) != as_multiset(rows)
    assert all(
        row.text == texts[row.doc_id] for row in decode_pieces(sampled, path).collect()
    )


def test_encode_pieces_matches_sentencepiece(odd_docs, odd_rows, path, model):
    actual = [
        (row.doc_id, ids_of(row.ids)) for row in encode_pieces(odd_docs, path).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        (row[0], model.encode(row[1] or "")) for row in odd_rows
    )


def test_handles_empty_input_and_null_text(odd_docs, no_docs, path):
    assert sample_segmentations(no_docs, path).collect() == []
    (row,) = sample_segmentations(odd_docs.where(col("text").isNull()), path).collect()
    assert row[1:] == (1, b"", 0.0, 0.0, True)


def test_segmentation_job_samples_every_document(spark, small_dir, model):
    rows = build_segmentation_samples(spark, str(small_dir)).toPandas()
    rows = rows.merge(pd.read_parquet(small_dir / "documents.parquet"), how="outer")
    assert (rows.groupby("doc_id").ids_crc32.nunique() == 3).all() and (
        rows.log_inclusion <= 0
    ).all()
    assert [model.decode(ids_of(ids)) for ids in rows.ids] == list(rows.text)
