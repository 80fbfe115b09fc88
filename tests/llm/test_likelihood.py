import struct
import zlib
from collections import Counter
from functools import cache
from math import exp, log, log10, prod
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskloom import runtime
from riskloom.llm import likelihood
from riskloom.llm.likelihood import (
    PieceLattice,
    count_corpus,
    compute_document_likelihoods,
    score_documents,
)
from riskloom.llm.segmentations import PIECE_MODEL, Vocabulary
from riskloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, document, generate_prose, split_words
from tests.support import assert_rows, create_df

END = None


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def plain_marginal(path):
    """Return a brute-force reference function for a string's log10 marginal over all segmentations."""
    model = SentencePieceProcessor(model_file=path)
    weights = Vocabulary.of(model).log_probabilities
    normal_ids = (
        n
        for n in range(len(weights))
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    )
    pieces = {model.id_to_piece(n).replace("▁", " "): weights[n] for n in normal_ids}

    @cache
    def compute_marginal(text: str) -> float:
        forward = [0.0]
        for stop, char in enumerate(text, 1):
            starts = [
                start
                for start in range(max(stop - 16, 0), stop)
                if text[start:stop] in pieces
            ]
            path_scores = [
                forward[start] + pieces[text[start:stop]] for start in starts
            ]
            if char not in pieces:
                path_scores.append(
                    forward[-1]
                    + sum(
                        weights[model.piece_to_id(f"<0x{b:02X}>")]
                        for b in char.encode()
                    )
                )
            forward.append(np.logaddexp.reduce(path_scores))
        return float(forward[-1]) / log(10)

    return compute_marginal


@pytest.fixture(scope="module")
def learned_marginal(path):
    """Return a reference trainer that runs forward-backward EM on a set of words and returns a marginal function."""
    model = SentencePieceProcessor(model_file=path)
    prior = Vocabulary.of(model).log_probabilities
    normal_ids = (
        n
        for n in range(len(prior))
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    )
    ids = {model.id_to_piece(n).replace("▁", " "): n for n in normal_ids}

    @cache
    def get_edges(text: str) -> list[tuple]:
        edges = []
        for stop, char in enumerate(text, 1):
            edges += [
                (start, stop, [ids[text[start:stop]]])
                for start in range(max(stop - 16, 0), stop)
                if text[start:stop] in ids
            ]
            if char not in ids:
                edges.append(
                    (
                        stop - 1,
                        stop,
                        [model.piece_to_id(f"<0x{b:02X}>") for b in char.encode()],
                    )
                )
        return edges

    def sum_paths(edges: list[tuple], weights: list[float]) -> dict[int, float]:
        sums = {edges[0][0]: 0.0}
        for source, target, pieces in edges:
            path_score = sums[source] + sum(weights[piece] for piece in pieces)
            sums[target] = (
                float(np.logaddexp(sums[target], path_score))
                if target in sums
                else path_score
            )
        return sums

    @cache
    def fit(words: frozenset):
        weights, chunk_size = prior.tolist(), likelihood.PART_CHARACTERS
        chunks = [
            f" {word}"[start : start + chunk_size]
            for word in words
            for start in range(0, len(word) + 1, chunk_size)
        ]
        for _ in range(likelihood.LEARNING_PASSES):
            counts = [0.0] * len(prior)
            for chunk in chunks:
                forward = sum_paths(get_edges(chunk), weights)
                backward = sum_paths(
                    [
                        (stop, start, pieces)
                        for start, stop, pieces in reversed(get_edges(chunk))
                    ],
                    weights,
                )
                for start, stop, pieces in get_edges(chunk):
                    for piece in pieces:
                        counts[piece] += exp(
                            forward[start]
                            + sum(weights[n] for n in pieces)
                            + backward[stop]
                            - backward[0]
                        )
            weights = np.log(
                (counts + len(prior) * np.exp(prior)) / (sum(counts) + len(prior))
            ).tolist()
        return cache(
            lambda text: sum_paths(get_edges(text), weights)[len(text)] / log(10)
        )

    return fit


def tokens_of(text: str | None) -> list:
    return [*split_words((text or "").encode().lower().decode()), END]


def compute_reference_scores(train_texts, texts, learned_marginal) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    end_prob = (counts[END] + 1) / (counts.total() + 2)
    denominator = counts.total() + len(counts) + 1
    rows = []
    n_words = counts.total() - counts[END]
    backoff_weight = len(counts.keys() - {END}) + 1
    marginal = learned_marginal(frozenset(counts) - {END})

    def score_word(word: str) -> float:
        backoff = log10(backoff_weight) + marginal(f" {word}")
        return (
            log10(counts[word] + 10**backoff) if counts[word] else backoff
        ) - log10(n_words + backoff_weight)

    for tokens in map(tokens_of, texts):
        base_score = sum(log10((counts[token] + 1) / denominator) for token in tokens)
        score = sum(
            score_word(word) + log10(1 - end_prob) for word in tokens[:-1]
        ) + log10(end_prob)
        rows.append(
            (len(tokens), sum(counts[token] > 0 for token in tokens), base_score, score)
        )
    return rows


def build_unigram_model(probs: dict[str, float]) -> SentencePieceProcessor:
    """Build a synthetic unigram model by serializing piece probabilities in the SentencePiece protobuf format."""

    def encode_field(content: bytes) -> bytes:
        return b"\x0a" + bytes([len(content)]) + content

    entries = [
        encode_field(piece.encode()) + b"\x15" + struct.pack("<f", log(prob))
        for piece, prob in probs.items()
    ]
    return SentencePieceProcessor(
        model_proto=b"".join(
            map(encode_field, [encode_field(b"<unk>") + b"\x18\x02", *entries])
        )
    )


def test_unigram_marginals_match_enumerated_segmentations():
    probs = {
        "▁": 0.1,
        "▁a": 0.2,
        "a": 0.25,
        "b": 0.15,
        "ab": 0.12,
        "bab": 0.1,
        "é": 0.05,
        "aé": 0.03,
    }
    lattice = PieceLattice(Vocabulary.of(build_unigram_model(probs)))
    probs_with_unk = probs | {"日": min(probs.values())}

    def list_segmentations(suffix: str) -> list[list[str]]:
        heads = [piece for piece in probs_with_unk if suffix.startswith(piece)]
        return (
            [
                [head, *tail]
                for head in heads
                for tail in list_segmentations(suffix[len(head) :])
            ]
            if suffix
            else [[]]
        )

    words = ["a", "b", "abababab", "aébab", "日", "ab日日aé"]
    expected = [
        sum(
            prod(map(probs_with_unk.get, pieces))
            for pieces in list_segmentations(f"▁{word}")
        )
        for word in words
    ]
    assert list(10 ** lattice.log10_marginals(pa.array(words))) == pytest.approx(
        expected, rel=1e-5
    )


def test_product_of_word_marginals_equals_full_text_marginal(path, plain_marginal):
    words = [
        *split_words(generate_prose(Random(2), 400)),
        "🙂ǅ日本語",
        "<s>",
        "a▁b",
        "-" * 40,
    ]
    actual = PieceLattice(
        Vocabulary.of(SentencePieceProcessor(model_file=path))
    ).log10_marginals(pa.array(words))
    assert actual.sum() == pytest.approx(
        plain_marginal(" " + " ".join(words)), rel=1e-12
    )


@pytest.mark.parametrize(
    ("lockstep_stretches", "lone_bytes"),
    [(3, 1), (3, 7), (20, 64), (10**9, 5), (10**9, 1000)],
)
def test_vectorized_and_sequential_marginals_are_identical(
    path, monkeypatch, lockstep_stretches, lone_bytes
):
    # The long words are synthetic, so that pieces span every position.
    words = pa.array(
        [
            *split_words(generate_prose(Random(5), 60)),
            "a" * 300,
            "-" * 131,
            "er" * 90,
            "ст" * 40,
            "🙂ǅ日本語" * 9,
            "",
        ]
    )
    models = SentencePieceProcessor(model_file=path), build_unigram_model(
        {"▁": 0.2, "a": 0.4, "aa": 0.3, "ст": 0.1}
    )
    for lattice in (PieceLattice(Vocabulary.of(model)) for model in models):
        monkeypatch.setattr(likelihood, "LOCKSTEP_STRETCHES", 1)
        vectorized = lattice.log10_marginals(words)
        monkeypatch.setattr(likelihood, "LOCKSTEP_STRETCHES", lockstep_stretches)
        monkeypatch.setattr(likelihood, "LONE_BYTES", lone_bytes)
        assert list(lattice.log10_marginals(words)) == list(vectorized)


def test_long_word_edges_are_computed_in_batches(path, plain_marginal, monkeypatch):
    lattice = PieceLattice(Vocabulary.of(SentencePieceProcessor(model_file=path)))
    batch_sizes = []
    get_edges = lattice._edges
    word = "a" * (2 * likelihood.LONE_BYTES + 5)
    monkeypatch.setattr(
        lattice,
        "_edges",
        lambda encoded, nodes: batch_sizes.append(len(nodes))
        or get_edges(encoded, nodes),
    )
    assert lattice.log10_marginals(pa.array([word]))[0] == pytest.approx(
        plain_marginal(f" {word}"), rel=1e-12
    )
    assert len(batch_sizes) < 10 and max(batch_sizes) == likelihood.LONE_BYTES


@pytest.mark.parametrize("common_words", [0, 300, likelihood.COMMON_WORDS])
def test_edge_case_scores_match_reference_for_any_broadcast_size(
    spark, odd_rows, path, learned_marginal, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    monkeypatch.setattr(runtime, "HOT_KEY_ROWS", 5000)
    train_rows = odd_rows[::2]
    rows = [*odd_rows, document(1, "ka " * 300_000), document(2, "ab" * 3000)]
    counts = count_corpus(create_df(spark, DOCUMENT_SCHEMA, train_rows))
    assert counts.common.num_rows <= common_words
    expected = compute_reference_scores(
        [row[1] for row in train_rows], [row[1] for row in rows], learned_marginal
    )
    scored = score_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows), counts, path
    ).drop("perplexity")
    assert_rows(scored, [(row[0], *scores) for row, scores in zip(rows, expected)])


def test_handles_empty_training_and_scoring_input(odd_docs, no_docs, path):
    counts = count_corpus(no_docs)
    assert score_documents(no_docs, counts, path).collect() == []
    null_text_scores = score_documents(
        odd_docs.where(col("text").isNull()), counts, path
    )
    assert_rows(null_text_scores.drop("doc_id"), [(1, 0, 0.0, log10(0.5), 2.0)])


@pytest.mark.parametrize("common_words", [0, likelihood.COMMON_WORDS])
def test_unseen_texts_in_training_language_score_close_to_baseline(
    spark, path, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    # The language is synthetic, so the pretrained subword vocabulary carries no information about it.
    random = Random(3)
    words = split_words(generate_prose(random, 200))
    rows = [
        document(doc_id, " ".join([*random.choices(words, k=300), f"new{doc_id}"]))
        for doc_id in range(40)
    ]
    counts = count_corpus(create_df(spark, DOCUMENT_SCHEMA, rows[:35]))
    scored = score_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows[35:]), counts, path
    ).collect()
    assert [row.n_tokens - row.n_known for row in scored] == [1] * 5
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored], rel=0.05
    )


def test_english_scores_higher_than_shuffled_characters(spark, odd_docs, path):
    # Both texts are synthetic, and the second is deliberately corrupted.
    text = "the people of the town walked home together after the market had closed for the evening"
    rows = [document(1, text), document(2, "".join(Random(1).sample(text, len(text))))]
    scored = score_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows), count_corpus(odd_docs), path
    )
    fluent, shuffled = sorted(scored.collect())
    assert fluent.score > shuffled.score and fluent.perplexity < shuffled.perplexity


def test_compute_document_likelihoods_does_not_train_on_held_out_documents(
    spark, small_dir, tmp_path, learned_marginal
):
    documents = pd.read_parquet(small_dir / "documents.parquet")
    documents.loc[[3, 5], "text"] = [None, ""]
    documents.to_parquet(tmp_path / "documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in documents.doc_id
    ]
    train_texts = documents.text[~np.array(held_out)]
    n_tokens = sum(len(tokens_of(text)) for text in train_texts)
    scores = compute_reference_scores(train_texts, documents.text, learned_marginal)
    expected = [
        (*key, *row[:2], n_tokens, *row[2:])
        for key, row in zip(zip(documents.doc_id, held_out), scores)
    ]
    assert any(held_out)
    assert_rows(compute_document_likelihoods(spark, str(tmp_path)), expected)
