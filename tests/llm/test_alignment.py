import base64
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.alignment import (
    BYTE_TOKENIZER,
    Tokens,
    align_tokens,
    count_links,
    find_aligned_boundaries,
    build_token_alignments,
    add_link_stats,
)
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.segmentations import PIECE_MODEL
from riskloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_multiset,
    document,
    ids_of,
    generate_prose,
)
from tests.support import create_df

FRAGMENTS = [
    *" \n\t\r\xa0.,'aTé日🙂\x00▁",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "-" * 9,
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Return a reference aligner that encodes a whole text and groups its A and B ids at shared token end offsets."""
    a = Tokenizer.from_file(paths[0])
    b = SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    ranks = map(
        bytes.split, Path(paths[0]).with_suffix(".tiktoken").read_bytes().splitlines()
    )
    a_bytes = {int(rank): base64.b64decode(entry) for entry, rank in ranks}

    def get_b_bytes(piece_id: int) -> bytes:
        piece = b.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> list[tuple[list[int], list[int]]]:
        sides = (
            (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text))
            if text
            else ([], [])
        )
        token_bytes = [
            list(map(to_bytes, ids))
            for to_bytes, ids in zip((a_bytes.get, get_b_bytes), sides)
        ]
        if any(b"".join(parts) != f" {text}".encode() for parts in token_bytes):
            return []
        ends = [
            {end: n for n, end in enumerate(accumulate(map(len, parts), initial=0))}
            for parts in token_bytes
        ]
        spans = pairwise(sorted(ends[0].keys() & ends[1].keys()))
        return [
            tuple(ids[index[start] : index[stop]] for ids, index in zip(sides, ends))
            for start, stop in spans
        ]

    return align


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(["", "a", "b", "ab"]), max_size=30), max_size=6),
    st.integers(1, 40),
)
def test_finds_all_shared_boundaries_for_any_lane_size(texts, lane_bytes):
    """Each byte is labelled with the tokenizers that have a token ending there."""
    texts = [[*labels[:-1], "ab"] if labels else [] for labels in texts]

    def build_tokens(side: str) -> Tokens:
        ends = (
            np.flatnonzero([side in label for labels in texts for label in labels]) + 1
        )
        return Tokens(
            ends,
            lengths_to_offsets(
                [sum(side in label for label in labels) for labels in texts]
            ),
            ends,
        )

    a, b = build_tokens("a"), build_tokens("b")
    _, *expected = np.intersect1d(a.ends, b.ends, return_indices=True)
    assert np.array_equal(find_aligned_boundaries(a, b, lane_bytes), expected)


def test_alignment_matches_reference_on_edge_cases(
    spark, odd_rows, paths, plain_groups
):
    random = Random(11)
    fuzzed_texts = [
        "".join(random.choices(FRAGMENTS, k=random.randint(1, 10))) for _ in range(3000)
    ]
    rows = [
        *odd_rows,
        *(
            document(1, text)
            for text in [*fuzzed_texts, generate_prose(random, 120_000), " " * 5000]
        ),
    ]
    expected = []
    for row in rows:
        groups = plain_groups(row[1])
        sides = [[group[side] for group in groups] for side in (0, 1)]
        ids = [[token for part in parts for token in part] for parts in sides]
        boundaries = [list(accumulate(map(len, parts))) for parts in sides]
        links = [part[-1] for group in groups for part in group]
        expected.append(
            (
                row[0],
                *map(len, ids),
                len(groups),
                serialize_groups(groups),
                *ids,
                *boundaries,
                links,
            )
        )
    actual = align_tokens(
        create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2), *paths
    ).collect()
    assert as_multiset(
        (*row[:5], *map(ids_of, row[5:])) for row in actual
    ) == as_multiset(expected)


def test_tied_pairs_are_all_best_and_unseen_pairs_have_zero_count(spark):
    def create_aligned_df(*rows):
        return create_df(
            spark,
            "n_best int, links binary",
            [(9, np.array(row, "<u4").tobytes()) for row in rows],
        )

    counts = count_links(
        create_aligned_df([1, 7, 2, 7], [1, 7, 2, 7], [3, 7, 3, 8], [])
    )
    assert sorted(counts.collect()) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    assert sorted(
        add_link_stats(create_aligned_df([1, 7, 3, 7, 9, 9], []), counts).collect()
    ) == [(0, 0, 0), (3, 1, 3)]


def test_link_stats_join_fallback_matches_broadcast(spark):
    random = Random(5)
    doc_links = [
        [
            (random.randrange(30), random.randrange(8))
            for _ in range(random.randrange(50))
        ]
        for _ in range(80)
    ]
    # Cover duplicate rows, null and duplicate ids, empty links, and pairs missing from the counts.
    rows = [
        *enumerate(doc_links),
        *[(None, doc_links[1])] * 40,
        (1, doc_links[2]),
        (90, []),
        (91, [(99, 1), (99, 1)]),
    ]
    records = [
        (doc_id, 9, np.array(links, "<u4").tobytes(), "kept") for doc_id, links in rows
    ]
    aligned = create_df(
        spark,
        "doc_id long, n_best int, links binary, digest string",
        [*records, (92, 9, None, "kept")],
    )
    counts = Counter(pair for doc_id, links in rows if doc_id != 91 for pair in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    expected = [(92, "kept", 0, 0, 0)]
    for doc_id, links in rows:
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in links)
        expected.append(
            (doc_id, "kept", len(links), n_best, sum(counts[pair] for pair in links))
        )

    pair_counts = count_links(aligned.where(~col("doc_id").eqNullSafe(91)))
    joined, broadcast = (
        add_link_stats(aligned, pair_counts, limit)
        for limit in (len(counts) - 1, len(counts))
    )
    assert joined.dtypes == broadcast.dtypes
    assert (
        as_multiset(joined.collect())
        == as_multiset(broadcast.collect())
        == as_multiset(expected)
    )


def test_handles_empty_input_and_null_text(odd_docs, no_docs, paths):
    for documents, expected in (
        (no_docs, []),
        (odd_docs.where(col("text").isNull()), [(0,) * 6]),
    ):
        aligned = align_tokens(documents, *paths, details=["links"]).drop("doc_id")
        assert add_link_stats(aligned, count_links(aligned)).collect() == expected


def test_build_token_alignments_counts_links_across_corpus(
    spark, small_dir, tmp_path, plain_groups
):
    documents = pd.read_parquet(small_dir / "documents.parquet")
    documents.loc[[3, 5, 8], "text"] = [None, "", "a▁b"]
    documents.to_parquet(tmp_path / "documents.parquet")
    groups_by_doc = dict(zip(documents.doc_id, map(plain_groups, documents.text)))
    counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    expected = []
    for doc_id, groups in groups_by_doc.items():
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        link_stats = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        digest = sha256(serialize_groups(groups).encode()).hexdigest() if groups else ""
        expected.append(
            (doc_id, *token_counts, len(groups), len(links), *link_stats, digest)
        )
    assert sorted(build_token_alignments(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
