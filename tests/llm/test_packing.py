import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from riskloom.llm.packing import (
    PACKING_TOKENIZER,
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
    build_packed_pieces,
)
from riskloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import as_multiset, ids_of

CAPACITY = 96


def encode(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def pack(documents):
    return pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), 2, CAPACITY, pool_bytes=1
    )


@pytest.mark.parametrize("cut_to_fit", [True, False])
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(cut_to_fit):
    random = Random(3)
    cost = AttentionCost(quadratic=0.125)
    lengths = [random.choice([100, 61, 60, random.randint(1, 100)]) for _ in range(300)]
    remaining = list(lengths)
    seq_lengths = [0] * ceil(sum(lengths) / 100)
    seq_costs = defaultdict(float)
    for item, start, length, sequence, offset in pack_balanced(
        lengths, 100, cost, cut_to_fit
    ):
        assert remaining[item] == max(remaining) == lengths[item] - start
        candidates = [
            index
            for index, seq_length in enumerate(seq_lengths)
            if seq_length + remaining[item] <= 100
        ]
        if candidates:
            assert (sequence, length) == (
                min(candidates, key=seq_costs.__getitem__),
                remaining[item],
            )
        elif cut_to_fit:
            assert seq_lengths[sequence] == min(seq_lengths) == 100 - length
        else:
            assert (sequence, length) == (len(seq_lengths), lengths[item])
            seq_lengths.append(0)
        assert offset == seq_lengths[sequence]
        remaining[item] -= length
        seq_lengths[sequence] += length
        seq_costs[sequence] += cost(length)
    assert not any(remaining) and max(seq_lengths) <= 100


def test_balanced_packing_has_lower_cost_variance_than_sequential():
    random = Random(4)
    cost = AttentionCost(quadratic=0.01)
    lengths = [min(int(random.lognormvariate(4, 1)) + 1, 400) for _ in range(2000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for placement in pack_balanced(lengths, 1000, cost, True):
        balanced_costs[placement.sequence] += cost(placement.length)
    for offset, length in zip(np.cumsum([0, *lengths]), lengths):
        sequential_costs[offset // 1000] += cost(length)
    assert (
        np.std(list(balanced_costs.values()))
        < np.std(list(sequential_costs.values())) / 3
    )


def test_packs_each_token_exactly_once_regardless_of_partitioning(odd_docs, odd_rows):
    pieces = pack(odd_docs).collect()
    encoded = zip(odd_rows, encode(row[1] for row in odd_rows))
    expected = Counter(
        (row[0], len(ids), *token) for row, ids in encoded for token in enumerate(ids)
    )
    actual = Counter(
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate(ids_of(p.ids), p.start)
    )
    assert actual == expected
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and piece.length == len(ids_of(piece.ids)) > 0
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(
        seq_lengths.values()
    ) == CAPACITY and seq_lengths.total() > 0.98 * CAPACITY * len(seq_lengths)
    assert as_multiset(
        pack(odd_docs.orderBy("text").repartition(5)).collect()
    ) == as_multiset(pieces)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_null_or_duplicate_doc_ids_do_not_skew_pools(spark, doc_id):
    text = when(col("id") % 2 == 0, "000000").otherwise(
        (col("id") + 100_000).cast("string")
    )
    documents = spark.range(100_000).select(
        lit(doc_id).cast("long").alias("doc_id"), text.alias("text")
    )
    pieces = pack_documents(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        2,
        capacity=128,
        pool_bytes=220_000,
    )
    tokens_per_pool = [
        total
        for _, total in pieces.groupBy(col("sequence_id") % 10).sum("length").collect()
    ]
    assert sum(tokens_per_pool) == 700_000 and tokens_per_pool == pytest.approx(
        [70_000] * 10, rel=0.05
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(0, 3, [4, 5]), (0, 0, [1, 2, 3]), (1, 0, [6, 7, 8, 9])]
    rows = [
        (*position, len(ids), 1.0, np.array(ids, "<u4").tobytes())
        for *position, ids in rows
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, cost double, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces, pad_id=300, capacity=8).collect())
    assert [ids_of(row.ids) for row in sequences] == [
        [1, 2, 3, 4, 5, 300, 300, 300],
        [6, 7, 8, 9],
    ]
    assert [row.piece_offsets for row in sequences] == [[0, 3], [0]]


def test_packing_uses_a_single_shuffle(odd_docs):
    assert (
        pack(odd_docs.checkpoint())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_empty_input_returns_no_pieces(no_docs):
    assert pack(no_docs).collect() == []


def test_build_packed_pieces_checksums_every_piece(spark, small_dir):
    documents = pd.read_parquet(small_dir / "documents.parquet")
    ids_by_doc = dict(zip(documents.doc_id, encode(documents.text)))
    pieces = build_packed_pieces(spark, str(small_dir)).toPandas()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert pieces.sequence_id.nunique() == ceil(pieces.length.sum() / 4096)
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
