"""Cost-balanced packing of documents into training sequences.

Attention cost is quadratic in document length, so sequences with the same token count can differ widely in compute
time. Documents are therefore assigned, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from riskloom.llm.skew import with_doc_id_salt
from riskloom.llm.tokens import ENCODE_BYTES, END_ID, Encoder, get_tokenizer_path
from riskloom.runtime import get_shuffle_partitions

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
POOL_BYTES = 4 << 20
MIN_POOL_SEQUENCES = 64

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    f"{_CHUNK_SCHEMA}, length long, sequence_id long, offset long, cost double"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece, in units of one token's dense-layer cost. Defaults assume a hidden size of 4096."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 4096)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of an item, starting at index ``skipped``, to ``offset`` in a sequence."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: AttentionCost, allow_split: bool
) -> Iterator[Placement]:
    """Assign items, longest first, to the lowest-cost sequence they fit in, breaking ties by lowest sequence index.

    Starts with the minimum number of sequences that can hold all items. If an item fits in none, it is split to fill
    the sequence with the most free space and the remainder is requeued. Without ``allow_split``, it starts a new
    sequence instead.
    """
    queue = sorted((-length, item, 0) for item, length in enumerate(lengths))
    num_sequences = ceil(sum(lengths) / capacity)
    # Lengths never increase, so a sequence stays in the fill heap until an item fits, then moves to the cost heap.
    fill_heap = [(0, 0.0, sequence) for sequence in range(num_sequences)]
    cost_heap: list[tuple[float, int, int]] = []
    while queue:
        neg_length, item, item_offset = heapq.heappop(queue)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, used_tokens))
        if cost_heap:
            total_cost, sequence, used_tokens = heapq.heappop(cost_heap)
        elif allow_split:
            used_tokens, total_cost, sequence = heapq.heappop(fill_heap)
            length = capacity - used_tokens
            heapq.heappush(queue, (neg_length + length, item, item_offset + length))
        else:
            used_tokens, total_cost, sequence, num_sequences = (
                0,
                0.0,
                num_sequences,
                num_sequences + 1,
            )
        yield Placement(item, item_offset, length, sequence, used_tokens)
        heapq.heappush(
            fill_heap, (used_tokens + length, total_cost + cost(length), sequence)
        )


def _split_into_chunks(
    keys: pa.RecordBatch, encoded: pa.Array, capacity: int
) -> pa.RecordBatch:
    """Split documents into chunks of at most ``capacity`` tokens, so long documents are distributed across pools."""
    token_ids, offsets = flatten_column(encoded, ID_TYPE)
    doc_tokens = np.diff(offsets)
    chunk_counts = -(-doc_tokens // capacity)
    row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    start = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    chunks = to_binary_column(
        token_ids, np.append(offsets[row_idx] + start, len(token_ids))
    )
    key_columns = {name: keys[name].take(row_idx) for name in ("ticket", "doc_id")}
    return pa.record_batch(
        {
            **key_columns,
            "start": start,
            "doc_tokens": doc_tokens[row_idx],
            "ids": chunks,
        }
    )


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cost: AttentionCost = AttentionCost(),
    allow_split: bool = True,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize ``text`` and pack it into sequences of at most ``capacity`` tokens; return one row per document piece.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within a document of ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, its ``cost`` and its token ``ids``. Pieces are contiguous within a
    sequence. Sequence ids are unique but may have gaps.

    A single shuffle hash-partitions the chunks into pools of about ``pool_bytes`` of text. Each pool is a random sample
    of the corpus, regardless of sources and duplicates, and is balanced independently. With ``allow_split`` a pool
    needs less than one sequence of padding. The result does not depend on row order or partitioning.

    Null or empty text is encoded as just ``end_id``. A very long text is encoded in full by one task, using about 20
    times its size in memory, and then distributed across pools. Duplicate rows and rows with a null id are all packed
    and cause no skew, however many there are. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pool_bytes = max(pool_bytes, MIN_POOL_SEQUENCES * capacity * ID_TYPE.itemsize)
    salted_df, total_bytes = with_doc_id_salt(
        documents_df.select(col("doc_id").cast("long"), "text"), pool_bytes // 4
    )
    num_pools = max(ceil(total_bytes / pool_bytes), 1)
    encoder = Encoder(documents_df.sparkSession, tokenizer_path, end_id)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            yield _split_into_chunks(batch, encoder.encode(batch["text"]), capacity)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        token_ids, offsets = flatten_column(pool["ids"].combine_chunks(), ID_TYPE)
        placements = list(
            pack_balanced(np.diff(offsets).tolist(), capacity, cost, allow_split)
        )
        item, item_offset, length, sequence, sequence_offset = np.array(
            placements, np.int64
        ).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(item),
                "start": pool["start"].to_numpy()[item] + item_offset,
                "length": length,
                "doc_tokens": pool["doc_tokens"].take(item),
                "sequence_id": sequence * num_pools + key[0].as_py(),
                "offset": sequence_offset,
                "cost": cost(length.astype(float)),
                "ids": to_binary_column(
                    token_ids[expand_ranges(offsets[item] + item_offset, length)],
                    lengths_to_offsets(length),
                ),
            }
        )

    pool_id = pmod(xxhash64("doc_id", "ticket", "start"), lit(num_pools)).cast("int")
    chunks_df = (
        salted_df.mapInArrow(tokenize_and_chunk, f"ticket long, {_CHUNK_SCHEMA}")
        .withColumn("pool", pool_id)
        .drop("ticket")
    )
    # Pools are evenly sized, so assign them round-robin; hashing would give some tasks several times the average load.
    partitioned_df = chunks_df.repartitionById(
        min(num_pools, get_shuffle_partitions(documents_df.sparkSession)), "pool"
    )
    return partitioned_df.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens``, ``cost``, ``piece_offsets`` and ``ids``.

    ``piece_offsets`` marks the attention boundaries. Token ids are padded to ``capacity`` unless the token count is
    already a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    target_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded_ids = rpad(
        concatenated_ids,
        target_bytes.cast("int"),
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        "cost",
        col("pieces.offset").alias("piece_offsets"),
        padded_ids.alias("ids"),
    )


def build_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences of similar attention cost and return each piece's placement."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces_df = pack_documents(
        documents_df, get_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
