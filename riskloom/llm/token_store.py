"""Store a corpus as one stream of token ids in grammar-compressed files that support full scans and random access.

Each task writes one file of shards. The ``manifest`` table records each shard's file, byte offset and ``start``
position in the stream.

All numbers are little-endian. A shard consists of a header, the tables defined by :func:`_shard_dtype`, and the
symbols. Readers load the header and tables, then fetch only the symbols for the requested range.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
)

from riskloom.llm.arrays import (
    ID_TYPE,
    SLICE_BYTES,
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    mix_hash64,
    slice_batches,
)
from riskloom.llm.skew import salted_lookup, with_exclusive_prefix_sum
from riskloom.llm.storage import create_file, open_file
from riskloom.llm.tokens import END_ID, Encoder, get_tokenizer_path
from riskloom.runtime import checkpoint, get_shuffle_partitions
from riskloom.sources.folders import Folder

# A rule is stored as two symbols and a length, so it only saves space when used at least five times.
MIN_USES = 5
# Minimum number of hash table slots per frequent pair.
SLOTS_PER_PAIR = 16
# 2^64 divided by the golden ratio, the multiplier of Fibonacci hashing.
GOLDEN = 0x9E3779B97F4A7C15

MAGIC = b"REPAIR01"
# Magic bytes; document, terminal, rule and symbol counts; bytes per symbol; CRC-32 of the tables and of the symbols.
HEADER = "<8s4Q3I"
# Number of symbols between entries of the sparse seek index, which stores token offsets.
MARK_SPACING = 256

STORE_TOKENIZER = "byte_bpe_50k.json"
# Bin size, in tokens, for the range join between requested ranges and shards.
STRETCH_IDS = 1 << 20


# Re-Pair compression (Larsson and Moffat, 1999), replacing multiple pairs per iteration


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``len(terminals)`` map to token ids; the rest expand to ``left`` and ``right``.

    ``lengths`` holds each symbol's expanded length, so a position can be located without expanding earlier symbols.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def extract(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)``, expanding only the rules that overlap that range."""
        ids = np.empty(stop - start, ID_TYPE)
        symbols, positions = (
            symbols.astype(np.intp),
            lengths_to_offsets(self.lengths[symbols])[:-1] - start,
        )
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self.lengths[symbols] > 0)
            symbols = symbols[in_range]
            positions = positions[in_range]
            is_terminal = symbols < len(self.terminals)
            ids[positions[is_terminal]] = self.terminals[symbols[is_terminal]]
            rules = symbols[~is_terminal] - len(self.terminals)
            positions = positions[~is_terminal]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]], dtype=np.intp)
            positions = np.append(positions, positions + self.lengths[left])
        return ids

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode all symbols to token ids. Each distinct symbol is expanded once."""
        encoded = pa.array(symbols).dictionary_encode()
        unique_symbols = encoded.dictionary.to_numpy()
        offsets = lengths_to_offsets(self.lengths[unique_symbols])
        expansions = to_binary_column(
            self.extract(unique_symbols, 0, offsets[-1]), offsets
        ).cast(pa.large_binary())
        return flatten_column(expansions.take(encoded.indices), ID_TYPE)[0]


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of symbols into one integer of twice the symbol width."""
    pairs = np.left_shift(left, 8 * left.itemsize, dtype=f"u{2 * left.itemsize}")
    pairs |= right
    return pairs


def _unpack_pairs(pairs: np.ndarray) -> np.ndarray:
    """Unpack pairs into their left and right symbols."""
    return np.array(np.divmod(pairs, 1 << 4 * pairs.itemsize), ID_TYPE)


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_USES`` times, in ascending order of frequency.

    Ties are broken by hash so that long repeated sequences produce balanced rules.
    """
    sorted_pairs = np.sort(pairs)
    starts = run_starts(sorted_pairs)
    counts = np.diff(starts, append=len(sorted_pairs))
    frequent_indices = np.flatnonzero(counts >= MIN_USES)
    frequent = sorted_pairs[starts[frequent_indices]]
    hash_order = np.argsort(mix_hash64(_pack_pairs(*_unpack_pairs(frequent))))
    return frequent[
        hash_order[np.argsort(counts[frequent_indices[hash_order]], kind="stable")]
    ]


def _rank_pairs(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in ``frequent``, or 0 if absent. Only hash collisions need a binary search."""
    key_bits = 8 * pairs.itemsize
    slot_bits = (SLOTS_PER_PAIR * len(frequent)).bit_length()

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys * (GOLDEN >> 64 - key_bits) >> max(key_bits - slot_bits, 0)
        ).astype(np.intp)

    slots = hash_to_slots(frequent)
    frequent_ranks = np.arange(1, len(frequent) + 1)
    collision_marker = len(frequent) + 1
    table = np.zeros(1 << slot_bits, np.min_scalar_type(collision_marker))
    table[slots] = frequent_ranks
    table[slots[table[slots] != frequent_ranks]] = collision_marker

    ranks = table.take(hash_to_slots(pairs))
    unresolved = np.flatnonzero(ranks == collision_marker)
    colliding = np.flatnonzero(table[slots] == collision_marker)
    colliding = colliding[np.argsort(frequent[colliding])]
    ranks[unresolved] = (
        colliding[np.searchsorted(frequent[colliding[:-1]], pairs[unresolved])] + 1
    )
    ranks *= np.pad(frequent, (1, 0)).take(ranks) == pairs
    return ranks


def _self_overlap_mask(pairs: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices of every second pair in a run of identical symbols.

    Each of these overlaps the preceding pair, so the two cannot both be replaced.
    """
    repeats = np.flatnonzero(overlaps_next & (pairs[1:] == pairs[:-1])) + 1
    run_lengths = np.diff(
        run_starts(repeats - np.arange(len(repeats))), append=len(repeats)
    )
    return repeats[expand_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]


def _replaceable_mask(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices of frequent pairs that outrank both overlapping neighbours."""
    is_replaceable = ranks > 0
    is_replaceable[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    is_replaceable[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    return np.flatnonzero(is_replaceable)


def _downcast_symbols(symbols: np.ndarray, n_distinct: int) -> np.ndarray:
    return symbols.astype(np.min_scalar_type(max(n_distinct - 1, 0)), copy=False)


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence, stopping when no new rule would save space.

    Each iteration counts adjacent pairs and replaces the frequent ones with new symbols; when two overlap, the more
    frequent one takes priority. A pair's count never increases, so later iterations use a linked list to visit only
    the positions of frequent and newly created pairs. Symbols use the smallest dtype that fits them all.
    """
    encoded = pa.array(ids).dictionary_encode()
    terminals = encoded.dictionary.to_numpy()
    n_tokens = len(ids)
    symbols = _downcast_symbols(encoded.indices.to_numpy(), len(terminals))
    index_dtype = np.min_scalar_type(-n_tokens - 2)
    next_pos = np.arange(1, n_tokens + 2, dtype=index_dtype)
    prev_pos = np.arange(-1, n_tokens, dtype=index_dtype)
    keep_mask = np.ones(n_tokens, bool)
    is_candidate = np.append(np.ones(max(n_tokens - 1, 0), bool), [False, False])
    rules = np.empty((2, 0), ID_TYPE)
    lengths = np.ones(len(terminals), ID_TYPE)
    while len(left_pos := np.flatnonzero(is_candidate)):
        right_pos = next_pos.take(left_pos)
        pairs = _pack_pairs(symbols.take(left_pos), symbols.take(right_pos))
        overlaps_next = right_pos[:-1] == left_pos[1:]
        overlapping = _self_overlap_mask(pairs, overlaps_next)
        frequent = _frequent_pairs(np.delete(pairs, overlapping))
        ranks = _rank_pairs(pairs, frequent)
        is_candidate[left_pos] = ranks > 0
        ranks[overlapping] = 0
        selected = _replaceable_mask(ranks, overlaps_next)
        pair_ids = ranks.take(selected).astype(np.intp) - 1
        meets_min_uses = np.bincount(pair_ids, minlength=len(frequent)) >= MIN_USES
        eligible = np.flatnonzero(meets_min_uses.take(pair_ids))
        selected = selected.take(eligible)
        pair_ids = pair_ids.take(eligible)

        new_rules = _unpack_pairs(frequent[meets_min_uses])
        symbols = _downcast_symbols(symbols, len(lengths) + new_rules.shape[1])
        merged_pos = left_pos.take(selected)
        removed_pos = right_pos.take(selected).astype(np.intp)
        symbols[merged_pos] = (
            (len(lengths) - 1 + np.cumsum(meets_min_uses))
            .astype(symbols.dtype)
            .take(pair_ids)
        )
        next_pos[merged_pos] = successors = next_pos.take(removed_pos)
        prev_pos[successors] = merged_pos
        keep_mask[removed_pos] = is_candidate[removed_pos] = False
        (
            is_candidate[prev_pos.take(merged_pos)],
            is_candidate[merged_pos],
            is_candidate[-1],
        ) = (True, successors < n_tokens, False)
        rules = np.append(rules, new_rules, axis=1)
        lengths = np.append(lengths, np.add(*lengths[new_rules]))
    return Grammar(terminals, *rules.astype(symbols.dtype), lengths), symbols.compress(
        keep_mask
    )


# Shard binary format


def _shard_dtype(
    n_documents: int, n_terminals: int, rules: int, n_symbols: int, symbol_bytes: int
) -> np.dtype:
    return np.dtype(
        [
            ("doc_ids", "<i8", (n_documents,)),
            ("doc_offsets", "<i8", (n_documents + 1,)),
            ("marks", "<i8", (n_symbols // MARK_SPACING + 1,)),
            ("terminals", ID_TYPE, (n_terminals,)),
            ("rule_lengths", ID_TYPE, (rules,)),
            ("left", f"<u{symbol_bytes}", (rules,)),
            ("right", f"<u{symbol_bytes}", (rules,)),
            ("id_is_null", "?", (n_documents,)),
        ]
    )


def encode_shard(doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray) -> bytes:
    """Serialize a batch of tokenized documents as a shard, compressed with its own grammar."""
    grammar, symbols = compress(ids)
    sizes = (
        len(doc_ids),
        len(grammar.terminals),
        len(grammar.left),
        len(symbols),
        symbols.itemsize,
    )
    fields = (
        doc_ids.fill_null(0).to_numpy(),
        doc_offsets,
        lengths_to_offsets(grammar.lengths[symbols])[::MARK_SPACING],
        grammar.terminals,
        grammar.lengths[len(grammar.terminals) :],
        grammar.left,
        grammar.right,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    tables = np.array(fields, _shard_dtype(*sizes)).tobytes()
    return (
        struct.pack(HEADER, MAGIC, *sizes, zlib.crc32(tables), zlib.crc32(symbols))
        + tables
        + symbols.tobytes()
    )


class Shard:
    """Reader for the shard that starts at byte ``offset`` of an open file."""

    def __init__(self, file: BinaryIO, offset: int = 0):
        file.seek(offset)
        magic, *sizes, tables_crc, self._symbols_crc = struct.unpack(
            HEADER, file.read(struct.calcsize(HEADER))
        )
        if magic != MAGIC:
            raise ValueError(f"No token shard starts at byte {offset}")
        table_bytes = file.read(_shard_dtype(*sizes).itemsize)
        if zlib.crc32(table_bytes) != tables_crc:
            raise ValueError(
                f"The tables of the token shard at byte {offset} are damaged"
            )
        tables = np.frombuffer(table_bytes, _shard_dtype(*sizes))[0]
        self._file = file
        self._symbols_at = file.tell()
        self._n_symbols = sizes[3]
        self._marks = tables["marks"]
        lengths = np.append(
            np.ones(len(tables["terminals"]), ID_TYPE), tables["rule_lengths"]
        )
        self.grammar = Grammar(
            tables["terminals"], tables["left"], tables["right"], lengths
        )
        self.doc_ids = pa.array(tables["doc_ids"], mask=tables["id_is_null"])
        self.doc_offsets: np.ndarray = tables["doc_offsets"]

    def _symbols(self, start: int, stop: int) -> np.ndarray:
        dtype = self.grammar.left.dtype
        self._file.seek(self._symbols_at + start * dtype.itemsize)
        return np.frombuffer(
            self._file.read((min(stop, self._n_symbols) - start) * dtype.itemsize),
            dtype,
        )

    def read_all(self) -> np.ndarray:
        symbols = self._symbols(0, self._n_symbols)
        if zlib.crc32(symbols) != self._symbols_crc:
            raise ValueError("The symbols of a token shard are damaged")
        return self.grammar.expand(symbols)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, clipped to the shard's bounds.

        Only the symbols between the nearest seek index entries are fetched.
        """
        start, stop = np.clip([start, max(start, stop)], 0, self.doc_offsets[-1])
        first, last = np.searchsorted(self._marks, [start, stop], "right")
        symbols = self._symbols((first - 1) * MARK_SPACING, last * MARK_SPACING)
        base_offset = self._marks[first - 1]
        return self.grammar.extract(symbols, start - base_offset, stop - base_offset)


# Writing and reading a store


def write_token_store(
    documents: DataFrame,
    out: Folder,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SLICE_BYTES,
) -> Folder:
    """Tokenize each document, append ``end_id``, and write the ids in ``doc_id`` order as a new version of ``out``.

    Each shard covers about ``shard_bytes`` of text, and longer documents are not split. A null or empty text is stored
    as just ``end_id``. Null document ids sort first, and rows with duplicate ids are all stored, ordered by text.
    Other columns are ignored, and empty input produces an empty store.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path, end_id)
    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with out.new_version() as version:
        base_uri = version.create()

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = slice_batches(batches, "text", shard_bytes)
            partition_id = TaskContext.get().partitionId()
            if (first_chunk := next(chunks, None)) is None:
                return
            file_name = f"part-{partition_id:05d}.repair"
            entries = []
            with create_file(f"{base_uri}/{file_name}") as file:
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = flatten_column(
                        encoder.encode(chunk["text"]), ID_TYPE
                    )
                    entries.append(
                        {
                            "task": partition_id,
                            "file": file_name,
                            "offset": file.tell(),
                            "n_tokens": len(ids),
                        }
                    )
                    file.write(encode_shard(chunk["doc_id"], ids, offsets))
            yield pa.RecordBatch.from_pylist(entries)

        shards = checkpoint(
            sorted_texts.mapInArrow(
                write_shards, "task long, file string, offset long, n_tokens long"
            )
        )
        manifest = with_exclusive_prefix_sum(
            shards, "start", col("n_tokens"), ["task", "offset"]
        ).drop("task")
        manifest.write.parquet(f"{version.path}/manifest")
    return version


def read_token_store(store: Folder) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` position in the stream, ``n_tokens`` and ``ids``."""
    version = store.current()
    base_uri = version.uri

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{base_uri}/{entry['file']}") as file:
                shard = Shard(file, entry["offset"])
                ids = to_binary_column(shard.read_all(), shard.doc_offsets)
            spans = {
                "start": entry["start"] + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
            }
            yield pa.record_batch({"doc_id": shard.doc_ids, **spans, "ids": ids})

    manifest = store.spark.read.parquet(f"{version.path}/manifest")
    # The manifest is tiny but each row is expensive to process, so set the partition count instead of relying on size.
    shards = manifest.repartitionByRange(get_shuffle_partitions(store.spark), "start")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_ranges(store: Folder, requests: DataFrame) -> DataFrame:
    """Return the token ``ids`` for each distinct ``[start, stop)`` range, decoding only the requested ranges.

    Ranges are clipped to the bounds of the stream, and empty ranges produce no row.
    """
    version = store.current()
    base_uri = version.uri

    def explode_bins(df: DataFrame) -> DataFrame:
        first = greatest("start", lit(0))
        last = col("stop") - 1
        bins = sequence(
            *[
                call_function("div", position, lit(STRETCH_IDS))
                for position in (first, last)
            ]
        )
        return df.where(col("stop") > first).withColumn("stretch", explode(bins))

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_rows = (row for batch in batches for row in batch.to_pylist())
        for entry, rows in groupby(request_rows, itemgetter("shard")):
            with open_file(f"{base_uri}/{entry['file']}") as file:
                shard = Shard(file, entry["offset"])
                for row in rows:
                    ids = shard.read(
                        row["start"] - entry["start"], row["stop"] - entry["start"]
                    ).tobytes()
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "shard": entry["start"], "ids": ids}]
                    )

    manifest = store.spark.read.parquet(f"{version.path}/manifest")
    manifest = manifest.withColumn("stop", col("start") + col("n_tokens"))
    shard_list = collect_list(F.struct("start", "stop", "file", "offset")).alias(
        "shards"
    )
    request_bins = explode_bins(
        requests.select(col("start").cast("long"), col("stop").cast("long"))
        .dropna()
        .distinct()
    )
    overlaps = (
        salted_lookup(
            request_bins,
            explode_bins(manifest).groupBy("stretch").agg(shard_list),
            "stretch",
            "start",
        )
        .select("start", "stop", explode("shards").alias("shard"))
        .where((col("shard.start") < col("stop")) & (col("shard.stop") > col("start")))
        .distinct()
    )
    requests_by_shard = overlaps.repartitionByRange(
        "shard", "start"
    ).sortWithinPartitions("shard")
    chunks = requests_by_shard.mapInArrow(
        read_ranges, "start long, stop long, shard long, ids binary"
    )
    sorted_chunks = sort_array(collect_list(F.struct("shard", "ids")))
    concatenated_ids = aggregate(
        sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
    )
    return chunks.groupBy("start", "stop").agg(concatenated_ids.alias("ids"))


def round_trip_token_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a token store under ``out``, read it back, and return each document's position, token count and CRC-32."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = write_token_store(
        documents, Folder.at(spark, out), get_tokenizer_path(STORE_TOKENIZER), END_ID
    )
    return read_token_store(store).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
