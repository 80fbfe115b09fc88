"""Align two tokenizations of the same text, for transferring labels or logits between models.

Both tokenizations decode to the same bytes, so alignment is a two-pointer merge of their sorted token end offsets.
The merge is vectorized: one state array holds an A and a B pointer for every document in a batch, and each iteration
advances the pointer whose token ends first. When both tokens end at the same offset, it emits a link and a group
boundary. Finished documents are dropped from the state.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, unhex, when, zeroifnull
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from riskloom.llm.segmentations import (
    PIECE_MODEL,
    SPACE_MARKER,
    Vocabulary,
    decode_to_bytes,
)
from riskloom.llm.tokens import ENCODE_BYTES, Encoder, WordCache, get_tokenizer_path
from riskloom.llm.workers import get_or_build
from riskloom.runtime import join_group_statistics, checkpoint_to_parquet

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Documents are split into lanes of this size, each with its own state entry, so long documents are not stragglers.
LANE_BYTES = 512
# Maximum number of id pairs to broadcast before falling back to a join. Linked tokens share an end offset, so one is a
# suffix of the other. Distinct pairs are thus roughly bounded by the bytes in both vocabularies, at any corpus size.
BROADCAST_PAIRS = 8_000_000
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at 256.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Appended to a SentencePiece model, this protobuf field turns off add_dummy_prefix and remove_extra_whitespaces.
PRESERVE_WHITESPACE_PROTO = bytes.fromhex("1a04 1800 2000")

PAIR_TYPE = np.dtype("<u8")
LINK_BYTES = 8 << 20
DETAIL_COLUMNS = {"groups": "string"} | dict.fromkeys(
    ("a_ids", "b_ids", "a_cuts", "b_cuts", "links"), "binary"
)
LINK_TOTAL_COLUMNS = ("n_links", "n_best", "count_sum")


# Tokenization


class Tokens(NamedTuple):
    """A batch's flattened token ids, each text's offset into them, and each token's end byte offset in the batch."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, encoded: pa.Array, token_bytes: pa.Array) -> "Tokens":
        ids, offsets = flatten_column(encoded, ID_TYPE)
        return cls(
            ids, offsets, np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
        )


def get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token in a byte-level vocabulary, indexed by id. Added tokens use their literal text."""
    code_points = count(256)
    byte_decoder = {
        byte if byte in PRINTABLE_BYTES else next(code_points): byte
        for byte in range(256)
    }
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    decoded = [b""] * (max(vocabulary.values()) + 1)
    for token, idx in vocabulary.items():
        decoded[idx] = (
            token.encode()
            if idx in added
            else token.translate(byte_decoder).encode("latin-1", "replace")
        )
    return decoded


def _build_piece_encoder(proto: bytes) -> tuple[SentencePieceProcessor, WordCache]:
    return (
        SentencePieceProcessor(model_proto=proto + PRESERVE_WHITESPACE_PROTO),
        WordCache(),
    )


class TokenizerPair:
    """Byte-level BPE (A) and SentencePiece (B) tokenizers for use on executors. Both encode each distinct word once."""

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        proto = Path(b_path).read_bytes()
        vocabulary = Vocabulary.of(SentencePieceProcessor(model_proto=proto))
        token_bytes = get_token_bytes(Tokenizer.from_file(a_path)), vocabulary.surfaces
        self._a = Encoder(spark, a_path, None, special_tokens=False)
        self._b = spark.sparkContext.broadcast(proto)
        self._surfaces = spark.sparkContext.broadcast(
            [pa.array(side, pa.large_binary()) for side in token_bytes]
        )
        self._joins_space = vocabulary.spanned[:, ord(" ")] | (
            np.arange(256) == SPACE_MARKER.encode()[-1]
        )
        self.n_ids = max(map(len, token_bytes))

    def _encode_pieces(self, texts: pa.Array) -> pa.Array:
        model, cache = get_or_build(self._b, _build_piece_encoder)
        data, text_offsets = flatten_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary[spaces] = ~self._joins_space[data[spaces - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flatten_column(
            cache.ids_of(data, boundaries, model.encode), ID_TYPE
        )
        return to_binary_column(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode space-prefixed texts with A and B. Texts that are empty or fail either round trip get no tokens."""
        prefixed = pc.binary_join_element_wise(
            b" ", texts.cast(pa.binary()).fill_null(b""), b""
        )
        encodings = list(
            zip(
                (self._a.encode(prefixed), self._encode_pieces(prefixed)),
                self._surfaces.value,
            )
        )
        is_valid = pc.not_equal(prefixed, b" ")
        for encoded, token_bytes in encodings:
            is_valid = pc.and_(
                is_valid, pc.equal(decode_to_bytes(token_bytes, encoded), prefixed)
            )
        a, b = (
            Tokens.of(pc.if_else(is_valid, encoded, b""), token_bytes)
            for encoded, token_bytes in encodings
        )
        return a, b


# Alignment


def find_aligned_boundaries(
    a: Tokens, b: Tokens, lane_bytes: int = LANE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the A and B tokens that share an end offset. Each such link also ends a group."""
    text_offsets = np.append(0, a.ends)[a.offsets]
    n_lanes = -(-np.diff(text_offsets) // lane_bytes)
    starts = (
        np.repeat(text_offsets[:-1], n_lanes)
        + expand_ranges(np.zeros_like(n_lanes), n_lanes) * lane_bytes
    )
    stops = np.append(starts, text_offsets[-1])[1:]
    a_ends, b_ends = (np.append(tokens.ends, text_offsets[-1] + 1) for tokens in (a, b))
    state = np.array(
        [
            np.searchsorted(a_ends, starts, "right"),
            np.searchsorted(b_ends, starts, "right"),
            stops,
        ]
    )

    a_to_b = np.full(len(a.ids), -1)
    while state.size:
        a_idx, b_idx, stop = state
        a_end, b_end = a_ends[a_idx], b_ends[b_idx]
        is_active = np.maximum(a_end, b_end) <= stop
        linked = np.flatnonzero((a_end == b_end) & is_active)
        a_to_b[a_idx[linked]] = b_idx[linked]
        a_idx += a_end <= b_end
        b_idx += b_end <= a_end
        if not is_active.all():
            state = state.compress(is_active, axis=1)
    a_links = np.flatnonzero(a_to_b >= 0)
    return a_links, a_to_b[a_links]


class Alignment:
    """Token links for a batch of documents, with a method to build each column in ``DETAIL_COLUMNS``."""

    def __init__(self, a: Tokens, b: Tokens, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._numerals = id_strings
        self._a_links, self._b_links = find_aligned_boundaries(a, b)
        self._offsets = np.searchsorted(self._a_links, a.offsets)

    def sizes(self) -> dict[str, np.ndarray]:
        return {
            "n_a": np.diff(self._a.offsets),
            "n_b": np.diff(self._b.offsets),
            "n_groups": np.diff(self._offsets),
        }

    def a_ids(self) -> pa.Array:
        return to_binary_column(self._a.ids, self._a.offsets)

    def b_ids(self) -> pa.Array:
        return to_binary_column(self._b.ids, self._b.offsets)

    def _cuts(self, tokens: Tokens, links: np.ndarray) -> pa.Array:
        text_starts = np.repeat(tokens.offsets[:-1], np.diff(self._offsets))
        return to_binary_column(
            (links + 1 - text_starts).astype(ID_TYPE), self._offsets
        )

    def a_cuts(self) -> pa.Array:
        return self._cuts(self._a, self._a_links)

    def b_cuts(self) -> pa.Array:
        return self._cuts(self._b, self._b_links)

    def links(self) -> pa.Array:
        return to_binary_column(
            _pack_id_pairs(self._a.ids[self._a_links], self._b.ids[self._b_links]),
            self._offsets,
        )

    def groups(self) -> pa.Array:
        """Serialize each document's groups as text, such as ``a1,a2|b1;a3|b2,b3``.

        Lookup entry ``3 * id`` is the id followed by ``,``. The next two entries end in ``|`` and ``;`` instead.
        """
        a, b = self._a, self._b
        pipe_idx = self._a_links + np.append(0, self._b_links + 1)[:-1]
        semicolon_idx = self._a_links + self._b_links + 1
        is_side_change = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
        is_side_change[pipe_idx + 1] = is_side_change[semicolon_idx + 1] = True
        is_b = np.logical_xor.accumulate(is_side_change[:-1])
        lookup_idx = np.empty(len(is_b), ID_TYPE)
        lookup_idx[np.flatnonzero(~is_b)], lookup_idx[np.flatnonzero(is_b)] = (
            3 * a.ids,
            3 * b.ids,
        )
        lookup_idx[pipe_idx] += 1
        lookup_idx[semicolon_idx] += 2
        serialized = decode_to_bytes(
            self._numerals, to_binary_column(lookup_idx, a.offsets + b.offsets)
        )
        return pc.ascii_rtrim(serialized.view(pa.string()), ";")


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([a_ids, b_ids])
        .astype(ID_TYPE, copy=False)
        .view(PAIR_TYPE)
        .ravel()
    )


def _unpack_id_pairs(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return dict(
        zip(("a_id", "b_id"), pairs.view(ID_TYPE).reshape(-1, 2).T.astype(np.int64))
    )


def align_tokens(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    details: Sequence[str] = tuple(DETAIL_COLUMNS),
) -> DataFrame:
    """Align the byte-level BPE (A) and SentencePiece (B) tokenizations of each full text, without a shuffle.

    Each text is prefixed with a space, and special token strings are treated as plain text. Tokens are split into
    groups at the byte offsets where both tokenizations have a boundary, and each group's last A token is linked to its
    last B token. The output always includes ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``. Spark cannot push column
    pruning into ``mapInArrow``, so request only the ``details`` you need:

    - ``a_ids``, ``b_ids``: token ids, packed as little-endian uint32 (as are the cuts and links).
    - ``a_cuts``, ``b_cuts``: the cumulative token count at the end of each group.
    - ``links``: the A id and B id of each link, interleaved.
    - ``groups``: all ids as text, such as ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null, is empty, or fails to round-trip through either tokenizer. Even very long texts
    are aligned in a single task, using about 40x their size in memory. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    if unknown := set(details) - set(DETAIL_COLUMNS):
        raise ValueError(
            f"Unknown details {sorted(unknown)}; choose from {', '.join(DETAIL_COLUMNS)}"
        )
    tokenizers = TokenizerPair(documents.sparkSession, a_path, b_path)

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted_ids = [
            f"{token_id}{delimiter}"
            for token_id in range(tokenizers.n_ids)
            for delimiter in ",|;"
        ]
        id_strings = pa.array(formatted_ids, pa.large_binary())
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            alignment = Alignment(*tokenizers.encode(batch["text"]), id_strings)
            detail_arrays = {name: getattr(alignment, name)() for name in details}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **alignment.sizes(), **detail_arrays}
            )

    columns = [
        "doc_id long, n_a long, n_b long, n_groups long",
        *(f"{name} {DETAIL_COLUMNS[name]}" for name in details),
    ]
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_partition, ", ".join(columns)
    )


# Corpus-level link statistics


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked (``a_id``, ``b_id``) pair, with ``is_best`` marking the top pair per B id.

    Duplicate rows are counted, and all pairs tied for the highest count are marked best. Counts are pre-aggregated per
    partition, so frequent pairs do not skew the shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.empty(0, PAIR_TYPE)
        counts = np.empty(0, np.int64)
        for batch in slice_batches(batches, "links", LINK_BYTES):
            encoded = pa.array(
                np.append(pairs, flatten_column(batch["links"], PAIR_TYPE)[0])
            ).dictionary_encode()
            new_counts = np.bincount(
                encoded.indices.to_numpy()[len(pairs) :],
                minlength=len(encoded.dictionary),
            )
            new_counts[: len(counts)] += counts
            pairs = encoded.dictionary.to_numpy()
            counts = new_counts
        yield pa.record_batch({**_unpack_id_pairs(pairs), "count": counts})

    partial_counts = aligned.select("links").mapInArrow(
        count_partition, "a_id long, b_id long, count long"
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return totals.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def add_link_stats(
    aligned: DataFrame, pair_counts: DataFrame, broadcast_limit: int = BROADCAST_PAIRS
) -> DataFrame:
    """Replace the ``links`` column with the per-row aggregates ``n_links``, ``n_best`` and ``count_sum``.

    ``pair_counts`` is the output of :func:`count_links` for this or another corpus. Missing pairs count as 0, and null
    links are treated as empty. If it has at most ``broadcast_limit`` rows, it is broadcast to avoid shuffling the
    documents. Otherwise a join is used, with the same result.
    """
    df = aligned.drop(*LINK_TOTAL_COLUMNS)
    pair_counts = checkpoint_to_parquet(pair_counts)
    if pair_counts.count() > broadcast_limit:
        return _add_link_stats_by_join(df, pair_counts)
    return _add_link_stats_by_broadcast(df, pair_counts.toArrow())


def _add_link_stats_by_join(df: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Compute stats once per distinct ``links`` value and join them back on its hash. Both joins salt hot keys."""

    def count_pairs_per_row(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "links"):
            links, offsets = flatten_column(batch["links"], PAIR_TYPE)
            row_idx = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            exploded = pa.table(
                {"links": batch["digest"].take(row_idx), **_unpack_id_pairs(links)}
            )
            counts = exploded.group_by(
                exploded.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "uses"}).to_batches()

    digest = unhex(sha2("links", 256))
    distinct = df.select("links").distinct().withColumn("digest", digest)
    occurrences = checkpoint_to_parquet(
        distinct.mapInArrow(
            count_pairs_per_row, "links binary, a_id long, b_id long, uses long"
        )
    )
    totals = (
        join_group_statistics(occurrences, pair_counts, ["a_id", "b_id"], "left")
        .groupBy("links")
        .agg(
            F.sum("uses").alias("n_links"),
            F.sum(when(col("is_best"), col("uses"))).alias("n_best"),
            F.sum(col("uses") * col("count")).alias("count_sum"),
        )
    )
    joined = join_group_statistics(
        df.withColumn("links", digest), totals, ["links"], "left"
    ).drop("links")
    return joined.withColumns({name: zeroifnull(name) for name in LINK_TOTAL_COLUMNS})


def _add_link_stats_by_broadcast(df: DataFrame, pair_counts: pa.Table) -> DataFrame:
    pairs = pa.array(
        _pack_id_pairs(pair_counts["a_id"].to_numpy(), pair_counts["b_id"].to_numpy())
    )
    pair_stats = {
        "n_best": np.append(pair_counts["is_best"], 0),
        "count_sum": np.append(pair_counts["count"], 0),
    }
    lookup_bc = df.sparkSession.sparkContext.broadcast((pairs, pair_stats))

    def add_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pair_stats = lookup_bc.value
        for batch in slice_batches(batches, "links", LINK_BYTES):
            links, offsets = flatten_column(batch["links"], PAIR_TYPE)
            pair_idx = pc.index_in(links, pairs).fill_null(len(pairs)).to_numpy()
            batch = batch.drop_columns("links").append_column(
                "n_links", pa.array(np.diff(offsets))
            )
            for name, values in pair_stats.items():
                batch = batch.append_column(
                    name,
                    pa.array(np.diff(lengths_to_offsets(values[pair_idx])[offsets])),
                )
            yield batch

    stat_columns = dict.fromkeys(LINK_TOTAL_COLUMNS, lit(None).cast("long"))
    return df.mapInArrow(add_stats, df.drop("links").withColumns(stat_columns).schema)


def build_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's byte-level BPE to SentencePiece alignment and the corpus frequency of its links."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(
        documents,
        get_tokenizer_path(BYTE_TOKENIZER),
        get_tokenizer_path(PIECE_MODEL),
        ["groups", "links"],
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    linked = checkpoint_to_parquet(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return add_link_stats(linked, count_links(linked)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
