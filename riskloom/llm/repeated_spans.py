"""Find and remove repeated passages using de Bruijn graph compaction.

Each sliding window of words is an edge from its prefix node to its suffix node, and each document is a walk.

1. Prefilter. Identical windows have the same anchor (minimizer), so only edges with a shared anchor enter the graph.
2. Graph construction. Grouping by edge shows whether it repeats, and whether walks merge before it or fork after it.
3. Compaction. These flags are joined back to the walks to split them into nonbranching paths. Every walk that enters
   such a path follows it to the end, so paths of any length are compacted in one round, without pointer jumping.
4. Verification. Each path is read from the source text and counts as repeated only if its cryptographic digest matches
   another occurrence. Edge key collisions therefore never cause text to be removed.

Text is shuffled once, into blocks of bounded size. Each block emits a key at most twice, so even a passage shared by a
third of the corpus costs only two rows per block, and no document pairs are generated. Blocks are salted and keys are
pre-aggregated within each salt, so no single task receives a hot key from every block.
"""

from collections.abc import Callable, Mapping
from enum import IntFlag
from functools import cached_property
from hashlib import blake2b
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from riskloom.functions.columns import column
from riskloom.llm.arrays import (
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    mix_hash64,
)
from riskloom.llm.skew import filter_duplicate_keys, salted_totals, with_doc_id_salt

BASE = 0x9E3779B97F4A7C15
DIGEST_BYTES = 16

REPEAT_WORDS = 35
BLOCK_BYTES = 2 << 20
# For any one key, a task receives at most twice this many rows, or one row per salt.
BLOCKS_PER_SALT = 1 << 16
ANCHOR_WORDS = 12


# Per-block graph operations


class Mark(IntFlag):
    """Flags for a block's anchors and edges, derived from corpus-wide aggregation."""

    SHARED_ANCHOR = 1
    LONE_EDGE = 2
    JOINS = 4
    FORKS = 8


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash for each window of ``width`` consecutive words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(n_windows, pow(BASE, -1, 1 << 64), np.uint64))
    return mix_hash64(
        (prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _lookup_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``lookup_keys``, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(lookup_keys)).fill_null(-1).to_numpy()


class BlockWordIndex:
    """An index of word positions across all documents in a block. An edge is identified by its first word's position.

    Rows are sorted so that positions are deterministic across passes and task retries. Keys are truncated to
    ``key_bits`` bits; fewer bits produce more false positives to verify but never change the result.
    """

    def __init__(self, block: pa.Table, window: int, anchor_width: int, key_bits: int):
        self.rows = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self._anchor = anchor_width
        self._spare_bits = 64 - key_bits
        self._data, self._text_offsets = flatten_column(
            self.rows["text"].combine_chunks()
        )
        is_space = (self._data == 0x20) | ((self._data >= 0x09) & (self._data <= 0x0D))
        follows_boundary = np.append(True, is_space)
        follows_boundary[self._text_offsets] = True
        self._word_bytes = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        self.word_offsets = np.searchsorted(self._word_bytes, self._text_offsets)

    @cached_property
    def _words(self) -> list[bytes]:
        return list(
            chain.from_iterable(
                map(
                    bytes.split,
                    to_binary_column(self._data, self._text_offsets).to_pylist(),
                )
            )
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self._words), np.uint64, len(self._words)
        )

    def _keys(self, width: int) -> np.ndarray:
        return _window_hashes(self._word_hashes, width) >> self._spare_bits

    def _anchored_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's position and anchor, the minimum key over the shorter n-grams it contains."""
        positions = expand_ranges(
            self.word_offsets[:-1],
            np.maximum(np.diff(self.word_offsets) - self.window + 1, 0),
        )
        return (
            positions,
            _sliding_minimum(self._keys(self._anchor), self.window - self._anchor + 1)[
                positions
            ],
        )

    def anchors(self) -> np.ndarray:
        """Return each distinct anchor once, or twice if its n-gram occurs more than once in the block."""
        edge_anchors = self._anchored_edges()[1]
        distinct = np.unique(edge_anchors[run_starts(edge_anchors)])
        counts = np.bincount(
            _lookup_indices(self._keys(self._anchor), distinct) + 1,
            minlength=len(distinct) + 1,
        )[1:]
        return np.repeat(distinct, np.minimum(counts, 2))

    def _candidates(self, marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of edges with a shared anchor. Only these edges can repeat."""
        shared_anchors = marks["key"].to_numpy()[
            marks["mark"].to_numpy() == Mark.SHARED_ANCHOR
        ]
        positions, anchors = self._anchored_edges()
        positions = positions[_lookup_indices(anchors, shared_anchors) >= 0]
        return positions, self._keys(self.window)[positions]

    def edges(self, marks: pa.Table) -> dict[str, np.ndarray]:
        """Return candidate edges with hashes of the words ``before`` and ``after`` them (0 at document boundaries).

        An edge that occurs more than once in the block produces two rows, with its min and max neighbour hashes.
        """
        positions, keys = self._candidates(marks)
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        key_starts = run_starts(keys)
        is_dup = np.diff(key_starts, append=len(keys)) > 1
        is_boundary = np.zeros(len(self._word_bytes) + 1, bool)
        is_boundary[self.word_offsets] = True
        word_hashes = np.append(self._word_hashes.view(np.int64), 0)

        def get_min_max_hashes(
            boundary_indices: np.ndarray, neighbour_indices: np.ndarray
        ) -> np.ndarray:
            hashes = np.where(
                is_boundary[boundary_indices], 0, word_hashes[neighbour_indices]
            )
            return np.append(
                np.minimum.reduceat(hashes, key_starts),
                np.maximum.reduceat(hashes, key_starts)[is_dup],
            )

        return {
            "key": np.append(keys[key_starts], keys[key_starts][is_dup]),
            "before": get_min_max_hashes(positions, positions - 1),
            "after": get_min_max_hashes(
                positions + self.window, positions + self.window
            ),
        }

    def paths(self, marks: pa.Table) -> dict[str, pa.Array]:
        """Compact repeated edges into maximal nonbranching paths, each with the ``starts`` of its occurrences."""
        positions, keys = self._candidates(marks)
        edge_marks = marks.filter(pc.field("mark") != Mark.SHARED_ANCHOR.value)
        flags = np.append(edge_marks["mark"].to_numpy(), 0)[
            _lookup_indices(keys, edge_marks["key"].to_numpy())
        ]
        positions = positions[flags != Mark.LONE_EDGE]
        flags = flags[flags != Mark.LONE_EDGE]
        row_nums = np.searchsorted(self.word_offsets, positions, "right")
        breaks = np.ones(len(positions) + 1, bool)
        breaks[1:-1] = (
            (np.diff(positions + row_nums) > 1)
            | (flags[:-1] & Mark.FORKS > 0)
            | (flags[1:] & Mark.JOINS > 0)
        )
        starts = positions[breaks[:-1]]
        stops = positions[breaks[1:]] + self.window

        path_texts = (
            b" ".join(self._words[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        digests = pa.array(
            [blake2b(text, digest_size=DIGEST_BYTES).digest() for text in path_texts],
            pa.binary(),
        )
        encoded_digests = digests.dictionary_encode()
        order = np.argsort(encoded_digests.indices.to_numpy(), kind="stable")
        offsets = lengths_to_offsets(np.bincount(encoded_digests.indices.to_numpy()))
        return {
            "path": encoded_digests.dictionary,
            "n_words": pa.array((stops - starts)[order[offsets[:-1]]], pa.int32()),
            "starts": pa.ListArray.from_arrays(
                offsets, pa.array(starts[order], pa.int32())
            ),
        }

    def without(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Remove the given word spans and their trailing whitespace. Return the texts and their removed word counts."""
        size = len(self._word_bytes) + 1
        is_removed = (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )
            > 0
        )
        is_removed = is_removed[:-1]
        boundaries = np.union1d(
            self._word_bytes[run_starts(is_removed)], self._text_offsets
        )
        first_word_indices = np.searchsorted(self._word_bytes, boundaries[:-1])
        has_word = first_word_indices < np.searchsorted(
            self._word_bytes, boundaries[1:]
        )
        is_kept = ~(has_word & np.append(is_removed, False)[first_word_indices])
        offsets = lengths_to_offsets(np.diff(boundaries) * is_kept)[
            np.searchsorted(boundaries, self._text_offsets)
        ]
        texts = to_binary_column(
            self._data[np.repeat(is_kept, np.diff(boundaries))], offsets
        )
        return texts, np.diff(lengths_to_offsets(is_removed)[self.word_offsets])


# Corpus-wide graph operations


def _build_block_table(
    block: pa.Table, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    table = pa.table(dict(columns))
    return table.append_column("block", pa.repeat(block["block"][0], table.num_rows))


def _path_occurrences(paths: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the path row index, start position and word count for each path occurrence in a block."""
    starts = paths["starts"].combine_chunks()
    path_indices = starts.value_parent_indices().to_numpy()
    return (
        path_indices,
        starts.flatten().to_numpy().astype(np.int64),
        paths["n_words"].to_numpy()[path_indices].astype(np.int64),
    )


class _Graph:
    """The corpus graph, built in passes over the blocks. All passes form one query that reuses one text shuffle."""

    def __init__(self, rows: DataFrame, window: int, block_bytes: int, key_bits: int):
        if window < 1 or not 1 <= key_bits <= 64:
            raise ValueError("window must be positive, and key_bits between 1 and 64")
        rows, total_bytes = with_doc_id_salt(rows, block_bytes // 4)
        n_blocks = max(ceil(total_bytes / block_bytes), 1)
        block_id = pmod(xxhash64("doc_id", "ticket"), lit(n_blocks))
        self._blocks = rows.withColumn("block", block_id.cast("int")).drop("ticket")
        self._salts = ceil(n_blocks / BLOCKS_PER_SALT)
        self._settings = (window, min(ANCHOR_WORDS, window), key_bits)

    def join_walks(
        self,
        df: DataFrame,
        step: Callable[[BlockWordIndex, pa.Table], Mapping],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup ``df`` with the documents by block, and apply ``step`` to each block's index and matching rows."""
        settings = self._settings
        output_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def apply(block: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return _build_block_table(
                block, step(BlockWordIndex(block, *settings), matching_rows)
            )

        grouped = df.withColumnRenamed("block", "to_block").groupBy("to_block")
        return (
            self._blocks.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(apply, output_schema.add("block", "integer"))
        )

    def _shared_anchors(self) -> DataFrame:
        settings = self._settings

        def list_anchors(block: pa.Table) -> pa.Table:
            return _build_block_table(
                block, {"key": BlockWordIndex(block, *settings).anchors()}
            )

        anchors = self._blocks.groupBy("block").applyInArrow(
            list_anchors, "key long, block int"
        )
        shared_anchors = filter_duplicate_keys(
            anchors, ["key"], lit(1), "block", self._salts
        )
        return shared_anchors.select(
            "block", "key", lit(Mark.SHARED_ANCHOR.value).alias("mark")
        )

    def _edge_marks(self, shared_anchors: DataFrame) -> DataFrame:
        """Flag the edges that terminate a path: those that occur only once or are adjacent to a branching node."""
        edges = self.join_walks(
            shared_anchors, BlockWordIndex.edges, "key long, before long, after long"
        )
        aggregations = {"places": (count("block"), F.sum)}
        for side in ("before", "after"):
            aggregations |= {
                f"min_{side}": (F.min(side), F.min),
                f"max_{side}": (F.max(side), F.max),
            }
        edges, edge_stats, join_keys = salted_totals(
            edges, "key", aggregations, "block", self._salts
        )
        has_merge = col("min_before") != col("max_before")
        has_fork = col("min_after") != col("max_after")
        boundary_edges = edge_stats.where((col("places") == 1) | has_merge | has_fork)

        def flag_branch(side: str, mark: Mark) -> Column:
            is_only_neighbour = (col(side) == col(f"min_{side}")) & (
                col(side) == col(f"max_{side}")
            )
            return when(is_only_neighbour, 0).otherwise(mark.value)

        # Both sides of the join read the same columns, which lets them share one shuffle of the edges.
        branch_flags = flag_branch("before", Mark.JOINS) + flag_branch(
            "after", Mark.FORKS
        )
        mark = when(col("places") == 1, Mark.LONE_EDGE.value).otherwise(branch_flags)
        return edges.join(boundary_edges.hint("merge"), join_keys).select(
            "block", "key", mark.alias("mark")
        )

    def verified_paths(self) -> DataFrame:
        shared_anchors = self._shared_anchors()
        marks = shared_anchors.unionByName(self._edge_marks(shared_anchors))
        paths = self.join_walks(
            marks, BlockWordIndex.paths, "path binary, n_words int, starts array<int>"
        )
        # Later occurrences of a path are verified within their block, so only the first is compared across blocks.
        n_copies = F.size("starts")
        first_copy = struct(
            lit(-1).alias("venue"), F.slice("starts", 1, 1).alias("starts")
        )
        later_copies = struct(
            col("block").alias("venue"), F.slice("starts", 2, n_copies).alias("starts")
        )
        exploded_copies = inline(F.slice(array(first_copy, later_copies), 1, n_copies))
        occurrences = paths.select(
            "block", "path", "n_words", n_copies.alias("copies"), exploded_copies
        )
        return filter_duplicate_keys(
            occurrences, ["path", "venue"], col("copies"), "block", self._salts
        ).drop("copies", "venue")


def find_repeated_spans(
    documents: DataFrame,
    window: int = REPEAT_WORDS,
    block_bytes: int = BLOCK_BYTES,
    key_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_words`` and ``path`` for each occurrence of a repeated nonbranching path.

    ``start`` is the span's zero-based word offset in the document, and ``path`` is the digest of its words. Each window
    that also occurs elsewhere, including in the same document, belongs to exactly one span.
    """
    graph = _Graph(
        documents.select(col("doc_id").cast("long"), "text"),
        window,
        block_bytes,
        key_bits,
    )

    def locate_spans(index: BlockWordIndex, paths: pa.Table) -> dict:
        path_indices, starts, lengths = _path_occurrences(paths)
        doc_indices = np.searchsorted(index.word_offsets, starts, "right") - 1
        location = {
            "doc_id": index.rows["doc_id"].take(doc_indices),
            "start": starts - index.word_offsets[doc_indices],
        }
        return {
            **location,
            "n_words": lengths,
            "path": paths["path"].take(path_indices),
        }

    schema = "doc_id long, start long, n_words long, path binary"
    return graph.join_walks(graph.verified_paths(), locate_spans, schema).drop("block")


def remove_repeated_spans(
    documents: DataFrame,
    window: int = REPEAT_WORDS,
    block_bytes: int = BLOCK_BYTES,
    key_bits: int = 64,
) -> DataFrame:
    """Remove the words in every occurrence of a repeated window. Repeats are detected on the original input.

    Returns one row per input row, with ``document`` (a struct of all input columns with the deduplicated ``text``),
    ``n_words`` and ``n_removed``. Words are delimited by ASCII whitespace, and the remaining text keeps its formatting.
    Null text stays null, and text shorter than the window is unchanged. Duplicate rows count as repeats of each other
    regardless of their IDs, which may be null, and are distributed across blocks like any other rows. A text is never
    split across blocks, and a block's task uses about 200 bytes per word. Empty input returns no rows.
    """
    other_cols = [name for name in documents.columns if name != "text"]
    rows = documents.select(
        col("doc_id").cast("long"),
        "text",
        struct(*map(column, other_cols)).alias("others"),
    )
    graph = _Graph(rows, window, block_bytes, key_bits)

    def remove_spans(index: BlockWordIndex, paths: pa.Table) -> dict:
        texts, n_removed = index.without(*_path_occurrences(paths)[1:])
        counts = {"n_words": np.diff(index.word_offsets), "n_removed": n_removed}
        return {
            "kept": texts,
            "has_text": index.rows["text"].is_valid(),
            **counts,
            "others": index.rows["others"],
        }

    schema = StructType.fromDDL(
        "kept binary, has_text boolean, n_words long, n_removed long"
    )
    schema.add(rows.schema["others"])
    deduplicated = graph.join_walks(
        graph.verified_paths().select("block", "n_words", "starts"),
        remove_spans,
        schema,
    )
    text = when(col("has_text"), col("kept").cast("string"))
    fields = [
        (text if name == "text" else col("others")[name]).alias(name)
        for name in documents.columns
    ]
    return deduplicated.select(
        struct(*fields).alias("document"), "n_words", "n_removed"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and report each document's removed word count and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_spans(
        documents.select("doc_id", "text"), REPEAT_WORDS
    )
    kept_words = trim(
        regexp_replace(coalesce("document.text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(kept_words, 256).alias("kept_sha256"),
    )


# DuckDB SQL equivalent of repeated_passage_removal.
REPEATED_PASSAGE_REMOVAL_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, place + {REPEAT_WORDS} <= n_words AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {REPEAT_WORDS - 1} FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), kept AS (
    FROM starts QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {REPEAT_WORDS - 1} PRECEDING)
), joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (doc_id)"""
