"""SentencePiece encoding and decoding, and segmentation sampling for subword regularisation.

Sampling uses the Gumbel-top-k trick: after adding independent Gumbel noise to each segmentation's log probability,
the top k form a sample without replacement. The maximum over a set of segmentations is itself Gumbel-distributed,
located at the set's log probability, so it can be sampled top-down and used as an exact A* bound (Maddison et al.,
2014; Kool et al., 2019). Long texts are searched in chunks, carrying the top k prefixes and their perturbed scores
forward. This is exact, because each of the top k segmentations starts with one of those prefixes.

Token ids are packed into one binary value per row as little-endian uint32. Nothing in this module triggers a shuffle.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import count, pairwise, zip_longest
from math import exp, expm1, inf, log, log1p
from pathlib import Path
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    expand_ranges,
    mix_hash64,
    slice_batches,
)
from riskloom.llm.tokens import get_tokenizer_path

SPACE_MARKER = "▁"
# This byte never occurs in valid UTF-8, so it is a safe word terminator in the lattice.
END_BYTE = 0xFF
# UTF-8 character length, indexed by leading byte.
CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])

MIN_PROBABILITY = 1e-300
# Limit the input per lattice: a lattice and its samples use on the order of 100x the memory of the source text.
LATTICE_BYTES = 1 << 19

PIECE_MODEL = "piece_bpe_32k.model"
_SAMPLE_SCHEMA = "doc_id long, rank int, ids binary, log_probability double, log_inclusion double, round_trip boolean"


# Segmentation lattice and transition probabilities


class Vocabulary(NamedTuple):
    """Array-backed model vocabulary. In its trie, ``arcs[n] = state * 256 + byte`` leads to state ``n + 1``.

    ``spanned[first, second]`` is true if the two bytes can be adjacent within a piece or a character.
    """

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    arcs: np.ndarray
    piece_at_state: np.ndarray
    fallback_pieces: np.ndarray
    fallback_lengths: np.ndarray
    spanned: np.ndarray
    adds_space: bool

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Vocabulary":
        """Build from a model. Unigram scores are log probabilities; BPE merge ranks are converted using Zipf's law."""
        piece_ids = range(model.get_piece_size())
        surfaces = [
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
            for piece_id in piece_ids
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        fallback_pieces = np.full(256, model.unk_id())
        fallback_lengths = CHARACTER_BYTES.copy()
        states: dict[int, int] = {}
        terminals = {}
        for piece_id in piece_ids:
            if model.is_byte(piece_id):
                byte = int(model.id_to_piece(piece_id)[1:-1], 16)
                surfaces[piece_id], fallback_pieces[byte], fallback_lengths[byte] = (
                    bytes([byte]),
                    piece_id,
                    1,
                )
            elif model.is_control(piece_id):
                surfaces[piece_id] = b""
            elif not (model.is_unknown(piece_id) or model.is_unused(piece_id)):
                state = 0
                for byte in surfaces[piece_id]:
                    state = states.setdefault(state * 256 + byte, len(states) + 1)
                terminals[state] = piece_id
        normal_ids = np.array(list(terminals.values()))
        piece_at_state = np.full(len(states) + 1, -1, np.int32)
        piece_at_state[list(terminals)] = normal_ids

        scores = np.array(
            [model.get_score(piece_id) for piece_id in terminals.values()]
        )
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        log_probabilities = np.full(len(piece_ids), scores.min())
        log_probabilities[normal_ids] = scores
        spanned = np.tile(np.arange(256) >> 6 == 0b10, (256, 1))
        for pair in {
            pair for piece_id in normal_ids for pair in pairwise(surfaces[piece_id])
        }:
            spanned[pair] = True
        tables = (
            np.array(list(states)),
            piece_at_state,
            fallback_pieces,
            fallback_lengths,
        )
        return cls(
            surfaces,
            log_probabilities,
            *tables,
            spanned,
            model.normalize("a").startswith(SPACE_MARKER),
        )

    def transitions(self) -> np.ndarray:
        """Return the trie's transition table, mapping ``state * 256 + byte`` to the next state, or 0 if none."""
        table = np.zeros(
            len(self.piece_at_state) * 256, np.min_scalar_type(len(self.arcs))
        )
        table[self.arcs] = np.arange(1, len(self.arcs) + 1)
        return table


def decode_to_bytes(surfaces: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each row's piece ids to bytes."""
    piece_ids, offsets = flatten_column(ids, ID_TYPE)
    data, piece_offsets = flatten_column(surfaces.take(piece_ids))
    return to_binary_column(data, piece_offsets[offsets])


def _decodes_to(surfaces: pa.Array, piece_ids: np.ndarray, text: bytes) -> bool:
    """Return whether the piece ids decode to exactly ``text``. Long sequences are decoded in chunks."""
    offset = 0
    for start in range(0, len(piece_ids), LATTICE_BYTES):
        decoded = surfaces.take(piece_ids[start : start + LATTICE_BYTES]).buffers()[2]
        if not text.startswith(decoded, offset):
            return False
        offset += len(decoded)
    return offset == len(text)


class LatticeSample(NamedTuple):
    """One sampled segmentation per text, stored as ordered edges and the offset of each word's first edge."""

    edges: np.ndarray
    word_offsets: np.ndarray


class Lattice:
    """Segmentation lattice of normalised texts, split into deduplicated words at boundaries no piece can span.

    A node is a byte position in a word. Its outgoing edges run from ``first_edge[node]`` to ``first_edge[node + 1]``;
    a word's last node has none. Each edge has a ``piece``, ``source`` and ``target`` nodes, and ``log_step``, its log
    transition probability when a segmentation is weighted by the product of its piece probabilities raised to ``alpha``.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        transitions: np.ndarray,
        texts: Sequence[bytes],
        alpha: float,
    ):
        data, text_offsets = flatten_column(pa.array(texts, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.spanned[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_column(data, boundaries).dictionary_encode()
        word_bytes, word_starts = flatten_column(
            pc.binary_join_element_wise(words.dictionary, bytes([END_BYTE]), b"")
        )

        self.word_offsets = np.searchsorted(boundaries, text_offsets)
        self._word_nodes = word_starts[words.indices.to_numpy()].astype(np.int32)
        self._add_edges(vocabulary, transitions, word_bytes)
        self._weigh_steps(alpha * vocabulary.log_probabilities, word_starts)

    def _add_edges(
        self, vocabulary: Vocabulary, transitions: np.ndarray, word_bytes: np.ndarray
    ) -> None:
        """Traverse the trie from all nodes at once. Out-of-vocabulary characters fall back to byte or unknown pieces."""
        matches = []
        is_covered = word_bytes == END_BYTE
        nodes = np.arange(len(word_bytes))
        states = np.zeros(len(word_bytes), np.intp)
        length = 0
        while len(nodes):
            states = transitions[states * 256 + word_bytes[nodes + length]].astype(
                np.intp
            )
            active = np.flatnonzero(states)
            nodes = nodes[active]
            states = states[active]
            length = length + 1
            piece_ids = vocabulary.piece_at_state[states]
            terminals = np.flatnonzero(piece_ids >= 0)
            sources = nodes[terminals]
            matches.append((sources, piece_ids[terminals], length))
            is_covered[sources[CHARACTER_BYTES[word_bytes[sources]] == length]] = True
        sources = np.flatnonzero(~is_covered)
        oov_bytes = word_bytes[sources]
        matches.insert(
            0,
            (
                sources,
                vocabulary.fallback_pieces[oov_bytes],
                vocabulary.fallback_lengths[oov_bytes],
            ),
        )

        degrees = np.bincount(
            np.concatenate([sources for sources, _, _ in matches]),
            minlength=len(word_bytes),
        )
        self.first_edge = lengths_to_offsets(degrees).astype(np.int32)
        self.source = np.repeat(np.arange(len(word_bytes), dtype=np.int32), degrees)
        self.piece, self.target = np.empty(len(self.source), ID_TYPE), np.empty_like(
            self.source
        )
        next_slot = self.first_edge.copy()
        for sources, piece_ids, lengths in reversed(matches):
            edges = next_slot[sources]
            self.piece[edges], self.target[edges], next_slot[sources] = (
                piece_ids,
                sources + lengths,
                edges + 1,
            )
        self._goes_on = word_bytes[self.target] != END_BYTE

    def _weigh_steps(self, piece_weights: np.ndarray, word_starts: np.ndarray) -> None:
        """Compute transition probabilities with the backward algorithm, summing over all paths to the end of a word."""
        self.log_step = np.empty(len(self.source))
        log_backward = np.zeros(len(self.first_edge))
        start_nodes = word_starts[:-1]
        nodes = word_starts[1:] - 2
        while len(nodes):
            degrees = self.first_edge[nodes + 1] - self.first_edge[nodes]
            edges = expand_ranges(self.first_edge[nodes], degrees)
            group_offsets = lengths_to_offsets(degrees)[:-1]
            weights = (
                piece_weights[self.piece[edges]] + log_backward[self.target[edges]]
            )
            log_backward[nodes] = totals = np.logaddexp.reduceat(weights, group_offsets)
            self.log_step[edges] = weights - np.repeat(totals, degrees)
            start_nodes, nodes = (
                start_nodes[nodes > start_nodes],
                nodes[nodes > start_nodes] - 1,
            )
        self._step = np.exp(self.log_step).astype(np.float32)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._step[self.first_edge[1:] - 1] = np.inf

    def draw(self, seeds: np.ndarray) -> LatticeSample:
        """Sample one segmentation per text, vectorised over words. Each sample depends only on its text and seed."""
        counts = np.diff(self.word_offsets)
        streams = np.repeat(seeds, counts) + (
            expand_ranges(np.zeros_like(counts), counts).view(np.uint64) << 32
        )
        words = np.arange(len(streams))
        nodes = self._word_nodes
        steps = []
        n_edges = np.zeros(len(words), np.int32)
        while len(words):
            edges = self.first_edge[nodes]
            variates = (mix_hash64(streams + np.uint64(len(steps))) >> 40).astype(
                np.float32
            ) * np.float32(2**-24)
            pending = np.arange(len(words))
            variates = variates - self._step[edges]
            while len(advancing := np.flatnonzero(variates >= 0)):
                pending = pending[advancing]
                edges[pending] += 1
                variates = variates[advancing] - self._step[edges[pending]]
            steps.append((words, edges))
            n_edges[words] = len(steps)
            active = np.flatnonzero(self._goes_on[edges])
            words = words[active]
            streams = streams[active]
            nodes = self.target[edges[active]]
        offsets = lengths_to_offsets(n_edges)
        ordered_edges = np.empty(offsets[-1], np.int32)
        for step_index, (words, edges) in enumerate(steps):
            ordered_edges[offsets[words] + step_index] = edges
        return LatticeSample(ordered_edges, offsets)


# A* search with Gumbel-perturbed scores


class Segmentation(NamedTuple):
    """A sampled segmentation. ``log_inclusion`` is its log inclusion probability, given the beam's threshold."""

    pieces: np.ndarray
    log_probability: float
    log_inclusion: float


class Prefix(NamedTuple):
    """A segmentation of the chunks processed so far. ``score`` is the maximum perturbed score of its completions."""

    score: float
    log_probability: float
    sections: tuple[np.ndarray, ...]


class Beam(NamedTuple):
    """The top prefixes in descending score order. ``threshold`` is the highest perturbed score that was pruned."""

    prefixes: Sequence[Prefix]
    threshold: float

    def segmentations(self) -> list[Segmentation]:
        results = []
        for _, log_probability, chunks in self.prefixes:
            margin = log_probability - self.threshold
            log_inclusion = (
                margin if margin < -30 else _log_one_minus_exp(-exp(min(margin, 30)))
            )
            results.append(
                Segmentation(np.concatenate(chunks), log_probability, log_inclusion)
            )
        return results


class _Path(NamedTuple):
    """A path that extends a prefix through one chunk. ``log_rest`` holds suffix sums of its edge log probabilities."""

    prefix: Prefix
    edges: np.ndarray
    log_rest: np.ndarray

    def log_through(self, depth: int) -> float:
        """Return the joint log probability of the prefix and the first ``depth`` edges."""
        return self.prefix.log_probability + float(
            self.log_rest[0] - self.log_rest[depth]
        )


class _Branch(NamedTuple):
    """The segmentations that share a path's first ``depth`` edges, ending within ``word``, and then follow ``edge``.
    If ``edge`` is None, all segmentations that share those edges, excluding the path itself.
    """

    path: _Path
    depth: int
    word: int
    edge: int | None = None


def _log_one_minus_exp(value: float) -> float:
    return log(max(-expm1(value), MIN_PROBABILITY))


def _log_add_exp(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


class SegmentationSearch:
    """A* search over one text or chunk. ``draws`` holds one independent sample per requested segmentation."""

    def __init__(
        self,
        lattice: Lattice,
        draws: Sequence[LatticeSample],
        text_index: int,
        seed: int,
    ):
        self._lattice = lattice
        self._draws = draws
        self._random = Random(seed)
        self._first_word, self._last_word = lattice.word_offsets[
            text_index : text_index + 2
        ].tolist()
        self._agenda: list[tuple[float, int, _Branch | Prefix]] = []
        self._tickets = count()
        self._found: list[Prefix] = []

    def _gumbel(self, location: float) -> float:
        return float(location) - log(self._random.expovariate(1.0) + MIN_PROBABILITY)

    def _edges_from(self, node: int) -> range:
        return range(*self._lattice.first_edge[node : node + 2].tolist())

    def _push(self, score: float, branch: _Branch | Prefix) -> None:
        heapq.heappush(self._agenda, (-score, next(self._tickets), branch))

    def _finish(
        self,
        score: float,
        prefix: Prefix,
        head_edges: np.ndarray,
        depth: int,
        word: int,
        next_word: int,
    ) -> None:
        """Emit a branch's top-scoring segmentation and requeue the rest with a lower score. The argmax is distributed
        as an ordinary sample of the branch, so the words after ``head_edges`` come from an unused draw.
        """
        draw = self._draws[len(self._found)]
        edges = np.concatenate(
            [
                head_edges,
                draw.edges[
                    draw.word_offsets[next_word] : draw.word_offsets[self._last_word]
                ],
            ]
        )
        log_suffix = np.zeros(len(edges) + 1)
        np.cumsum(self._lattice.log_step[edges[::-1]], out=log_suffix[-2::-1])
        path = _Path(prefix, edges, log_suffix)
        self._found.append(
            Prefix(
                score,
                path.log_through(len(edges)),
                (*prefix.sections, self._lattice.piece[edges]),
            )
        )
        if log_suffix[depth] < 0:
            raw_score = self._gumbel(
                path.log_through(depth) + _log_one_minus_exp(log_suffix[depth])
            )
            self._push(-_log_add_exp(-score, -raw_score), _Branch(path, depth, word))

    def _take(self, score: float, branch: _Branch) -> None:
        """Follow a branch's edge, sample the rest of its word, and emit the completed segmentation."""
        lattice, new_edges = self._lattice, [branch.edge]
        while candidates := self._edges_from(lattice.target[new_edges[-1]]):
            new_edges += self._random.choices(
                candidates, [exp(lattice.log_step[edge]) for edge in candidates]
            )
        head_edges = np.concatenate(
            [branch.path.edges[: branch.depth], new_edges], dtype=np.int32
        )
        word = branch.word + (len(new_edges) == 1)
        self._finish(
            score,
            branch.path.prefix,
            head_edges,
            branch.depth + 1,
            word,
            branch.word + 1,
        )

    def _split(self, score: float, branch: _Branch) -> None:
        """Split a branch on its next edge, sampling child scores conditioned on their maximum equalling ``score``."""
        lattice, (path, depth, word, _) = self._lattice, branch
        path_edge = int(path.edges[depth])
        log_prefix = path.log_through(depth)
        siblings = [
            edge
            for edge in self._edges_from(lattice.source[path_edge])
            if edge != path_edge
        ]
        children = [
            (
                self._gumbel(log_prefix + lattice.log_step[edge]),
                _Branch(path, depth, word, edge),
            )
            for edge in siblings
        ]
        if (log_suffix := float(path.log_rest[depth + 1])) < 0:
            on_path = _Branch(
                path,
                depth + 1,
                word + (not self._edges_from(lattice.target[path_edge])),
            )
            children.append(
                (
                    self._gumbel(
                        log_prefix
                        + lattice.log_step[path_edge]
                        + _log_one_minus_exp(log_suffix)
                    ),
                    on_path,
                )
            )
        max_score = max(raw_score for raw_score, _ in children)
        for raw_score, child in children:
            truncated_score = -_log_add_exp(
                -score, _log_one_minus_exp(raw_score - max_score) - raw_score
            )
            self._push(score if raw_score == max_score else truncated_score, child)

    def extend(self, beam: Beam | None = None) -> Beam:
        """Extend ``beam``, or a new beam if None, through this chunk. Return the top paths, at most one per draw."""
        prefixes, threshold = beam or Beam([Prefix(self._gumbel(0.0), 0.0, ())], -inf)
        for prefix in prefixes:
            self._push(prefix.score, prefix)
        while self._agenda and len(self._found) < len(self._draws):
            neg_score, _, branch = heapq.heappop(self._agenda)
            if isinstance(branch, Prefix):
                self._finish(
                    -neg_score,
                    branch,
                    np.empty(0, np.int32),
                    0,
                    self._first_word,
                    self._first_word,
                )
            else:
                (self._split if branch.edge is None else self._take)(-neg_score, branch)
        return Beam(
            self._found, max(threshold, -self._agenda[0][0] if self._agenda else -inf)
        )


def _split_sections(
    text: bytes, spanned: np.ndarray, chunk_bytes: int
) -> Iterator[bytes]:
    """Split text every ``chunk_bytes`` bytes, or at the next boundary no piece spans. Empty text yields one chunk."""
    start, stop = 0, chunk_bytes
    while stop < len(text):
        if spanned[text[stop - 1], text[stop]]:
            stop += 1
        else:
            yield text[start:stop]
            start, stop = stop, stop + chunk_bytes
    yield text[start:]


class SegmentationSampler:
    """Samples ``n_samples`` segmentations per normalised text. Each lattice holds at most one chunk per text."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        n_samples: int,
        alpha: float,
        chunk_bytes: int = LATTICE_BYTES,
    ):
        self._vocabulary = vocabulary
        self._transitions = vocabulary.transitions()
        self._samples = n_samples
        self._alpha = alpha
        self._section_bytes = chunk_bytes

    def sample(
        self, texts: Sequence[bytes], seeds: np.ndarray
    ) -> list[list[Segmentation]]:
        beams: list[Beam | None] = [None] * len(texts)
        chunked_texts = [
            _split_sections(text, self._vocabulary.spanned, self._section_bytes)
            for text in texts
        ]
        for chunks in zip_longest(*chunked_texts):
            rows = [row for row, chunk in enumerate(chunks) if chunk is not None]
            lattice = Lattice(
                self._vocabulary,
                self._transitions,
                [chunks[row] for row in rows],
                self._alpha,
            )
            draws = [
                lattice.draw(mix_hash64(seeds[rows] + np.uint64(i)))
                for i in range(self._samples)
            ]
            for text_index, row in enumerate(rows):
                beams[row] = SegmentationSearch(
                    lattice, draws, text_index, int(seeds[row])
                ).extend(beams[row])
            seeds = mix_hash64(~seeds)
        return [beam.segmentations() for beam in beams]


# DataFrame encoding, decoding and sampling


class _BroadcastModel:
    """A SentencePiece model, read once on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        proto = Path(path).read_bytes()
        vocabulary = Vocabulary.of(SentencePieceProcessor(model_proto=proto))
        self._shared = spark.sparkContext.broadcast((proto, tuple(vocabulary)))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._shared.value[0])

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(*self._shared.value[1])

    @cached_property
    def surfaces(self) -> pa.Array:
        return pa.array(self.vocabulary.surfaces, pa.large_binary())


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` of each text's default segmentation. Null or empty text gives empty ``ids``."""
    model = _BroadcastModel(documents.sparkSession, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = model.processor.encode(_decode_texts(batch), num_threads=1)
            ids = [np.array(piece_ids, ID_TYPE).tobytes() for piece_ids in encoded]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, preserving other columns. Null ids decode to an empty string."""
    model = _BroadcastModel(encoded_df.sparkSession, model_path)
    input_df = encoded_df.drop("text")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dummy_prefix = b" " * model.vocabulary.adds_space
        for batch in slice_batches(batches, "ids"):
            decoded = decode_to_bytes(model.surfaces, batch["ids"]).to_pylist()
            texts = pa.array(
                [
                    text.removeprefix(dummy_prefix).decode(errors="replace")
                    for text in decoded
                ],
                pa.string(),
            )
            yield batch.drop_columns("ids").append_column("text", texts)

    return input_df.mapInArrow(
        decode_batches,
        input_df.drop("ids").withColumn("text", lit(None).cast("string")).schema,
    )


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` segmentations of each full text without replacement, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``. The
    output has ``doc_id``, a 1-based ``rank``, ``ids``, ``log_probability``, ``log_inclusion`` and ``round_trip``
    (whether the ids decode to the normalised text). For unbiased means, weight each sample by its probability divided
    by its inclusion probability.

    Sampling is seeded by ``seed`` and ``doc_id``, so it is deterministic across retries and repartitioning. Duplicate
    rows get identical samples, and a null id is a valid key. Null or empty text has a single, empty segmentation.
    Long texts are searched in chunks, so a task holds only the text, its ids and one bounded lattice. The exception
    is a run where pieces span every boundary, such as one repeated letter, which cannot be split. Other columns are
    ignored, and empty input returns no rows.
    """
    if n_samples < 1 or alpha < 0:
        raise ValueError("samples must be positive, and alpha not negative")
    model = _BroadcastModel(documents.sparkSession, model_path)

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = SegmentationSampler(model.vocabulary, n_samples, alpha)
        for batch in slice_batches(batches, "text", LATTICE_BYTES):
            texts = [
                model.processor.normalize(text).replace(SPACE_MARKER, " ").encode()
                for text in _decode_texts(batch)
            ]
            results = sampler.sample(texts, batch["key"].to_numpy().view(np.uint64))
            records = [
                (row, rank, *sample)
                for row, samples in enumerate(results)
                for rank, sample in enumerate(samples, 1)
            ]
            rows, ranks, id_arrays, log_probabilities, log_inclusions = map(
                list, zip(*records)
            )
            ids = pa.array(
                [piece_ids.tobytes() for piece_ids in id_arrays], pa.binary()
            )
            round_trip = [
                _decodes_to(model.surfaces, piece_ids, texts[row])
                for row, piece_ids in zip(rows, id_arrays)
            ]
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "rank": pa.array(ranks, pa.int32()),
                "ids": ids,
            }
            scores = {
                "log_probability": log_probabilities,
                "log_inclusion": log_inclusions,
            }
            yield pa.record_batch({**columns, **scores, "round_trip": round_trip})

    doc_id = col("doc_id").cast("long")
    return documents.select(
        doc_id, "text", xxhash64(lit(seed), doc_id).alias("key")
    ).mapInArrow(sample_batches, _SAMPLE_SCHEMA)


def build_segmentation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with scores and a round-trip check."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples_df = sample_segmentations(documents, get_tokenizer_path(PIECE_MODEL))
    n_pieces = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return samples_df.withColumns({"n_pieces": n_pieces, "ids_crc32": crc32("ids")})
