"""Score documents by their likelihood under a unigram subword model, marginalized over all segmentations.

The vocabulary combines the pieces of an existing SentencePiece model with every whole word in the training documents.
Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and its marginal probability is
the product of theirs. A log-space forward algorithm sums the subword paths, vectorized over a batch's distinct words.

All weights are learned. With Witten-Bell smoothing, each whole word is weighted by its count, and the subword paths
share a total weight given by the number of distinct words. Piece probabilities are fitted by expectation maximization
(EM) over the distinct training words. The end-of-sequence (EOS) probability is also learned, along with a word-level
baseline model that uses add-one smoothing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, inf, log, log1p, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import flatten_column, lengths_to_offsets, slice_batches
from riskloom.llm.segmentations import (
    CHARACTER_BYTES,
    END_BYTE,
    LATTICE_BYTES,
    PIECE_MODEL,
    Vocabulary,
)
from riskloom.llm.tokens import get_tokenizer_path
from riskloom.llm.workers import get_or_build
from riskloom.runtime import salt_hot_keys, checkpoint_to_parquet

# Words are deduplicated per batch, so larger batches reduce shuffle volume and repeated scoring.
COUNT_BYTES = 16 << 20
SCORE_BYTES = 4 << 20
# Limits on the number and length of the most frequent words whose counts are broadcast. The rest are joined.
COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 32
# Vectorization only pays off with at least this many active spans. The longest few, such as a line of dashes, finish
# in a scalar loop that looks up pieces in chunks of LONE_BYTES. Neither setting affects the scores.
LOCKSTEP_STRETCHES = 64
LONE_BYTES = 1 << 14
LEARNING_PASSES = 3
# For training, long words are split into chunks of this many characters so they do not become stragglers in a batch.
PART_CHARACTERS = 64

HOLDOUT_MODULUS, HOLDOUT_REMAINDER = 7, 2

_PARTLY_SCORED = """doc_id long, n_words long, n_known long, lattice double, log_counts double,
    others array<struct<word: string, spelled: double>>"""


class Words(NamedTuple):
    """A batch's ``distinct`` words, plus each occurrence's index into them (``number``) and its source ``row``."""

    distinct: pa.Array
    number: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        row_idx = pc.list_parent_indices(word_lists).to_numpy()
        is_word = word_idx != encoded.dictionary.index("").as_py()
        return cls(encoded.dictionary, word_idx[is_word], row_idx[is_word])


class PieceLattice:
    """Marginalizes over word segmentations. Out-of-vocabulary characters fall back to bytes or the unknown token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._transitions = vocabulary.transitions()

    def log10_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 marginal: the product of piece probabilities, summed over all segmentations."""
        prefix = b" " * self._vocabulary.adds_space
        terminated = pc.binary_join_element_wise(
            prefix, words.cast(pa.binary()), bytes([END_BYTE]), b""
        )
        data, offsets = flatten_column(terminated)
        # Every path visits the positions that no piece crosses, so the spans between them are summed independently.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        span_scores = self._forward(np.append(data, np.uint8(END_BYTE)), boundaries)
        span_offsets = np.searchsorted(boundaries, offsets)
        span_scores[span_offsets[1:] - 1] = 0
        return np.add.reduceat(span_scores, span_offsets[:-1]) / log(10)

    def expected_uses(self, words: pa.Array) -> np.ndarray:
        """Return each piece's expected count in ``words``, weighting segmentations by their posterior probability."""
        prefixed = pc.binary_join_element_wise(
            " " * self._vocabulary.adds_space, words.cast(pa.string()), ""
        )
        terminated = pc.binary_join_element_wise(
            _split_long_words(prefixed).cast(pa.binary()), bytes([END_BYTE]), b""
        )
        data, offsets = flatten_column(terminated)
        log_probs = self._vocabulary.log_probabilities
        forward = np.full(len(data), -np.inf)
        edge_groups = []
        nodes = offsets[:-1]
        forward[nodes] = 0
        while len(nodes := nodes[data[nodes] != END_BYTE]):
            reachable = nodes[forward[nodes] > -np.inf]
            for sources, targets, piece_ids in self._edges(data, reachable):
                path_scores = forward[reachable[sources]] + log_probs[piece_ids]
                forward[targets] = np.logaddexp(forward[targets], path_scores)
                edge_groups.append(
                    (reachable[sources], targets, piece_ids, path_scores)
                )
            nodes = nodes + 1
        # Backward pass: distribute each node's posterior probability over its incoming edges.
        node_posteriors = (data == END_BYTE).astype(float)
        expected_counts = np.zeros(len(log_probs))
        for sources, targets, piece_ids, path_scores in reversed(edge_groups):
            edge_posteriors = node_posteriors[targets] * np.exp(
                path_scores - forward[targets]
            )
            node_posteriors[sources] += edge_posteriors
            np.add.at(expected_counts, piece_ids, edge_posteriors)
        return expected_counts

    def _edges(
        self, data: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the outgoing edges of ``nodes`` as arrays of (index into ``nodes``, target byte offset, piece id).

        Edges are grouped by piece length, with fallbacks last, so each group has at most one edge per source node.
        """
        vocabulary = self._vocabulary
        first_bytes = data[nodes]
        has_char_piece = np.zeros(len(nodes), bool)
        active = np.arange(len(nodes))
        states = np.zeros(len(nodes), np.intp)
        length = 0
        while len(active):
            states = self._transitions[
                states * 256 + data[nodes[active] + length]
            ].astype(np.intp)
            prefix_matches = np.flatnonzero(states)
            active = active[prefix_matches]
            states = states[prefix_matches]
            length = length + 1
            piece_ids = vocabulary.piece_at_state[states]
            full_matches = np.flatnonzero(piece_ids >= 0)
            sources = active[full_matches]
            yield sources, nodes[sources] + length, piece_ids[full_matches]
            has_char_piece[sources] |= CHARACTER_BYTES[first_bytes[sources]] == length
        sources = np.flatnonzero(~has_char_piece)
        oov_bytes = first_bytes[sources]
        yield sources, nodes[sources] + vocabulary.fallback_lengths[
            oov_bytes
        ], vocabulary.fallback_pieces[oov_bytes]

    def _forward(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the log of each span's total path weight. Step k extends the paths ending k bytes into their span."""
        log_probs = self._vocabulary.log_probabilities
        forward = np.full(len(data), -np.inf)
        nodes = boundaries[:-1]
        stops = boundaries[1:]
        node_scores = np.zeros(len(boundaries) - 1)
        while len(nodes) >= LOCKSTEP_STRETCHES:
            for sources, targets, piece_ids in self._edges(data, nodes):
                targets = np.minimum(targets, stops[sources])
                forward[targets] = np.logaddexp(
                    forward[targets], node_scores[sources] + log_probs[piece_ids]
                )
            active = np.flatnonzero(nodes + 1 < stops)
            nodes, stops = nodes[active] + 1, stops[active]
            node_scores = forward[nodes]
        for node, stop, node_score in zip(
            nodes.tolist(), stops.tolist(), node_scores.tolist()
        ):
            self._finish_alone(data, forward, node, stop, node_score)
        return forward[boundaries[1:]]

    def _finish_alone(
        self,
        data: np.ndarray,
        forward: np.ndarray,
        node: int,
        stop: int,
        node_score: float,
    ) -> None:
        """Finish one span's forward pass in a scalar loop, keeping the summation order so results are identical."""
        for start in range(node, stop, LONE_BYTES):
            nodes = np.arange(start, min(start + LONE_BYTES, stop))
            edges = np.hstack([np.array(group) for group in self._edges(data, nodes)])
            sources, targets, piece_ids = edges[:, np.argsort(edges[0], kind="stable")]
            targets = np.minimum(targets, stop)
            log_probs = self._vocabulary.log_probabilities[piece_ids]
            forward_view = forward[start + 1 : targets.max() + 1]
            scores = [node_score, *forward_view.tolist()]
            for source, target, log_prob in zip(
                sources.tolist(), (targets - start).tolist(), log_probs.tolist()
            ):
                scores[target] = _log_add_exp(scores[target], scores[source] + log_prob)
            forward_view[:], node_score = scores[1:], scores[len(nodes)]


def _split_long_words(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.utf8_length(words), PART_CHARACTERS)
    size = PART_CHARACTERS
    chunks = [
        word[i : i + size]
        for word in words.filter(is_long).to_pylist()
        for i in range(0, len(word), size)
    ]
    return pa.concat_arrays(
        [words.filter(pc.invert(is_long)), pa.array(chunks, words.type)]
    )


def _log_add_exp(first: float, second: float) -> float:
    low, high = (first, second) if first < second else (second, first)
    return high if low == -inf else high + log1p(exp(low - high))


@dataclass(frozen=True)
class CorpusCounts:
    """Token counts for a training corpus. Each document contributes its words plus one EOS token.

    ``words`` holds the ``count`` of every distinct ``word``. It grows with the corpus and stays distributed.
    ``common`` is a subset of frequent words that is small enough to broadcast.
    """

    words: DataFrame
    common: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int

    @property
    def end_chance(self) -> float:
        """Laplace-smoothed probability of the EOS token."""
        return (self.n_documents + 1) / (self.n_tokens + 2)

    @property
    def spelling_weight(self) -> int:
        """Total weight of all subword paths: the number of distinct words, plus one to keep it nonzero."""
        return self.n_distinct - (self.n_documents > 0) + 1

    @property
    def total_weight(self) -> int:
        """Combined weight of all whole words and subword paths."""
        return self.n_tokens - self.n_documents + self.spelling_weight


def count_corpus(train_df: DataFrame) -> CorpusCounts:
    """Count the words in ``text``, including duplicate rows. A null or empty text contributes only an EOS token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", COUNT_BYTES):
            words = Words.of(batch["text"])
            counts = np.bincount(words.number, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
                counts > 0
            )

    partial_counts = train_df.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    word_counts = checkpoint_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    frequency_bucket = floor(4 * log2("count"))
    histogram = (
        word_counts.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect()
    )
    n_distinct = 0
    n_words = 0
    is_common = lit(False)
    for bucket, bucket_size, occurrences in sorted(histogram, reverse=True):
        n_distinct = n_distinct + bucket_size
        n_words = n_words + occurrences
        if n_distinct <= COMMON_WORDS:
            is_common = (frequency_bucket >= bucket) & (
                octet_length("word") <= COMMON_WORD_BYTES
            )
    n_documents = train_df.count()
    common = word_counts.where(is_common).toArrow().combine_chunks()
    return CorpusCounts(
        word_counts,
        common,
        n_documents,
        n_words + n_documents,
        n_distinct + (n_documents > 0),
    )


def _count_pieces(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute expected piece counts over all words (the E-step). Each task emits at most one row per piece."""
    vocab_bc = words.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    vocab_size = len(vocabulary.surfaces)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(Vocabulary(*vocab_bc.value))
        expected_counts = np.zeros(vocab_size)
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            expected_counts += lattice.expected_uses(batch["word"])
        yield pa.record_batch(
            {"piece": np.arange(vocab_size), "uses": expected_counts}
        ).filter(expected_counts > 0)

    partial_counts = words.select("word").mapInArrow(
        count_partition, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    vocab_bc.unpersist()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )


def fit_piece_probabilities(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """Return the vocabulary with its piece probabilities fitted to the ``word`` column by EM.

    Each word counts once regardless of frequency, because only unseen words rely on subword segmentation. The existing
    probabilities serve as both the initialization and a prior averaging one pseudocount per piece, which keeps every
    probability nonzero.
    """
    vocab_size = len(vocabulary.surfaces)
    prior = vocab_size * np.exp(vocabulary.log_probabilities)
    for _ in range(LEARNING_PASSES):
        counts = _count_pieces(words, vocabulary)
        vocabulary = vocabulary._replace(
            log_probabilities=np.log((counts + prior) / (counts.sum() + vocab_size))
        )
    return vocabulary


def _score_common_words(
    documents: DataFrame, common: pa.Table, subword_weight: int, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each row's partial lattice score and count aggregates using the broadcast ``common`` word counts.

    The remaining words are returned in ``others`` for a later join. Until then, each contributes only ``spelled``, the
    log10 weight of its subword paths.
    """
    sc = documents.sparkSession.sparkContext
    vocab_bc = sc.broadcast(tuple(vocabulary))
    common_bc = sc.broadcast(common)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = get_or_build(
            vocab_bc, lambda tables: PieceLattice(Vocabulary(*tables))
        )
        for batch in slice_batches(batches, "text", SCORE_BYTES):
            distinct_words, word_idx, row_idx = Words.of(batch["text"])
            common_idx = pc.index_in(
                distinct_words, common_bc.value["word"].cast(pa.string())
            )
            counts = common_bc.value["count"].take(common_idx).fill_null(0).to_numpy()
            unmatched_idx = np.flatnonzero(counts[word_idx] == 0)
            n_words, n_unmatched = (
                np.bincount(idx, minlength=batch.num_rows)
                for idx in (row_idx, row_idx[unmatched_idx])
            )
            subword_scores = lattice.log10_marginals(distinct_words) + log10(
                subword_weight
            )
            word_scores = np.log10(
                counts + 10**subword_scores, where=counts > 0, out=subword_scores.copy()
            )
            terms = {"lattice": word_scores, "log_counts": np.log10(counts + 1)}
            sums = {
                name: np.bincount(row_idx, term[word_idx], batch.num_rows).astype(float)
                for name, term in terms.items()
            }
            entries = pa.StructArray.from_arrays(
                [distinct_words, pa.array(subword_scores)], ["word", "spelled"]
            )
            unmatched = pa.ListArray.from_arrays(
                lengths_to_offsets(n_unmatched), entries.take(word_idx[unmatched_idx])
            )
            sizes = {"n_words": n_words, "n_known": n_words - n_unmatched}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **sizes, **sums, "others": unmatched}
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, _PARTLY_SCORED
    )


def score_documents(
    documents: DataFrame, counts: CorpusCounts, model_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each full text.

    ``score`` is log10 of the text's probability: the product of each word's lattice marginal and the non-EOS
    probability, times the EOS probability. A marginal sums the whole-word piece and all subword segmentations, so it is
    never 0. ``perplexity`` is per token, and is infinite if it overflows a double. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the tokens, where c is a token's training count, N is the number of training
    tokens and V is the number of distinct ones; it excludes the subword cost of unknown words. ``n_known`` counts the
    tokens with c > 0.

    Texts are never shuffled. Only words missing from the broadcast table are, with hot keys in ``documents`` salted.

    A null or empty text is scored as a single EOS token. Even very long texts are scored in a single task, using about
    20x their size in memory. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows. With no training documents, all tokens are unknown, the baseline is 0 and EOS has probability 0.5.
    """
    vocabulary = fit_piece_probabilities(
        counts.words, Vocabulary.of(SentencePieceProcessor(model_file=model_path))
    )
    partial_scores = _score_common_words(
        documents, counts.common, counts.spelling_weight, vocabulary
    )
    partial_scores = checkpoint_to_parquet(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    unmatched, word_counts, join_keys = salt_hot_keys(
        partial_scores.select("row", inline("others")), counts.words, ["word"]
    )
    # Decimal sums are order-independent, so duplicate documents get identical scores.
    log_counts = F.sum(F.log10(col("count") + 1).cast("decimal(18, 15)")).cast("double")
    score_delta = F.log10(col("count") + F.pow(10.0, "spelled")) - col("spelled")
    total_delta = F.sum(score_delta.cast("decimal(28, 15)")).cast("double")
    agg_exprs = [
        count("*").alias("n_found"),
        log_counts.alias("log_found"),
        total_delta.alias("gain_found"),
    ]
    adjustments = unmatched.join(word_counts, join_keys).groupBy("row").agg(*agg_exprs)

    n_tokens = col("n_words") + 1
    eos_prob = counts.end_chance
    log_numerator = (
        col("log_counts")
        + coalesce("log_found", lit(0.0))
        + log10(counts.n_documents + 1)
    )
    lattice_score = col("lattice") + coalesce("gain_found", lit(0.0))
    score = (
        lattice_score
        + col("n_words") * log10((1 - eos_prob) / counts.total_weight)
        + log10(eos_prob)
    )
    return partial_scores.join(adjustments, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            col("n_known") + coalesce("n_found", lit(0)) + min(counts.n_documents, 1)
        ).alias("n_known"),
        (
            log_numerator - n_tokens * log10(counts.n_tokens + counts.n_distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Deterministically assign about 1/7 of ids to the holdout set by CRC32 hash. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % HOLDOUT_MODULUS).eqNullSafe(
        HOLDOUT_REMAINDER
    )


def compute_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the 6/7 training split, then compute every document's lattice log-likelihood and word-level baseline."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = is_held_out(col("doc_id"))
    counts = count_corpus(documents.where(~held_out))
    scored = score_documents(documents, counts, get_tokenizer_path(PIECE_MODEL))
    train_tokens = lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
