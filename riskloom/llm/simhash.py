"""Near-duplicate document detection using SimHash fingerprints and a hierarchical Gray-order index.

Codes that are adjacent in Gray order share many bits. Each index node stores the masked bit pattern common to all
codes below it, excluding bits already stored by its ancestors. A search accumulates the Hamming distance as it
descends and prunes a subtree once the distance exceeds the radius (the HA-index of Tang et al., 2015).

To distribute the search, the bits are split into blocks. Codes within the radius differ in at most ``radius`` blocks,
so there is one permutation per combination of matching blocks, with those blocks as the prefix (Manku et al., 2007).
Each permutation is range-partitioned by Gray rank and split into segments of bounded size, regardless of prefix skew.
Spark compares the segments' root patterns, and each task searches one segment at a time. There are no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.arrays import run_starts, slice_batches
from riskloom.llm.skew import salted_lookup, with_bloom_filter_flag
from riskloom.runtime import checkpoint

LINKS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4
_LINK_SCHEMA = "high long, high_bucket long, low long, low_bucket long"

BITS = 64
FANOUT = 4
SEGMENT_CODES = 8192
CODES_PER_PREFIX = 1024
MAX_PREFIX_BLOCKS = 4
MAX_FRONTIER_SIZE = 1 << 15
MAX_RADIUS = 15

_SEGMENT_SCHEMA = "ordering int, front_mask long, fronts array<long>, mask long, pattern long, codes binary, nodes binary"

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 0xFFFF


# Distributed connected components (no task has to hold an entire component)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``labels`` updated with new links. Each index is labelled with the smallest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract_links(
    key: tuple[pa.Scalar, ...], links: pa.Table, owner: str, via_leaders: bool
) -> pa.Table:
    """Redirect the links owned by a bucket towards the root, the smallest node of their local component.

    With ``via_leaders``, each node points to its leader (the smallest node in the same component and bucket) and only
    leaders point to the root, so a root gains at most one link per bucket.
    """
    nodes, endpoints = np.unique(
        np.append(links["high"].to_numpy(), links["low"].to_numpy()),
        return_inverse=True,
    )
    high, low = np.split(endpoints, 2)
    indices = np.arange(len(nodes))
    roots = leaders = merge_labels(indices, high, low)
    buckets = np.empty(len(nodes), np.int64)
    buckets[high], buckets[low] = (
        links["high_bucket"].to_numpy(),
        links["low_bucket"].to_numpy(),
    )
    if via_leaders:
        _, first_indices, groups = np.unique(
            buckets * len(nodes) + roots, return_index=True, return_inverse=True
        )
        leaders = first_indices[groups]
    is_owned = links[owner].to_numpy() == key[0].as_py()
    sources = np.union1d(high[is_owned], low[is_owned])
    sources = np.setdiff1d(np.union1d(sources, leaders[sources]), roots)
    targets = np.where(leaders != indices, leaders, roots)[sources]
    return pa.table(
        {
            "high": nodes[sources],
            "high_bucket": buckets[sources],
            "low": nodes[targets],
            "low_bucket": buckets[targets],
        }
    )


def _step(
    links: DataFrame, bucket_expr: Column, owner: str, via_leaders: bool = True
) -> DataFrame:
    contract = partial(_contract_links, owner=owner, via_leaders=via_leaders)
    grouped = links.withColumn("bucket", bucket_expr).groupBy("bucket")
    return grouped.applyInArrow(lambda key, table: contract(key, table), _LINK_SCHEMA)


def _link_checksum(links: DataFrame) -> tuple:
    return tuple(
        links.agg(
            count("*"), F.sum(xxhash64("high", "low").cast("decimal(38, 0)"))
        ).first()
    )


def connected_components(
    links: DataFrame, links_per_bucket: int = LINKS_PER_BUCKET
) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, given links between ``left`` and ``right`` ids.

    A component is identified by its smallest id, the root. Iterations alternate the large-star and small-star steps of
    Kiveris et al. (2014) on whole buckets of nodes until the links converge. Each iteration is checkpointed.
    """
    endpoints = {"high": greatest("left", "right"), "low": least("left", "right")}
    links = checkpoint(
        links.where(col("left") != col("right"))
        .withColumns(endpoints)
        .select(*endpoints)
        .distinct()
    )
    checksum = _link_checksum(links)
    previous_checksum = None
    n_buckets = max(MIN_BUCKETS, ceil(checksum[0] / links_per_bucket))
    links = links.withColumns(
        {f"{name}_bucket": pmod(xxhash64(name), lit(n_buckets)) for name in endpoints}
    )
    endpoint_buckets = explode(array_distinct(array("high_bucket", "low_bucket")))
    while checksum != previous_checksum:
        links = checkpoint(
            _step(
                _step(links, endpoint_buckets, "low_bucket"),
                col("high_bucket"),
                "high_bucket",
            )
        )
        checksum, previous_checksum = _link_checksum(links), checksum
    stars = _step(links, col("high_bucket"), "high_bucket", via_leaders=False)
    return stars.select(col("high").alias("node"), col("low").alias("component"))


# Gray-order index


class GrayTree:
    """Tree index over one segment. Level 0 holds the codes, and each node above it has up to ``FANOUT`` children."""

    def __init__(self, codes: np.ndarray):
        ones, zeros = [codes], [~codes]
        while len(ones[-1]) > 1:
            group_starts = np.arange(0, len(ones[-1]), FANOUT)
            ones.append(np.bitwise_and.reduceat(ones[-1], group_starts))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], group_starts))
        shared = [one_bits | zero_bits for one_bits, zero_bits in zip(ones, zeros)]
        self.masks = [
            child & ~np.repeat(parent, FANOUT)[: len(child)]
            for child, parent in pairwise(shared)
        ] + shared[-1:]
        self.patterns = [one_bits & mask for one_bits, mask in zip(ones, self.masks)]

    def _common_labels(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the label shared by all codes under each node, or -1 if their labels differ."""
        levels = [labels[: len(self.masks[0])]]
        while len(levels[-1]) > 1:
            group_starts = np.arange(0, len(levels[-1]), FANOUT)
            mins = np.minimum.reduceat(levels[-1], group_starts)
            maxes = np.maximum.reduceat(levels[-1], group_starts)
            levels.append(np.where(mins == maxes, mins, -1))
        return levels

    def connect(
        self, queries: np.ndarray, query_offset: int, prefix_mask: int, radius: int
    ) -> np.ndarray:
        """Return component labels for the indexed codes and the queries, numbering queries from ``query_offset``.

        A query is linked to codes that have the same prefix and are within the radius. Subtrees already in the query's
        component are skipped, which avoids pairwise comparisons within large clusters of near-duplicates.
        """
        labels = np.arange(max(len(self.masks[0]), query_offset + len(queries)))
        common_labels = self._common_labels(labels)
        query_indices = np.arange(len(queries))
        stack = [
            (
                len(self.masks) - 1,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, query, node, distance = stack.pop()
            diff_bits = (queries[query] & self.masks[level][node]) ^ self.patterns[
                level
            ][node]
            distance = distance + np.bitwise_count(diff_bits.view(np.uint64))
            is_candidate = (distance <= radius) & (diff_bits & prefix_mask == 0)
            is_candidate &= common_labels[level][node] != labels[query_offset + query]
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level > 0:
                children = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                valid_indices = np.flatnonzero(children < len(self.masks[level - 1]))
                for start in range(0, len(valid_indices), MAX_FRONTIER_SIZE):
                    chunk = valid_indices[start : start + MAX_FRONTIER_SIZE]
                    stack.append(
                        (
                            level - 1,
                            query[chunk // FANOUT],
                            children[chunk],
                            distance[chunk // FANOUT],
                        )
                    )
            elif len(query):
                labels = merge_labels(labels, query_offset + query, node)
                common_labels = self._common_labels(labels)
        return labels


def _block_permutations(
    code: Column, n_codes: int, radius: int, codes_per_prefix: int
) -> Column:
    """Explode a code into one permutation per choice of prefix blocks.

    Larger inputs use more blocks to keep the prefixes selective.
    """
    n_blocks = radius + 1
    while (
        n_blocks - radius < MAX_PREFIX_BLOCKS
        and n_codes >> (BITS - BITS * radius // n_blocks) > codes_per_prefix
    ):
        n_blocks += 1
    blocks = list(pairwise(BITS * i // n_blocks for i in range(n_blocks + 1)))
    orderings = []
    for prefix in combinations(blocks, n_blocks - radius):
        permuted = lit(0).cast("long")
        for low, high in [*prefix, *(block for block in blocks if block not in prefix)]:
            bits = shiftrightunsigned(shiftleft(code, BITS - high), BITS - high + low)
            permuted = shiftleft(permuted, high - low).bitwiseOR(bits)
        prefix_mask = -1 << (BITS - sum(high - low for low, high in prefix))
        fields = {
            "ordering": lit(len(orderings)),
            "front_mask": lit(prefix_mask).cast("long"),
            "code": permuted,
        }
        orderings.append(struct(*[value.alias(name) for name, value in fields.items()]))
    return inline(array(*orderings))


def with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``rank``, the index of ``code`` in the reflected Gray sequence, offset to start at the minimum long value."""
    ranked = codes.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked.withColumn("rank", col("rank").bitwiseXOR(lit(-1 << (BITS - 1))))


def build_segments(
    codes: DataFrame,
    radius: int,
    codes_per_segment: int = SEGMENT_CODES,
    codes_per_prefix: int = CODES_PER_PREFIX,
) -> DataFrame:
    """Build the top-level index: one row per segment, with the ``mask`` and ``pattern`` shared by its codes."""

    def split_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordering, prefix_mask, code, node = (
                values.to_numpy() for values in batch.columns
            )
            boundaries = np.union1d(
                run_starts(ordering),
                [*range(0, len(code), codes_per_segment), len(code)],
            )
            for start, stop in pairwise(boundaries):
                ones = np.bitwise_and.reduce(code[start:stop])
                zeros = np.bitwise_and.reduce(~code[start:stop])
                segment = {
                    "ordering": ordering[start],
                    "front_mask": prefix_mask[start],
                    "fronts": np.unique(code[[start, stop - 1]] & prefix_mask[start]),
                    "mask": ones | zeros,
                    "pattern": ones,
                    "codes": code[start:stop].tobytes(),
                    "nodes": node[start:stop].tobytes(),
                }
                yield pa.record_batch(
                    {name: [value] for name, value in segment.items()}
                )

    ranked = with_gray_rank(
        codes.select(
            "node",
            _block_permutations(col("code"), codes.count(), radius, codes_per_prefix),
        )
    )
    sorted_codes = ranked.repartitionByRange("ordering", "rank").sortWithinPartitions(
        "ordering", "rank"
    )
    segments = sorted_codes.select("ordering", "front_mask", "code", "node").mapInArrow(
        split_into_segments, _SEGMENT_SCHEMA
    )
    first_code = substring("codes", 1, BITS // 8)
    return checkpoint(
        segments.withColumn(
            "segment", struct("ordering", first_code.alias("first_code"))
        )
    )


def _candidate_segment_pairs(segments: DataFrame, radius: int) -> DataFrame:
    """Return each segment alone, plus the segment pairs that share a prefix and have patterns within the radius."""
    left = segments.select(
        "segment", "mask", "pattern", "ordering", explode("fronts").alias("front")
    )
    right = left.toDF("other", "other_mask", "other_pattern", "ordering", "front")
    common_mask = col("mask").bitwiseAND(col("other_mask"))
    distance = bit_count(
        col("pattern").bitwiseXOR(col("other_pattern")).bitwiseAND(common_mask)
    )
    candidates = left.join(right, ["ordering", "front"]).where(
        (col("segment") < col("other")) & (distance <= radius)
    )
    indexed = segments.select("segment", "front_mask", "codes", "nodes")
    queries = segments.select("segment", "codes", "nodes").toDF(
        "other", "other_codes", "other_nodes"
    )
    pairs = (
        candidates.select("segment", "other")
        .join(indexed, "segment")
        .join(queries, "other")
    )
    return indexed.unionByName(
        pairs.repartition("segment", "other"), allowMissingColumns=True
    ).drop("segment", "other")


def find_spanning_links(
    codes: DataFrame,
    radius: int,
    codes_per_segment: int = SEGMENT_CODES,
    codes_per_prefix: int = CODES_PER_PREFIX,
) -> DataFrame:
    """Return (``left``, ``right``) links that yield the same components as linking all pairs within ``radius`` bits.

    ``codes`` must have one row per distinct ``code``, with its ``node``. Each search emits fewer links than it has codes.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits")

    def search_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                indexed = np.frombuffer(row["codes"], np.int64)
                queries = np.frombuffer(row["other_codes"] or row["codes"], np.int64)
                nodes = np.frombuffer(
                    row["nodes"] + (row["other_nodes"] or b""), np.int64
                )
                labels = GrayTree(indexed).connect(
                    queries, len(nodes) - len(queries), row["front_mask"], radius
                )
                non_roots = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.record_batch(
                    {"left": nodes[non_roots], "right": nodes[labels[non_roots]]}
                )

    segments = build_segments(codes, radius, codes_per_segment, codes_per_prefix)
    return _candidate_segment_pairs(segments, radius).mapInArrow(
        search_segments, "left long, right long"
    )


# Document fingerprinting and deduplication


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles, including repeats.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text with no words
    returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each document's full text, stored as a signed long."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            fingerprints = pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, and are deduplicated before
    indexing. Null and empty texts have fingerprint 0 and are linked like any other. Rows with the same id are treated
    as one document with several fingerprints. A row with a null id takes the component of an identical fingerprint, or
    null if no row with an id has that fingerprint. Even a very long text is split into words by a single task, using
    about 60 bytes per word. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint(compute_fingerprints(documents, shingle_words))
    nodes = checkpoint(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_spanning_links(
            nodes.withColumnRenamed("fingerprint", "code"), max_distance
        )
    )
    labelled = nodes.join(components, "node", "left")
    lookup = labelled.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return salted_lookup(fingerprints, lookup, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id are linked like any other and rank last. Exact duplicates are kept once. Only rows that a Bloom
    filter flags as candidates for removal are shuffled for an exact join; the rest avoid the shuffle.
    """
    # Use a hash of the text as a surrogate key for null ids, in a range above that of ordinary ids.
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2).bitwiseOR(lit(1 << 62))
    key = coalesce(col("doc_id").cast("long"), surrogate_id)
    keyed = documents.select(key.alias("doc_id"), struct("*").alias("row"))
    groups = group_near_duplicates(
        keyed.select("doc_id", "row.text"), shingle_words, max_distance
    )
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    duplicate_ids = checkpoint(id_stats.where(~col("leads") | (col("rows") > 1)))

    flagged = with_bloom_filter_flag(keyed, duplicate_ids, "doc_id", "is_suspect")
    id_window = Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    candidates = flagged.where(col("is_suspect")).withColumn(
        "copy", row_number().over(id_window)
    )
    deduplicated = candidates.where(col("copy") == 1).join(
        duplicate_ids.where(~col("leads")), "doc_id", "left_anti"
    )
    return (
        flagged.where(~col("is_suspect"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and component id, linking fingerprints at most four bits apart."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
