from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, shiftleft, xxhash64
from xxhash import xxh64_intdigest

from riskloom.llm.simhash import (
    FANOUT,
    GrayTree,
    connected_components,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_components,
    group_near_duplicates,
    find_spanning_links,
    with_gray_rank,
)
from tests.llm.corpus import as_multiset, split_words
from tests.support import create_df

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plain_fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_components_reference(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_brute_force(codes: dict[int, int], radius: int) -> dict:
    edges = (
        (a, b)
        for a in codes
        for b in codes
        if (codes[a] ^ codes[b]).bit_count() <= radius
    )
    return find_components_reference(codes, edges)


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def test_shingle_hashes_match_spark_xxhash64(spark):
    assert (
        fingerprint("Über  A\tb".encode(), 4)
        == spark.range(1).select(xxhash64(lit("Über a b"))).first()[0]
    )
    assert fingerprint(b"x " * 70_000, 4) == fingerprint(b"x x x x", 4)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes = spark.range(64).select(shiftleft("id", 58).alias("code"))
    sorted_codes = np.array(
        [row.code for row in with_gray_rank(codes).orderBy("rank").collect()]
    ).view(np.uint64)
    assert (
        sorted_codes[0] == 0
        and (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()
    )


def test_each_code_bit_is_stored_exactly_once_on_its_root_to_leaf_path():
    codes = np.sort(np.random.default_rng(12).integers(0, 1 << 20, 500)) | 5 << 40
    tree = GrayTree(codes)
    leaf_indices = np.arange(500)
    masks = [
        level[leaf_indices // FANOUT**height] for height, level in enumerate(tree.masks)
    ]
    patterns = [
        level[leaf_indices // FANOUT**height]
        for height, level in enumerate(tree.patterns)
    ]
    assert (
        (sum(masks) == -1).all()
        and (np.bitwise_or.reduce(masks) == -1).all()
        and (sum(patterns) == codes).all()
    )
    assert tree.patterns[-1][0] == 5 << 40


@pytest.mark.parametrize(
    ("radius", "segment_codes", "codes_per_front"),
    [(4, 40, 1024), (4, 4096, 0), (0, 40, 1024), (7, 64, 0)],
)
def test_spanning_links_preserve_connectivity_of_dense_clusters_and_chains(
    spark, radius, segment_codes, codes_per_front
):
    random = Random(13)

    def flip_random_bits(code: int, n_bits: int) -> int:
        return code ^ sum(1 << bit for bit in random.sample(range(64), n_bits))

    codes = [random.getrandbits(64) for _ in range(50)] + [0, 2**64 - 1]
    codes += [flip_random_bits(codes[0], random.randint(1, 6)) for _ in range(400)]
    for _ in range(300):
        codes.append(
            flip_random_bits(codes[-1], random.choice([radius, radius, radius + 1]))
        )
    codes = dict(enumerate(dict.fromkeys(codes)))
    codes_df = create_df(
        spark,
        "node long, code long",
        [(node, to_signed_int64(code)) for node, code in codes.items()],
    )
    edges = find_spanning_links(
        codes_df, radius, segment_codes, codes_per_front
    ).collect()
    assert find_components_reference(codes, edges) == cluster_brute_force(codes, radius)


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    random = Random(14)
    chain = random.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, node) for node in range(1000, 2000)),
        (7, 7),
    ]
    edges += [
        (random.randrange(2000, 4000), random.randrange(2000, 4000))
        for _ in range(1100)
    ]
    actual = connected_components(
        create_df(spark, "left long, right long", edges), links_per_bucket=250
    ).collect()
    expected = [
        (node, root)
        for node, root in find_components_reference(range(4000), edges).items()
        if node != root
    ]
    assert sorted(actual) == expected


def test_edge_case_groups_match_brute_force_and_deduplicate_to_one_row_each(
    odd_docs, odd_rows
):
    codes = {row[0]: plain_fingerprint(row[1]) for row in odd_rows}
    components = cluster_brute_force(
        {doc_id: code for doc_id, code in codes.items() if doc_id is not None}, 4
    )
    expected = [
        (row[0], to_signed_int64(codes[row[0]]), components.get(row[0]))
        for row in odd_rows
    ]
    assert as_multiset(group_near_duplicates(odd_docs).collect()) == as_multiset(
        expected
    )
    representatives = {row for row in odd_rows if components.get(row[0]) == row[0]}
    assert as_multiset(drop_near_duplicates(odd_docs).collect()) == as_multiset(
        representatives
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_near_duplicate_job_matches_brute_force(spark, small_dir):
    documents = pd.read_parquet(small_dir / "documents.parquet")
    codes = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    expected = [
        (doc_id, f"{codes[doc_id]:016x}", root)
        for doc_id, root in cluster_brute_force(codes, 4).items()
    ]
    assert sorted(
        find_near_duplicate_components(spark, str(small_dir)).collect()
    ) == sorted(expected)
