"""Test SimHash against a reference implementation, and the vantage-point tree search against brute force."""

import random

import numpy as np
import pytest
import xxhash

from edgetally.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_by_simhash,
)
from edgetally.llm.vantage_tree import VantageTree
from edgetally.operators import materialize
from tests.comparison import assert_rows, rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_words,
    min_reachable_ids,
    table,
    tokenize,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bits = [
        2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
        for bit in range(64)
    ]
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little", signed=True)


def pairwise_hamming_distances(fingerprints) -> np.ndarray:
    unsigned = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned)


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Return random fingerprints, short bit-flip random walks from some of them, and a dense 8-bit hypercube."""
    rng = np.random.default_rng(1)
    walk_steps = [rng.integers(0, 2**64, count, np.uint64)]
    for _ in range(5):
        walk_steps.append(
            walk_steps[-1][: count // 4]
            ^ np.uint64(1) << rng.integers(0, 64, count // 4, np.uint64)
        )
    return np.concatenate(
        [*walk_steps, np.arange(256, dtype=np.uint64) << np.uint64(56)]
    )


def make_near_duplicate_documents() -> list[tuple]:
    rng = random.Random(2)
    originals = [generate_words(rng, 600, 5000) for _ in range(30)]
    edited = [
        [*words[:-edits], *generate_words(rng, edits)]
        for words in originals
        for edits in (1, 2, 4, 8)
    ]
    texts = [" ".join(words) for words in [*edited, *originals, *originals[:1] * 70]]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[5].upper()),
        (3, texts[50]),
    ]


def brute_force_clusters(data: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in data]
    fingerprints = [reference_simhash(row[1]) for row in data]
    return list(
        zip(
            ids,
            fingerprints,
            min_reachable_ids(ids, pairwise_hamming_distances(fingerprints) <= 2),
        )
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    result_df = compute_fingerprints(documents(spark, make_edge_case_rows()), width)
    assert_rows(
        result_df,
        [
            (doc_id, reference_simhash(text, width))
            for doc_id, text in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize(
    "max_bits, shard_size", [(2, 100), (4, 400), (1, 10**6), (0, 100)]
)
def test_finds_each_near_duplicate_pair_once_regardless_of_shard_size(
    spark, max_bits, shard_size
):
    values = make_clustered_fingerprints(1200).view(np.int64).tolist()
    distinct = sorted(set(values))
    expected = np.array(distinct)[
        np.argwhere(np.triu(pairwise_hamming_distances(distinct) <= max_bits, 1))
    ].tolist()
    assert_rows(
        find_near_duplicate_pairs(
            table(spark, zip([*values, None]), "fingerprint long"), max_bits, shard_size
        ),
        expected,
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(make_clustered_fingerprints(20_000))
    tree = VantageTree(points, leaf_size=32)
    assert sorted(np.concatenate(tree.leaves)) == list(range(len(points)))
    assert all(
        sorted(indices) == sorted(tree.leaves[leaf])
        for leaf, indices in tree.reach(points, 0)
    )
    assert (
        sum(len(indices) for _, indices in tree.reach(points, 2)) / len(points)
        < len(tree.leaves) / 30
    )


@pytest.mark.parametrize("broadcast_limit", [2**25, 10])
def test_clusters_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    expected = brute_force_clusters(make_near_duplicate_documents())
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert_rows(
        cluster_by_simhash(
            documents(spark, make_near_duplicate_documents()), shard_size=40
        ),
        expected,
    )


def test_deduplication_keeps_one_original_row_per_cluster(spark):
    data = make_near_duplicate_documents()
    docs_df = documents(spark, data)
    hashes = [reference_simhash(text) for _, text in data]
    clusters = dict(
        zip(
            hashes,
            min_reachable_ids(
                range(len(hashes)), pairwise_hamming_distances(hashes) <= 2
            ),
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = rows(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.dtypes == docs_df.dtypes and set(actual) <= set(data)
    expected = {
        (clusters[simhash], canonical_id)
        for _, simhash, canonical_id in brute_force_clusters(data)
    }
    assert_rows(
        [(clusters[reference_simhash(text)], doc_id) for doc_id, text in actual],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
