"""Tests for embedding deduplication against an all-pairs NumPy reference, and for quantizer guarantees."""

import numpy as np
import pytest

from edgetally.llm import embedding_dedup
from edgetally.llm.embedding_dedup import cluster_embeddings
from edgetally.llm.rotated_codes import Quantizer
from tests.comparison import assert_rows
from tests.llm.corpus import INVALID_VECTORS, is_valid_vector, min_reachable_ids, table

SCHEMA = "vec_id long, embedding array<double>, label string"


def random_unit_vectors(
    rng: np.random.Generator, count: int, dimensions: int = 16
) -> np.ndarray:
    vectors = rng.standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = random_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_dedup(records: list[tuple], threshold: float) -> list[tuple]:
    ids = [row[0] for row in records]
    adjacency = np.zeros((len(records), len(records)), bool)
    group_keys = [
        (label, len(vector)) if label is not None and is_valid_vector(vector) else None
        for _, vector, label in records
    ]
    for group_key in set(group_keys) - {None}:
        members = [row for row, key in enumerate(group_keys) if key == group_key]
        vectors = np.array([records[row][1] for row in members])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency[np.ix_(members, members)] = vectors @ vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    assignments = zip(
        ids, adjacency.sum(axis=1).tolist(), min_reachable_ids(ids, adjacency)
    )
    return [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, degree, cluster_id in assignments
    ]


@pytest.mark.parametrize(
    "threshold, block_size, forms_crowds",
    [(0.98, 256, True), (0.98, 16, True), (0.98, 16, False), (0.8, 64, True)],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, threshold, block_size, forms_crowds
):
    if not forms_crowds:
        original_fn = embedding_dedup._crowds
        monkeypatch.setattr(
            embedding_dedup, "_crowds", lambda members: original_fn(members.limit(0))
        )
    rng = np.random.default_rng(1)
    base = random_unit_vectors(rng, 120)
    cluster = make_vectors_at_cosine(rng, base[:1].repeat(90, axis=0), 0.99)
    vectors = [
        *base,
        *make_vectors_at_cosine(rng, base[:60], 0.98001) * 3,
        *make_vectors_at_cosine(rng, base[60:], 0.97999),
        *cluster,
    ]
    labelled = [
        *[(vector.tolist(), "a") for vector in vectors],
        *[(base[3].tolist(), label) for label in ["a"] * 50 + ["b", "b", None, None]],
        *[((base[4] * scale).tolist(), "a") for scale in (1e300, 1e-300, -1)],
        *[
            (vector, "a")
            for vector in [
                *INVALID_VECTORS,
                *INVALID_VECTORS,
                [1.0, 2.0],
                [2.0, 4.1],
                [5.0],
            ]
        ],
    ]
    records = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    records += [
        records[70],
        (None, *labelled[5]),
        (records[6][0], *labelled[80]),
        (None, None, None),
    ]
    actual_df = cluster_embeddings(
        table(spark, records, SCHEMA), threshold, block_size=block_size
    )
    assert_rows(actual_df, brute_force_dedup(records, threshold))


@pytest.mark.parametrize("content", [[], [(4, None, "a")], [(4, [1.0], "a")]])
def test_handles_empty_and_single_row_input(spark, content):
    assert_rows(
        cluster_embeddings(table(spark, content, SCHEMA)),
        [(4, 0, 4, True)] * len(content),
    )


@pytest.mark.parametrize("cosine", [-0.5, 0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_across_random_rotations(cosine):
    base = np.eye(16)[:1]
    pair = np.vstack(
        [base, make_vectors_at_cosine(np.random.default_rng(2), base, cosine)]
    )
    estimates = []
    for seed in range(400):
        quantizer = Quantizer(0.98, 1e-3, band_bits=4, seed=seed)
        codes = quantizer.encode(pair)
        estimates.append(
            quantizer.estimators(codes)[0] @ codes.rounded[1] * codes.step[1]
        )
    assert (
        abs(np.mean(estimates) - cosine)
        < 4 * np.std(estimates) / np.sqrt(len(estimates))
        < 0.05
    )


def test_bounds_and_bands_retain_threshold_pairs_and_bounds_prune_distant_pairs():
    rng, count = np.random.default_rng(3), 5000
    base = random_unit_vectors(rng, count, 64)
    quantizer = Quantizer(0.98, 1e-6, band_bits=16, seed=0)
    codes = quantizer.encode(
        np.vstack(
            [
                base,
                make_vectors_at_cosine(rng, base, 0.98),
                make_vectors_at_cosine(rng, base, 0.85),
            ]
        )
    )
    estimators = quantizer.estimators(codes)
    bands = quantizer.band_values(codes)
    base_slice, near_slice, far_slice = (
        slice(i * count, (i + 1) * count) for i in range(3)
    )
    assert (bands[base_slice] == bands[near_slice]).any(axis=1).all()
    assert (
        quantizer.may_reach_threshold(codes, estimators, base_slice, near_slice)
        .diagonal()
        .all()
    )
    assert not quantizer.may_reach_threshold(
        codes, estimators, base_slice, far_slice
    ).any()
