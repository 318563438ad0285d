"""Test the k-means tree nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgetally.llm import neighbours
from edgetally.llm.kmeans_tree import KMeansTree
from edgetally.llm.neighbours import build_index, nearest_neighbours
from tests.comparison import assert_rows, rows
from tests.event_log import shuffle_rows_per_task
from tests.llm.corpus import INVALID_VECTORS, is_valid_vector, table

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_neighbours(data: list[tuple], every: int, k: int = 10) -> list[tuple]:
    valid_rows = [
        (vec_id, np.array(vec))
        for vec_id, vec in data
        if vec_id is not None and is_valid_vector(vec)
    ]
    results = []
    for query_id, query in (row for row in valid_rows if row[0] % every == 0):
        ids, candidates = zip(*[row for row in valid_rows if len(row[1]) == len(query)])
        scores = np.linalg.norm(np.array(candidates) - query, axis=1).tolist()
        nearest = sorted(
            (score, vec_id)
            for score, vec_id, vec in zip(scores, ids, candidates)
            if vec is not query
        )
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return results


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 16))
    return centroids[rng.integers(40, size=count)] + spread * rng.standard_normal(
        (count, 16)
    )


@pytest.mark.parametrize("spread, share_of_leaves", [(0.2, 0.15), (50.0, 0.8)])
def test_tuned_probe_count_reaches_recall_beyond_trial_queries(
    spark, spread, share_of_leaves
):
    data = list(enumerate(make_clustered_vectors(6000, spread).tolist()))
    index = build_index(table(spark, data, SCHEMA))
    actual = rows(
        nearest_neighbours(index, F.col("vec_id") % 20 == 0, trial_queries=60)
    )
    ground_truth = {
        (row[0], row[2]): row[3] for row in brute_force_neighbours(data, every=20)
    }
    hits = [row for row in actual if (row[0], row[2]) in ground_truth]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.92 * len(ground_truth)
    assert [row[3] for row in hits] == pytest.approx(
        [ground_truth[row[0], row[2]] for row in hits], rel=1e-12
    )
    assert index.rows.count() == len(data)
    assert actual[0][4] < share_of_leaves * index.leaves.count()


def test_full_recall_is_exact_with_ties_duplicates_and_invalid_rows(spark):
    grid = (np.random.default_rng(2).integers(0, 2, (200, 16)) + 1e7).tolist()
    vectors = [
        *grid,
        *grid[:1] * 100,
        *INVALID_VECTORS * 5,
        *[[1.0, float(step)] for step in range(6)],
    ]
    data = [*enumerate(vectors), (5, grid[5]), (10, grid[77]), (None, grid[0])]
    index = build_index(table(spark, data, SCHEMA))
    result_df = nearest_neighbours(
        index, F.col("vec_id") % 5 == 0, recall=1.0, cell_size=16
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_neighbours(data, every=5)
    )


def test_results_are_independent_of_cell_size(spark):
    index = build_index(
        table(
            spark, list(enumerate(make_clustered_vectors(1500, 50.0).tolist())), SCHEMA
        )
    )
    split_df, packed_df = (
        nearest_neighbours(index, F.col("vec_id") % 20 == 0, cell_size=size)
        for size in (7, 10**6)
    )
    assert_rows(split_df, rows(packed_df))


def test_query_is_shuffled_once_per_cell_not_per_leaf(spark, event_folder):
    index = build_index(
        table(
            spark, list(enumerate(make_clustered_vectors(6000, 50.0).tolist())), SCHEMA
        )
    )
    result_df = nearest_neighbours(index, F.col("vec_id") % 10 == 0, k=1, recall=1.0)
    num_cells = 2 * spark.sparkContext.defaultParallelism
    assert (
        sum(shuffle_rows_per_task(spark, event_folder, result_df.collect))
        <= 6000 + 2 * 600 * num_cells
    )


def test_duplicates_that_cannot_rank_in_top_k_are_pruned(spark, event_folder):
    vectors = make_clustered_vectors(400, 0.5).tolist()
    data = list(enumerate([*vectors[:1] * 2000, *vectors]))
    result_df = nearest_neighbours(
        build_index(table(spark, data, SCHEMA)), F.col("vec_id") % 200 == 0, recall=1.0
    )
    assert sum(shuffle_rows_per_task(spark, event_folder, result_df.collect)) < 2000
    assert_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_neighbours(data, every=200)
    )


def test_skips_exact_distances_beyond_bound_from_earlier_leaf():
    ids = np.arange(100)
    candidates = pa.record_batch(
        {
            "row": ids,
            "vec_id": ids,
            "embedding": [[1.0 + i] for i in ids],
            "leaf": ids // 10,
        }
    )
    query = pa.record_batch(
        {"row": [-1], "vec_id": [-1], "embedding": [[0.5]], "tour": [list(range(10))]}
    )
    assert np.concatenate(list(neighbours._search_cell(query, candidates, k=2)))[
        "vec_id"
    ].tolist() == [0, 1, 2]


def test_external_queries_can_match_identical_indexed_rows(spark):
    index = build_index(table(spark, [(1, [1.0, 0.0]), (2, [4.0, 4.0])], SCHEMA))
    queries_df = table(
        spark, [(1, [1.0, 0.0]), (8, None), (9, [1.0, 2.0, 3.0])], SCHEMA
    )
    assert_rows(
        nearest_neighbours(index, queries_df).select(*RESULT_COLUMNS),
        [(1, 1, 1, 0.0), (1, 2, 2, 5.0)],
    )


@pytest.mark.parametrize(
    "content", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, content):
    assert nearest_neighbours(
        build_index(table(spark, content, SCHEMA)), F.col("vec_id") == 0
    ).isEmpty()


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(2000, 0.5)
    tree = KMeansTree(points, branching=4, leaf_size=20, seed=0)
    leaves = tree.leaves_of(points)
    for point, assigned_leaf in zip(points[:20], leaves):
        order = list(tree.best_bins(point))
        assert (
            order[0] == assigned_leaf
            and len(order) == len(set(order))
            and set(leaves) <= set(order)
        )
