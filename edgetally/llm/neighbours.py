"""Approximate nearest neighbours by Euclidean distance, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and every row is assigned to a leaf. A query probes leaves in
best-bin-first order. The probe count is calibrated by answering a sample of queries by brute force and
increasing the count until it meets the target recall. Adjacent leaves are packed into cells that fit
in a task's memory, and a query is shuffled once to each cell that contains a leaf it probes.
"""

import math
from collections import defaultdict
from collections.abc import Generator, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgetally.llm.arrays import coalesce_arrays, lists_to_matrix, find_run_offsets
from edgetally.llm.kmeans_tree import KMeansTree
from edgetally.llm.samples import bounded_sample
from edgetally.llm.tasks import (
    Batches,
    WorkerSingleton,
    create_small_dataframe,
    iter_build_probe_groups,
)
from edgetally.llm.vectors import is_valid_vector, iter_vector_batches
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.ordered import top_per_group
from edgetally.schemas import INT, LONG, struct_of

_SAMPLE_PER_LEAF = 32
_PROBE_GROWTH_FACTOR = 1.1

# A leaf that exceeds its target size by this factor is checked for duplicate vectors.
_LEAF_SKEW_FACTOR = 4

# The measured recall must exceed the target by this many standard errors.
_STANDARD_ERRORS = 2

_LEAF_KEYS = ["dimensions", "leaf"]
_MATCH_DTYPE = np.dtype(
    [
        ("query_row", "i8"),
        ("query_id", "i8"),
        ("score", "f8"),
        ("vec_id", "i8"),
        ("leaf", "i4"),
    ]
)
_MATCH_SCHEMA = "query_row long, query_id long, score double, vec_id long, leaf int"
_MATCHES_PER_BATCH = 512 * 1024

# Approximate limits on the number of elements in an intermediate matrix.
_VALUES_PER_BATCH = 2 * 1024 * 1024
_VALUES_PER_CELL = 8 * 1024 * 1024

# Maps (dimensions, leaf) to the range of cells that hold its vectors.
LeafCellMap = Mapping[tuple[int, int], range]


class VectorIndex(NamedTuple):
    """The tree, the materialized ``rows`` with their ``leaf``, and the row ``count`` of each of the ``leaves``.

    ``leaf_size`` is the target number of rows per leaf. Vectors whose dimensionality differs from the
    tree's all go to leaf 0, which queries of that dimensionality search exhaustively.
    """

    tree: KMeansTree
    rows: DataFrame
    leaves: DataFrame
    leaf_size: int


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the trial queries."""

    leaf_visits: int
    recall: float


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    sample_values: int = 2**24,
    seed: int = 0,
) -> VectorIndex:
    """Index every ``vec_id`` and ``embedding`` in a k-means tree with about sqrt(row count) leaves.

    The tree is fitted on vectors of the most common dimensionality: 32 per leaf, capped at
    ``sample_values`` elements in total. Rows are skipped if their id is null, or their vector is null,
    zero or has a null or non-finite component. Duplicate rows and ids are all indexed.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dimensions, count = valid_df.groupBy("dimensions").count().orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    num_leaves = max(
        1, min(math.isqrt(count), sample_values // dimensions // _SAMPLE_PER_LEAF)
    )
    common_dim_df = valid_df.filter(F.col("dimensions") == dimensions)
    sample = _to_embedding_matrix(
        bounded_sample(
            common_dim_df, count, num_leaves * _SAMPLE_PER_LEAF, _sample_hash(seed)
        ).toArrow(),
        dimensions,
    )
    tree = KMeansTree(sample, branching, max(1, len(sample) // num_leaves), seed)
    shared_tree = WorkerSingleton(embeddings.sparkSession, lambda: tree)

    def assign_leaves(batches: Batches) -> Batches:
        for batch in iter_vector_batches(batches):
            vectors = lists_to_matrix(batch["embedding"])
            leaf_ids = (
                shared_tree().leaves_of(vectors)
                if vectors.shape[1] == dimensions
                else np.zeros(len(vectors), np.int32)
            )
            yield batch.append_column("leaf", pa.array(leaf_ids))

    assigned_df = valid_df.mapInArrow(
        assign_leaves, struct_of(valid_df.schema, leaf=INT)
    )
    indexed_df = materialize_to_parquet(
        assigned_df.withColumn("row", F.monotonically_increasing_id())
    )
    return VectorIndex(
        tree,
        indexed_df,
        materialize_to_parquet(indexed_df.groupBy(*_LEAF_KEYS).count()),
        math.ceil(count / num_leaves),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame | Column,
    k: int = 10,
    recall: float = 0.95,
    trial_queries: int = 256,
    cell_size: int = 65_536,
) -> DataFrame:
    """Return the ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` is a DataFrame with the same schema as the indexed one, or a predicate on ``vec_id`` that
    selects indexed rows, in which case self-matches are excluded. The score is the exact distance in
    double precision, with ties broken by the smaller id. ``leaf_visits`` and ``trial_recall`` report the
    calibration on up to ``trial_queries`` queries. A task holds at most about ``cell_size`` rows at a
    time, fewer for high-dimensional vectors. This affects the execution plan but not the result.

    A query returns fewer than ``k`` rows only if no more have its dimensionality. Invalid queries return
    no rows, and duplicate queries are answered independently.
    """
    if isinstance(queries, Column):
        query_df = index.rows.filter(queries).drop("leaf")
    else:
        query_df = materialize_to_parquet(
            _filter_valid_embeddings(queries).withColumn(
                "row", -1 - F.monotonically_increasing_id()
            )
        )
    # Use k + 1 to allow for a self-match.
    index = _drop_excess_duplicates(index, k + 1)
    leaves = sorted(index.leaves.collect())
    leaf_sizes = {
        leaf: count
        for dimensions, leaf, count in leaves
        if dimensions == index.tree.dimensions
    }
    calibration = _calibrate(index, leaf_sizes, query_df, k, recall, trial_queries)

    rows_per_core = math.ceil(
        sum(count for *_, count in leaves)
        / query_df.sparkSession.sparkContext.defaultParallelism
    )
    leaf_cells = _assign_leaves_to_cells(leaves, min(cell_size, rows_per_core))
    probe_df = _route_queries_to_cells(
        query_df, index.tree, leaf_sizes, leaf_cells, calibration.leaf_visits, k + 1
    )

    def search_partition(batches: Batches) -> Batches:
        batch_pairs = (
            (batch, candidates)
            for candidates, probe_batches in iter_build_probe_groups(batches, "cell")
            for batch in probe_batches
        )
        return _local_top_k(
            (
                chunk
                for batch_pair in batch_pairs
                for chunk in _search_cell(*batch_pair, k)
            ),
            k,
        )

    partitioned_df = (
        _assign_rows_to_cells(index.rows, leaf_cells)
        .unionByName(probe_df, allowMissingColumns=True)
        .repartition("cell")
    )
    matches_df = partitioned_df.sortWithinPartitions(
        "cell", "is_visitor", "leaf"
    ).mapInArrow(search_partition, _MATCH_SCHEMA)
    return _rank_matches(matches_df, k).select(
        "query_id",
        "rank",
        "vec_id",
        "score",
        F.lit(calibration.leaf_visits).alias("leaf_visits"),
        F.lit(calibration.recall).alias("trial_recall"),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _sample_hash(seed: int | str) -> Column:
    return F.xxhash64(F.lit(seed), "vec_id", "embedding")


def _to_embedding_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _drop_excess_duplicates(index: VectorIndex, max_copies: int) -> VectorIndex:
    """Keep at most ``max_copies`` of each vector in a skewed leaf. Copies with larger ids would lose every tie-break."""
    skewed_leaves = [
        row.leaf
        for row in index.leaves.filter(
            F.col("count") > _LEAF_SKEW_FACTOR * index.leaf_size
        ).collect()
    ]
    if not skewed_leaves:
        return index
    is_skewed = F.col("leaf").isin(skewed_leaves)
    capped_df = top_per_group(
        index.rows.filter(is_skewed),
        ["leaf", "embedding"],
        ["vec_id", "row"],
        max_copies,
        "copy",
    )
    indexed_df = index.rows.filter(~is_skewed).union(
        materialize_to_parquet(capped_df.drop("copy"))
    )
    return index._replace(
        rows=indexed_df, leaves=indexed_df.groupBy(*_LEAF_KEYS).count()
    )


def _assign_leaves_to_cells(
    leaves: Sequence[tuple[int, int, int]], cell_size: int
) -> LeafCellMap:
    """Pack leaves into cells in order, which co-locates siblings. An oversized leaf spans several cells."""
    leaf_cells = {}
    num_cells = 0
    free_capacity = 0
    cell_dimensions = None
    for dimensions, leaf, count in leaves:
        capacity = max(1, min(cell_size, _VALUES_PER_CELL // dimensions))
        num_splits = math.ceil(count / capacity)
        if count > free_capacity or dimensions != cell_dimensions:
            num_cells = num_cells + num_splits
            free_capacity = capacity
            cell_dimensions = dimensions
        leaf_cells[dimensions, leaf], free_capacity = (
            range(num_cells - num_splits, num_cells),
            free_capacity - count,
        )
    return leaf_cells


def _assign_rows_to_cells(indexed_df: DataFrame, leaf_cells: LeafCellMap) -> DataFrame:
    """Assign each indexed row to one ``cell`` of its leaf by hashing its row id."""
    cell_ranges = [
        (*leaf_key, cells.start, len(cells)) for leaf_key, cells in leaf_cells.items()
    ]
    lookup_df = create_small_dataframe(
        indexed_df.sparkSession,
        cell_ranges,
        "dimensions int, leaf int, first_cell long, parts long",
    )
    cell = F.col("first_cell") + F.pmod(F.xxhash64("row"), F.col("parts"))
    return join_materialized_lookup(indexed_df, lookup_df, _LEAF_KEYS).select(
        *indexed_df.columns, cell.alias("cell"), F.lit(False).alias("is_visitor")
    )


def _route_queries_to_cells(
    query_df: DataFrame,
    tree: KMeansTree,
    leaf_sizes: Mapping[int, int],
    leaf_cells: LeafCellMap,
    min_leaves: int,
    min_rows: int,
) -> DataFrame:
    """Replicate each query to every ``cell`` it probes, listing the leaves to probe in that cell in ``tour``."""
    shared_state = WorkerSingleton(
        query_df.sparkSession, lambda: (tree, leaf_sizes, leaf_cells)
    )

    def group_probes_by_cell(query: np.ndarray) -> dict[int, list[int]]:
        worker_tree, worker_leaf_sizes, worker_leaf_cells = shared_state()
        probes_by_cell = defaultdict(list)
        for leaf in (
            _select_probe_leaves(
                worker_tree, worker_leaf_sizes, query, min_leaves, min_rows
            )
            if len(query) == worker_tree.dimensions
            else [0]
        ):
            for cell in worker_leaf_cells.get((len(query), leaf), ()):
                probes_by_cell[cell].append(leaf)
        return probes_by_cell

    def route_partition(batches: Batches) -> Batches:
        for batch in iter_vector_batches(batches):
            routes = []
            for query_index, query in enumerate(lists_to_matrix(batch["embedding"])):
                routes += [
                    (query_index, *cell_probes)
                    for cell_probes in group_probes_by_cell(query).items()
                ]
                if routes and (
                    len(routes) * len(query) >= _VALUES_PER_BATCH
                    or query_index == len(batch) - 1
                ):
                    query_indices, cell_ids, probe_lists = map(list, zip(*routes))
                    routed_batch = batch.take(query_indices).append_column(
                        "cell", pa.array(cell_ids, pa.int64())
                    )
                    yield routed_batch.append_column(
                        "tour", pa.array(probe_lists, pa.list_(pa.int32()))
                    )
                    routes = []

    routed_df = query_df.mapInArrow(
        route_partition, struct_of(query_df.schema, cell=LONG, tour=ArrayType(INT))
    )
    return routed_df.withColumn("is_visitor", F.lit(True))


def _calibrate(
    index: VectorIndex,
    leaf_sizes: Mapping[int, int],
    query_df: DataFrame,
    k: int,
    target_recall: float,
    trial_queries: int,
) -> Calibration:
    """Brute-force a sample of queries, then raise the probe count until recall's lower bound meets ``target_recall``."""
    has_tree_dimensions = F.col("dimensions") == index.tree.dimensions
    query_df = query_df.filter(has_tree_dimensions)
    sample = (
        bounded_sample(query_df, query_df.count(), trial_queries, _sample_hash("trial"))
        .toArrow()
        .combine_chunks()
    )
    shared_queries = WorkerSingleton(query_df.sparkSession, lambda: sample.to_batches())

    def brute_force_search(batches: Batches) -> Batches:
        match_chunks = (
            chunk
            for candidates in filter(len, batches)
            for batch in shared_queries()
            for chunk in _find_exact_matches(batch, candidates, k)
        )
        return _local_top_k(match_chunks, k)

    ground_truth_df = _rank_matches(
        index.rows.filter(has_tree_dimensions).mapInArrow(
            brute_force_search, _MATCH_SCHEMA
        ),
        k,
    )
    true_leaves = (
        dict(ground_truth_df.groupBy("query_row").agg(F.collect_list("leaf")).collect())
        if len(sample)
        else {}
    )
    true_leaf_ranks = []
    for row_id, query in zip(
        sample["row"].to_pylist(), _to_embedding_matrix(sample, index.tree.dimensions)
    ):
        if row_id in true_leaves:
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    _select_probe_leaves(
                        index.tree, leaf_sizes, query, len(leaf_sizes), 0
                    ),
                    1,
                )
            }
            true_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[row_id]])
            )

    num_probes = 1
    while true_leaf_ranks and num_probes < len(leaf_sizes):
        recalls = np.array([(ranks <= num_probes).mean() for ranks in true_leaf_ranks])
        if (
            recalls.mean() - _STANDARD_ERRORS * recalls.std() / math.sqrt(len(recalls))
            >= target_recall
        ):
            return Calibration(num_probes, float(recalls.mean()))
        num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
    return Calibration(len(leaf_sizes), 1.0)


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: Mapping[int, int],
    query: np.ndarray,
    min_leaves: int,
    min_rows: int,
) -> list[int]:
    """Select non-empty leaves in best-bin-first order until both ``min_leaves`` and ``min_rows`` are reached."""
    probe_leaves = []
    for leaf in filter(leaf_sizes.get, tree.best_bins(query)):
        probe_leaves.append(leaf)
        min_rows -= leaf_sizes[leaf]
        if len(probe_leaves) >= min_leaves and min_rows <= 0:
            break
    return probe_leaves


def _search_cell(
    probe_batch: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[np.ndarray]:
    """Compare each leaf's candidates with the queries that probe it. ``candidates`` must be sorted by leaf."""
    probe_leaves = probe_batch["tour"].flatten().to_numpy()
    candidate_leaves = candidates["leaf"].to_numpy()
    order = np.argsort(probe_leaves)
    probe_leaves = probe_leaves[order]
    query_indices = pc.list_parent_indices(probe_batch["tour"]).to_numpy()[order]
    queries = probe_batch.select(["row", "vec_id", "embedding"])
    sq_radius = np.full(len(probe_batch), np.inf)
    for start, stop in pairwise(find_run_offsets(candidate_leaves)):
        probe_start, probe_stop = np.searchsorted(
            probe_leaves, [candidate_leaves[start], candidate_leaves[start] + 1]
        )
        if probe_start < probe_stop:
            indices = query_indices[probe_start:probe_stop]
            sq_radius[indices] = yield from _find_exact_matches(
                queries.take(indices), candidates[start:stop], k, sq_radius[indices]
            )


def _find_exact_matches(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    k: int,
    sq_radius: np.ndarray | float = np.inf,
) -> Generator[np.ndarray, None, np.ndarray]:
    """Yield a superset of each query's ``k`` nearest candidates, with exact distances.

    A matrix product gives all distances up to a rounding error. Only pairs that could be in the top k
    within that error, ties included, are recomputed from element-wise differences. ``sq_radius`` is a
    squared distance within which a query is known to have enough matches. The tightened bound is returned.
    """
    query_vectors, candidate_vectors = (
        lists_to_matrix(batch["embedding"]).astype(np.float64)
        for batch in (queries, candidates)
    )
    query_rows = queries["row"].to_numpy()
    candidate_rows = candidates["row"].to_numpy()
    candidate_sq_norms = np.square(candidate_vectors).sum(axis=1)
    relative_error = 4 * (candidate_vectors.shape[1] + 2) * np.finfo(np.float64).eps
    sq_radius = np.full(len(query_vectors), sq_radius)
    for indices in np.array_split(
        np.arange(len(query_vectors)),
        math.ceil(len(query_vectors) * len(candidate_vectors) / _VALUES_PER_BATCH),
    ):
        sq_norm_sums = (
            np.square(query_vectors[indices]).sum(axis=1, keepdims=True)
            + candidate_sq_norms
        )
        approx_sq_distances = (
            sq_norm_sums - 2 * query_vectors[indices] @ candidate_vectors.T
        )
        error = sq_norm_sums * relative_error
        # Use the (k + 1)th distance to allow for a self-match.
        if len(candidate_vectors) > k:
            sq_radius[indices] = np.minimum(
                sq_radius[indices],
                np.partition(approx_sq_distances + error, k, axis=1)[:, k],
            )
        is_too_far = approx_sq_distances - error > sq_radius[indices, None]
        pairs = np.argwhere(~is_too_far & (query_rows[indices, None] != candidate_rows))
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * candidate_vectors.shape[1] // _VALUES_PER_BATCH
        ):
            left, right = indices[chunk[:, 0]], chunk[:, 1]
            matches = np.empty(len(chunk), _MATCH_DTYPE)
            matches["query_row"], matches["query_id"] = (
                query_rows[left],
                queries["vec_id"].to_numpy()[left],
            )
            matches["vec_id"], matches["leaf"] = (
                candidates[name].to_numpy()[right] for name in ("vec_id", "leaf")
            )
            matches["score"] = np.sqrt(
                np.square(query_vectors[left] - candidate_vectors[right]).sum(axis=1)
            )
            yield matches
    return sq_radius


def _local_top_k(match_chunks: Iterator[np.ndarray], k: int) -> Batches:
    """Reduce a task's matches to the top ``k`` per query before the shuffle, one bounded batch at a time."""
    for matches in coalesce_arrays(match_chunks, _MATCHES_PER_BATCH):
        matches = matches[
            np.lexsort([matches[name] for name in ("vec_id", "score", "query_row")])
        ]
        offsets = find_run_offsets(matches["query_row"])
        top_k = matches[
            np.arange(len(matches)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
        yield pa.record_batch({name: top_k[name].copy() for name in _MATCH_DTYPE.names})


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches_df, ["query_row"], ["score", "vec_id"], k, "rank")
