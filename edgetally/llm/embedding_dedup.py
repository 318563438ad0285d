"""Detect near-duplicate embeddings, using binary codes to select candidate pairs for exact cosine similarity.

1. Deduplicate identical vectors and quantize each distinct vector as described in ``rotated_codes``.
2. Bucket vectors by label and LSH band value, and merge the overlapping buckets of each dense cluster.
   Split large buckets into blocks and treat each pair of blocks as a separate tile, so a task
   processes at most two blocks of a bucket at a time.
3. Prune pairs within each tile using similarity estimates and confidence bounds. This shuffles only the codes.
4. Fetch the full vectors for the remaining candidates and compute their exact cosine similarity.

Pairs are never shuffled. Each task emits only a link count and one connected vector per vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgetally.llm.arrays import (
    binary_array,
    get_byte_buffers,
    list_array,
    lists_to_matrix,
    find_run_offsets,
)
from edgetally.llm.groups import merge_roots, with_components
from edgetally.llm.rotated_codes import QuantizedVectors, Quantizer, rescale_vectors
from edgetally.llm.tasks import Batches, split_batches_by_key, align_batches_to_groups
from edgetally.llm.vectors import is_valid_vector, iter_vector_batches
from edgetally.operators.graphs import connected_components
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import materialize_to_parquet

_CONTENT_KEYS = ["content_hash", "second_hash"]
_BUCKET_KEYS = ["dimensions", "label", "band", "band_value"]
_TILE_KEYS = [*_BUCKET_KEYS, "first_block", "second_block"]
_TILE_SORT_KEYS = [*_TILE_KEYS, "block", "node", "crowd"]

# Bits per band beyond those needed to index a label's vectors, so that unrelated vectors rarely collide.
_EXTRA_BAND_BITS = 4
_MAX_BAND_BITS = 31
_MAX_BANDS = 128

_ROWS_PER_BATCH = 128


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-6,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``threshold``.

    Return each row's ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (smallest id in its
    connected component) and ``kept`` (whether it has that id). Pairs below the threshold are never linked.
    The false negative rate at the threshold is about ``miss_probability``, regardless of table size.

    A row is never linked if its label is null, or its vector is null, zero or has a null or non-finite
    component. Vectors of different dimensions are never linked. Rows with null or duplicate ids
    are treated like any other row, so duplicate rows link to each other.
    """
    is_valid = F.col("label").isNotNull() & is_valid_vector("embedding")
    hashes = [
        F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding")).alias(name)
        for name in _CONTENT_KEYS
    ]
    hashed_df = embeddings.select("vec_id", "label", "embedding", *hashes)
    distinct_df = materialize_to_parquet(
        hashed_df.dropna(subset=_CONTENT_KEYS[0])
        .groupBy(*_CONTENT_KEYS, "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    )
    quantizer = _build_quantizer(distinct_df, threshold, miss_probability, seed)
    codes = materialize_to_parquet(_quantize_embeddings(distinct_df, quantizer))
    edges = materialize_to_parquet(
        _find_similarity_edges(distinct_df, codes, quantizer, block_size)
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    duplicate_groups = (
        with_components(
            distinct_df.drop("embedding"),
            edges.select("node", "root").toDF("source", "target"),
        )
        .filter((F.col("copies") > 1) | F.col("is_linked"))
        .join(link_counts, "node", "left")
        .select(
            *_CONTENT_KEYS,
            "component_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        hashed_df.select("vec_id", *_CONTENT_KEYS),
        duplicate_groups,
        _CONTENT_KEYS,
        "left",
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _build_quantizer(
    distinct_df: DataFrame, threshold: float, miss_probability: float, seed: int
) -> Quantizer:
    """Build a quantizer with bands sized for the largest label, narrowed if a low threshold would need too many."""
    max_label_count = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    max_bits = min(
        math.ceil(math.log2(max_label_count)) + _EXTRA_BAND_BITS, _MAX_BAND_BITS
    )
    candidates = [
        Quantizer(threshold, miss_probability, bits, seed)
        for bits in range(max_bits, 0, -1)
    ]
    return next(
        (candidate for candidate in candidates if candidate.bands <= _MAX_BANDS),
        candidates[-1],
    )


def _quantize_embeddings(distinct_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Return each node's binary code, correction factor, scalar-quantized vector and band values."""
    passthrough_cols = ["node", "dimensions", "label"]

    def encode(batches: Batches) -> Batches:
        for batch in iter_vector_batches(batches):
            vectors, norms = rescale_vectors(lists_to_matrix(batch["embedding"]))
            codes = quantizer.encode(vectors / norms[:, None])
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    "signs": binary_array(
                        codes.signs.ravel(), row_offsets * codes.signs.shape[1]
                    ),
                    "factor": codes.factor,
                    "rounded": binary_array(
                        codes.rounded.ravel(), row_offsets * codes.rounded.shape[1]
                    ),
                    "step": codes.step,
                    "band_values": list_array(
                        quantizer.band_values(codes).ravel(),
                        row_offsets * quantizer.bands,
                    ),
                }
            )

    code_schema = StructType.fromDDL(
        "signs binary, factor double, rounded binary, step double, band_values array<int>"
    )
    schema = StructType(
        distinct_df.select(passthrough_cols).schema.fields + code_schema.fields
    )
    return distinct_df.select(*passthrough_cols, "embedding").mapInArrow(encode, schema)


def _assign_buckets(codes: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``node`` and non-singleton bucket, with the node's ``crowd`` and the bucket's ``count``.

    A dense cluster (``crowd``) replaces its large buckets with a single bucket in band -1. Nodes outside
    any dense cluster use their own id as ``crowd``.
    """
    members = codes.select(
        "node",
        "dimensions",
        "label",
        F.posexplode("band_values").alias("band", "band_value"),
    )
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("count"), F.min("node").alias("leader")
    )
    members = materialize_to_parquet(
        join_lookup(members, buckets.filter(F.col("count") > 1), _BUCKET_KEYS)
    )

    is_large = F.col("count") > block_size
    clusters = materialize_to_parquet(_crowds(members.filter(is_large)))
    unmerged_df = members.join(clusters.select("node", "crowd"), "node", "left").filter(
        ~is_large | F.isnull("crowd")
    )
    merged_df = clusters.withColumns({"band": F.lit(-1), "band_value": F.col("crowd")})
    return (
        unmerged_df.drop("leader")
        .withColumn("crowd", F.coalesce("crowd", "node"))
        .unionByName(merged_df)
    )


def _crowds(members: DataFrame) -> DataFrame:
    """Group the nodes of overlapping large buckets into dense clusters (``crowd``) where this reduces comparisons.

    Near duplicates collide in most bands and would otherwise be shuffled and compared once per band.
    """
    components = connected_components(
        members.select("node", "leader").toDF("source", "target")
    )
    nodes = members.groupBy("node", "dimensions", "label").agg(
        F.sum("count").alias("meetings")
    )
    nodes = materialize_to_parquet(nodes.join(components.toDF("node", "crowd"), "node"))
    cluster_stats = nodes.groupBy("crowd").agg(
        F.count("*").alias("count"), F.avg("meetings").alias("meetings")
    )
    dense_clusters = cluster_stats.filter(F.col("count") < F.col("meetings")).drop(
        "meetings"
    )
    return join_lookup(nodes.drop("meetings"), dense_clusters, ["crowd"])


def _find_similarity_edges(
    vectors_df: DataFrame, codes: DataFrame, quantizer: Quantizer, block_size: int
) -> DataFrame:
    """Return linked nodes with a connected ``root`` and partial ``links`` counts that sum to each node's total."""
    num_blocks = F.ceil(F.col("count") / block_size)
    payload = codes.select("node", *QuantizedVectors._fields)
    tiles_df = (
        _assign_buckets(codes, block_size)
        .join(payload, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("first_block", F.least("block", "other_block"))
        .withColumn("second_block", F.greatest("block", "other_block"))
        .select(*_TILE_SORT_KEYS, *QuantizedVectors._fields)
    )

    def filter_candidates(batches: Batches) -> Batches:
        for tiles in split_batches_by_key(
            align_batches_to_groups(batches, "tile"), "dimensions"
        ):
            is_candidate = np.zeros(len(tiles), bool)
            for left, right, _ in _iter_candidate_pairs(tiles, quantizer):
                is_candidate[left] = is_candidate[right] = True
            yield tiles.select(_TILE_SORT_KEYS).filter(is_candidate)

    def verify_candidates(batches: Batches) -> Batches:
        for tiles in split_batches_by_key(
            align_batches_to_groups(batches, "tile"), "dimensions"
        ):
            yield _compute_exact_edges(tiles, quantizer)

    candidates = _partition_by_tile(tiles_df).mapInArrow(
        filter_candidates, tiles_df.select(_TILE_SORT_KEYS).schema
    )
    enriched_df = candidates.join(payload, "node").join(
        vectors_df.select("node", "copies", "embedding"), "node"
    )
    return _partition_by_tile(enriched_df).mapInArrow(
        verify_candidates, "node long, links long, root long"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return (
        df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_SORT_KEYS)
        .withColumn("tile", F.xxhash64(*_TILE_KEYS))
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, quantizer: Quantizer
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield left row indices, right row indices and a boolean matrix of the pairs that survive code-based pruning.

    Each pair is counted once: in its shared dense cluster, if any, or otherwise in its first matching band.
    """
    signs, rounded = (
        get_byte_buffers(tiles[name])[0].reshape(len(tiles), -1)
        for name in ("signs", "rounded")
    )
    codes = QuantizedVectors(
        signs,
        tiles["factor"].to_numpy(),
        rounded.view(np.int8),
        tiles["step"].to_numpy(),
    )
    estimators = quantizer.estimators(codes)
    band_values = np.array([tiles["crowd"].to_numpy(), *quantizer.band_values(codes).T])
    prior_band_values = np.where(
        np.arange(-1, quantizer.bands)[:, None] < tiles["band"].to_numpy(),
        band_values,
        -1,
    )

    # Pair each row with later rows in its tile: all of them in a single-block tile, otherwise only the other block's.
    rows = np.arange(len(tiles))
    tile_ids = tiles["tile"].to_numpy()
    has_one_block = tiles["first_block"].to_numpy() == tiles["second_block"].to_numpy()
    starts = np.where(
        has_one_block, rows + 1, _run_ends(tile_ids, tiles["block"].to_numpy())
    )
    ends = _run_ends(tile_ids)
    for batch_start in range(0, len(tiles), _ROWS_PER_BATCH):
        left = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        right = slice(starts[left].min(), ends[left].max())
        is_candidate = (rows[right] >= starts[left, None]) & (
            rows[right] < ends[left, None]
        )
        is_candidate &= quantizer.may_reach_threshold(codes, estimators, left, right)
        for left_values, right_values in zip(
            prior_band_values[:, left, None], band_values[:, right]
        ):
            if not is_candidate.any():
                break
            is_candidate &= left_values != right_values
        if is_candidate.any():
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            yield rows[left][left_mask], rows[right][right_mask], is_candidate[
                left_mask
            ][:, right_mask]


def _compute_exact_edges(tiles: pa.RecordBatch, quantizer: Quantizer) -> pa.RecordBatch:
    vectors, norms = rescale_vectors(lists_to_matrix(tiles["embedding"]))
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for left, right, is_candidate in _iter_candidate_pairs(tiles, quantizer):
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        is_linked = is_candidate & (similarities >= quantizer.threshold)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        left_indices, right_indices = np.nonzero(
            is_linked & (roots[left, None] != roots[right])
        )
        roots = merge_roots(roots, left[left_indices], right[right_indices])
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    bounds = find_run_offsets(*keys)
    return np.repeat(bounds[1:], np.diff(bounds))
