"""Near-duplicate text detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are deduplicated first, so a group of duplicates costs the same as one text. A vantage-point
tree assigns each distinct fingerprint to a home shard, and routes it as a query to the other shards whose
boundary is within the search radius. Each shard answers its queries from a local tree.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    coalesce_arrays,
    concat_ranges,
)
from edgetally.llm.groups import merge_roots, with_components
from edgetally.llm.samples import bounded_sample
from edgetally.llm.tasks import (
    Batches,
    WorkerSingleton,
    map_texts,
    iter_build_probe_groups,
)
from edgetally.llm.vantage_tree import VantageTree
from edgetally.llm.words import split_words
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import materialize_to_parquet

SHARD_SIZE = 8192

# Per-shard and maximum total sample sizes for fitting the shard boundaries. Once the sample is
# capped, the shards grow instead: ten billion fingerprints give 10 MB per shard.
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 2**18

_SHINGLE_SEED = 42
_LEAF_SIZE = 128
_PAIRS_PER_BATCH = 1024 * 1024

Pairs = Iterator[np.ndarray]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` and the 64-bit SimHash of its full ``text`` as ``fingerprint``.

    A shingle is ``shingle_words`` consecutive words (or all words if there are fewer), ASCII-lowercased
    and joined by spaces. A bit is set if it is set in the XXH64 hash of more than half of the shingles,
    duplicates included. A text that is null or has no words gets fingerprint 0.
    """
    return map_texts(
        docs,
        lambda texts: {"fingerprint": _simhash(texts, shingle_words)},
        "fingerprint long",
        keep_cols,
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_bits: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return one row per pair of distinct ``fingerprint`` values within Hamming distance ``max_bits``.

    In each row, ``source`` is less than ``target``. ``shard_size`` affects the execution plan but not the result.
    """
    distinct_df = materialize_to_parquet(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    return _search_pairs(distinct_df, max_bits, shard_size, only_spanning=False)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows are linked if their fingerprints are within Hamming distance ``max_bits``. Texts without words
    are linked like any other. Rows with a null or duplicate id are each clustered by their own text, and
    a cluster with only null ids has a null ``component_id``.
    """
    clusters_df = _assign_components(
        compute_fingerprints(docs, shingle_words), max_bits, shard_size
    )
    return clusters_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``cluster_by_simhash``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text,
    and arbitrarily if both are equal.
    """
    join_keys = ["id_hash", "text_hash"]
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = compute_fingerprints(
        keyed_df.select("row.doc_id", "row.text", *join_keys),
        shingle_words,
        ["doc_id", *join_keys],
    )
    representatives_df = (
        _assign_components(fingerprints_df, max_bits, shard_size)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component")
        .agg(*[F.min(key).alias(key) for key in join_keys])
    )
    # Deduplicate on the join keys, so duplicates are dropped before the texts' only shuffle and the join reuses it.
    return (
        keyed_df.dropDuplicates(join_keys)
        .join(representatives_df, join_keys)
        .select("row.*")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = get_byte_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    widths = np.minimum(np.diff(words.bounds), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(words.bounds) - widths + 1, 0)
    first_word_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_word_indices]
    ends = word_offsets[first_word_indices + np.repeat(widths, shingle_counts)] - 1

    data = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    digests = (
        hash_fn(data[start:end], _SHINGLE_SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8).T.copy()
    )

    has_words = shingle_counts > 0
    text_starts = lengths_to_offsets(shingle_counts)[:-1][has_words]
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for bit in range(64):
        bit_counts[has_words, bit] = np.add.reduceat(
            hash_bytes[bit // 8] >> bit % 8 & 1, text_starts, dtype=np.int32
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _assign_components(
    fingerprints_df: DataFrame, max_bits: int, shard_size: int
) -> DataFrame:
    """Add ``component`` and ``component_id``. Only duplicate or linked fingerprints need a lookup entry."""
    fingerprints_df = materialize_to_parquet(fingerprints_df)
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    edges_df = _search_pairs(
        distinct_df.select("fingerprint"), max_bits, shard_size, only_spanning=True
    )
    components_df = (
        with_components(distinct_df.withColumn("node", F.col("fingerprint")), edges_df)
        .filter((F.col("rows") > 1) | F.col("is_linked"))
        .select("fingerprint", "component", "component_id")
    )
    return join_lookup(
        fingerprints_df, components_df, ["fingerprint"], "left"
    ).withColumns(
        {
            "component": F.coalesce("component", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def _search_pairs(
    distinct_df: DataFrame, max_bits: int, shard_size: int, only_spanning: bool
) -> DataFrame:
    """Return the near-duplicate pairs among materialized, distinct fingerprints.

    With ``only_spanning``, return a reduced edge set with the same connected components.
    """
    count = distinct_df.count()
    sample_size = min(
        math.ceil(count * _SAMPLE_PER_SHARD / shard_size), _MAX_SAMPLE_SIZE
    )
    sample = bounded_sample(
        distinct_df, count, sample_size, F.xxhash64("fingerprint")
    ).toArrow()
    tree = VantageTree(_fingerprints_as_uint64(sample), _SAMPLE_PER_SHARD)
    shared_tree = WorkerSingleton(distinct_df.sparkSession, lambda: tree)

    def route_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield _route_to_shards(
                shared_tree(), _fingerprints_as_uint64(batch), max_bits
            )

    def search_shards(batches: Batches) -> Pairs:
        for build_batch, probe_batches in iter_build_probe_groups(batches, "shard"):
            candidates = _fingerprints_as_uint64(build_batch)
            index = VantageTree(candidates, _LEAF_SIZE)
            for batch in probe_batches:
                yield from _search_shard(
                    index,
                    candidates,
                    _fingerprints_as_uint64(batch),
                    np.asarray(batch["is_at_home"]),
                    max_bits,
                )

    def emit_edges(batches: Batches) -> Batches:
        for pairs in coalesce_arrays(search_shards(batches), _PAIRS_PER_BATCH):
            edges = (_spanning_edges(pairs) if only_spanning else pairs).view(np.int64)
            yield pa.record_batch(
                {"source": edges.min(axis=1), "target": edges.max(axis=1)}
            )

    routed_df = distinct_df.mapInArrow(
        route_partition,
        "shard long, fingerprint long, is_at_home boolean, is_visitor boolean",
    )
    partitioned_df = routed_df.repartition("shard").sortWithinPartitions(
        "shard", "is_visitor"
    )
    return partitioned_df.mapInArrow(emit_edges, "source long, target long")


def _route_to_shards(
    shard_tree: VantageTree, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Assign each fingerprint to its home shard, and route it as a query there and to later shards within ``max_bits``.

    Neighbours in earlier shards query its home shard instead, so every pair is found in exactly one shard.
    """
    home_shards = np.empty(len(fingerprints), np.int64)
    for shard, indices in shard_tree.reach(fingerprints, 0):
        home_shards[indices] = shard
    probes_by_shard = {
        shard: indices[home_shards[indices] <= shard]
        for shard, indices in shard_tree.reach(fingerprints, max_bits)
    }
    indices = np.concatenate([np.arange(len(fingerprints)), *probes_by_shard.values()])
    target_shards = np.concatenate(
        [
            home_shards,
            np.repeat(list(probes_by_shard), list(map(len, probes_by_shard.values()))),
        ]
    )
    return pa.record_batch(
        {
            "shard": target_shards,
            "fingerprint": fingerprints[indices].view(np.int64),
            "is_at_home": target_shards == home_shards[indices],
            "is_visitor": np.arange(len(indices)) >= len(fingerprints),
        }
    )


def _search_shard(
    index: VantageTree,
    candidates: np.ndarray,
    queries: np.ndarray,
    is_home_shard: np.ndarray,
    max_bits: int,
) -> Pairs:
    """Yield the pairs of a shard's ``candidates`` and ``queries`` within Hamming distance ``max_bits``, leaf by leaf."""
    for leaf, query_indices in index.reach(queries, max_bits):
        leaf_candidates = candidates[index.leaves[leaf]]
        leaf_queries = queries[query_indices]
        left, right = np.nonzero(
            np.bitwise_count(leaf_candidates[:, None] ^ leaf_queries) <= max_bits
        )
        is_unique_pair = ~is_home_shard[query_indices[right]] | (
            leaf_candidates[left] < leaf_queries[right]
        )
        if is_unique_pair.any():
            yield np.column_stack([leaf_candidates[left], leaf_queries[right]])[
                is_unique_pair
            ]


def _spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Return at most one edge per fingerprint, preserving the connected components."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    roots = nodes[merge_roots(np.arange(len(nodes)), endpoints[0::2], endpoints[1::2])]
    return np.column_stack([nodes, roots])[nodes != roots]


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
