"""Connected components and PageRank over edge lists with the columns ``source`` and ``target``.

Every iteration is materialized to shared storage, so query plans stay small and a lost executor costs
one step at most. Every join spreads skewed keys (high-degree nodes or giant components) over several tasks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.lookups import make_lookup_joiner
from edgetally.operators.materialize import (
    Size,
    broadcast_if_small,
    checkpointed,
    measure,
    materialize_to_parquet,
)
from edgetally.schemas import LONG, struct_of

# A task processes its edges this many Arrow batches at a time, a million edges by default.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with ``component``, a representative node of its component.

    Each iteration partitions the edges evenly, including those of high-degree nodes. Every node is mapped
    to the lowest-hash node that any task finds it connected to, and the graph is contracted to those
    representatives. Reseeding the hash each time shrinks any graph by a constant factor, so even a long
    chain takes O(log n) iterations (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    while True:
        roots = checkpointed(
            _local_component_roots(_undirected(edges), seed=len(mappings))
        )
        if roots.isEmpty():
            break
        mapping = materialize_to_parquet(
            roots.groupBy("node").agg(F.min_by("root", "root_hash").alias("leader"))
        )
        mappings.append(mapping)
        size = measure(mapping)
        star_edges = roots.select("node", "root").toDF("source", "target")
        edges = _relabel_nodes(
            _relabel_nodes(star_edges, "source", mapping, size), "target", mapping, size
        )

    labels = (
        mappings.pop()
        if mappings
        else roots.select("node", F.col("root").alias("leader"))
    )
    for mapping in reversed(mappings):
        labels = materialize_to_parquet(
            _relabel_nodes(mapping, "leader", labels, measure(labels))
        )
    return labels.select("node", F.col("leader").alias("component"))


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score``, ``weight_in`` and ``weight_out`` of each ``node``. Edges need a ``weight``.

    Scores start out uniform and always sum to 1. A node distributes its score in proportion to the
    weights of its outgoing edges, and a dangling node distributes it evenly to all nodes. Nodes are
    assigned numeric ids first, so the iterations shuffle integers instead of names.
    """
    edges = checkpointed(edges)
    nodes = checkpointed(
        _node_weights(edges).withColumn("number", F.monotonically_increasing_id())
    )
    size = measure(nodes)
    if not size.rows:
        return nodes.drop("number").withColumn("score", F.lit(0.0))

    links = materialize_to_parquet(_transition_probabilities(edges, nodes, size))
    scores_size = Size.of_numbers(size.rows, columns=2)
    join_links = make_lookup_joiner(links, ["source"], scores_size)
    scores = nodes.select("number", F.lit(1 / size.rows).alias("score"))
    for _ in range(iterations):
        contributions = checkpointed(
            join_links(scores.withColumnRenamed("number", "source"))
            .groupBy(F.col("target").alias("number"))
            .agg((damping * F.sum(F.col("share") * F.col("score"))).alias("score"))
        )
        residual_mass = 1 - contributions.agg(F.sum("score")).first()[0]
        scores = contributions.withColumn(
            "score", F.col("score") + residual_mass / size.rows
        )
    return nodes.join(broadcast_if_small(scores, scores_size), "number").drop("number")


def _undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loops = edges.filter(F.col("source") != F.col("target"))
    return non_loops.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _local_component_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with the ``root`` and ``root_hash`` of its component within each chunk of a partition."""

    # Nested so that it is serialized with the task and executors do not need the library installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            endpoints = pa.concat_arrays(
                [batch["ends"].flatten() for batch in chunk]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch["hashes"].flatten() for batch in chunk]
            )
            hash_order = np.argsort(hashes)
            pairs = np.argsort(hash_order)[endpoints.indices].reshape(-1, 2)
            parent = np.arange(len(hashes))
            while len(pairs):
                np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(parent),
                    "root_hash": hashes[hash_order][parent],
                }
            )

    node_type = edges.schema["source"].dataType
    hashes = [F.xxhash64(endpoint, F.lit(str(seed))) for endpoint in edges.columns]
    return edges.select(
        F.array(*edges.columns).alias("ends"), F.array(*hashes).alias("hashes")
    ).mapInArrow(find_roots, struct_of(node=node_type, root=node_type, root_hash=LONG))


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, size: Size
) -> DataFrame:
    """Replace each node in ``column`` with its ``leader``, if it has one. ``size`` is the size of ``mapping``."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("replacement")
    )
    joined = make_lookup_joiner(rows, [column], size, "left")(lookup)
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(F.col("weight") * F.col("is_target")).alias("weight_in"),
        F.sum(F.col("weight") * (1 - F.col("is_target"))).alias("weight_out"),
    )


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, size: Size
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` id to each of its ``target`` ids."""
    source_ids = nodes.select(
        F.col("node").alias("source"), F.col("number").alias("sender"), "weight_out"
    )
    target_ids = nodes.select(
        F.col("node").alias("target"), F.col("number").alias("receiver")
    )
    edges_with_source_ids = make_lookup_joiner(edges, ["source"], size)(source_ids)
    edges_with_ids = make_lookup_joiner(edges_with_source_ids, ["target"], size)(
        target_ids
    )
    transitions = edges_with_ids.select(
        "sender", "receiver", F.col("weight") / F.col("weight_out")
    )
    # A zero-weight self-loop keeps a node without incoming edges in every iteration's result.
    self_loops = nodes.filter(F.col("weight_in") == 0).select(
        "number", "number", F.lit(0.0)
    )
    return transitions.union(self_loops).toDF("source", "target", "share")
