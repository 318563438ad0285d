"""Allocate a word budget across any number of sources, and route each pattern's words to those sources.

Sources that share documents, directly or transitively, form a connected component (the ``web`` column).
No words flow between components, so they are partitioned across tasks and solved as described in ``quotas``.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.quotas import solve_min_cost_flow
from edgetally.llm.tasks import Batches, create_small_dataframe, align_batches_to_groups
from edgetally.operators.graphs import connected_components
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.ordered import with_prefix_sums

Weights = Mapping[str | None, float] | Column


def source_key() -> Column:
    """Encode ``source`` as a single-source pattern, for use as a null-safe join key."""
    return F.to_json(F.array("source")).alias("key")


def with_targets(
    sources: DataFrame, weights: Weights, budget: float, most_passes: int
) -> DataFrame:
    """Add a zero-based ``position`` (code point order, nulls last) and a ``target`` to each ``source``.

    The budget is allocated by weight. Each target is capped at ``most_passes`` times ``source_size``,
    and the excess is redistributed among the other sources until none exceeds its cap.
    """
    weighted = materialize_to_parquet(_with_weight(_with_position(sources), weights))
    cap = most_passes * F.col("source_size")
    weight = F.col("weight")
    allocation = F.lit(0.0)
    prev_capped_count = -1
    while True:
        is_capped = cap <= allocation
        aggregates = (
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_words, remaining_weight = (
            weighted.filter(weight > 0).agg(*aggregates).first()
        )
        if capped_count <= prev_capped_count or not remaining_weight:
            return weighted.select(
                "source",
                "position",
                "source_size",
                F.least(cap, allocation).alias("target"),
            )
        prev_capped_count = capped_count
        allocation = float(budget - capped_words) * weight / remaining_weight


def compute_routes(
    patterns: DataFrame, targets: DataFrame, costs: Sequence[float], max_patterns: int
) -> DataFrame:
    """Return how many of the ``words`` in each ``pattern`` are ``routed`` to the source at each ``position``.

    Each connected component must fit in one task's memory, so a component with more than ``max_patterns``
    patterns raises ``ValueError`` instead of being split.
    """
    members = patterns.withColumn(
        "source", F.explode(F.from_json("pattern", "array<string>"))
    )
    quotas = targets.select(
        source_key(), "position", F.bround("target").cast("long").alias("quota")
    )
    arcs = materialize_to_parquet(
        join_materialized_lookup(
            members.withColumn("key", source_key()), quotas, ["key"]
        )
        .groupBy("pattern", "words")
        .agg(
            F.min("position").alias("node"),
            F.sort_array(F.collect_list(F.struct("position", "quota"))).alias("to"),
        )
    )
    overlap_edges = arcs.select(
        F.col("node").alias("source"), F.explode("to.position").alias("target")
    )
    component_arcs = join_materialized_lookup(
        arcs, connected_components(overlap_edges), ["node"], "left"
    )
    component_arcs = component_arcs.select(
        F.coalesce("component", "node").alias("web"),
        "pattern",
        "words",
        "to.position",
        "to.quota",
    )
    if (
        not component_arcs.groupBy("web")
        .count()
        .filter(F.col("count") > max_patterns)
        .isEmpty()
    ):
        raise ValueError(
            f"some sources overlap each other in more than {max_patterns} different ways"
        )

    def solve_partition(batches: Batches) -> Batches:
        return (
            _solve_components(batch, costs)
            for batch in align_batches_to_groups(batches, "web")
        )

    by_component = component_arcs.repartition("web").sortWithinPartitions(
        "web", "pattern"
    )
    return materialize_to_parquet(
        by_component.mapInArrow(
            solve_partition, "pattern string, position long, routed long"
        )
    )


def _with_position(sources: DataFrame) -> DataFrame:
    """Assign each source a global index by range partitioning. Only the partition counts go to a single task."""
    sort_keys = ["is_null", "source"]
    partitioned = sources.withColumn("is_null", F.isnull("source")).repartitionByRange(
        *sort_keys
    )
    partitioned = materialize_to_parquet(
        partitioned.withColumns({"range": F.spark_partition_id(), "sources": F.lit(1)})
    )
    indexed = with_prefix_sums(partitioned, [], ["range"], sort_keys, ["sources"])
    return indexed.select(
        "source", "source_size", F.col("sources_before").alias("position")
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, Column):
        weight_lookup = create_small_dataframe(
            sources.sparkSession, list(weights.items()), "name string, listed double"
        )
        sources = sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        weights = F.col("listed")
    return sources.withColumn(
        "weight", F.greatest(F.nanvl(weights.cast("double"), F.lit(0.0)), F.lit(0.0))
    )


def _solve_components(batch: pa.RecordBatch, costs: Sequence[float]) -> pa.RecordBatch:
    members = list(map(tuple, batch["position"].to_pylist()))
    quotas = dict(
        zip(
            batch["position"].flatten().to_pylist(),
            batch["quota"].flatten().to_pylist(),
        )
    )
    routing = solve_min_cost_flow(
        dict(zip(members, batch["words"].to_pylist())), quotas, costs
    )
    pattern_names = dict(zip(members, batch["pattern"].to_pylist()))
    routes = [
        {"pattern": pattern_names[pattern], "position": position, "routed": word_count}
        for position, flows in routing.drawn.items()
        for pattern, word_count in flows.items()
        if word_count
    ]
    return pa.RecordBatch.from_pylist(
        routes, pa.schema({"pattern": "string", "position": "int64", "routed": "int64"})
    )
