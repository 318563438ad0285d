"""Pairwise comparison of regions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.operators.materialize import checkpointed, measure

# A block of regions is as large as both limits allow, since larger blocks mean fewer copies of each summary.
BLOCK_BYTES = 32 * 1024 * 1024
BLOCK_REGIONS = 1024


def build_region_pairs(summaries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return every pair of region summaries that match on ``within``, as the structs ``a`` and ``b``.

    This is for reports that by definition have a row per pair, so its cost is quadratic in the number
    of regions but independent of log volume. It runs as a blocked self-join: regions are hashed into
    blocks, and each pair of blocks is joined once, on its own join key. The partition count is chosen so
    that each task gets about one full pair of blocks. ``region_a`` is the code that sorts first.
    """
    materialized = checkpointed(summaries)
    size = measure(materialized)
    block_size = max(
        1, min(BLOCK_REGIONS, BLOCK_BYTES * size.rows // max(size.bytes, 1))
    )
    num_regions = F.col("count")
    max_regions, num_pairs = (
        materialized.groupBy(*within)
        .count()
        .agg(F.max(num_regions), F.sum(num_regions * num_regions / 2))
        .first()
    )
    num_blocks = math.ceil((max_regions or 1) / block_size)
    num_partitions = max(
        math.ceil((num_pairs or 0) / block_size**2),
        materialized.sparkSession.sparkContext.defaultParallelism,
    )
    join_keys = [*within, "low_block", "high_block"]
    block_id = F.pmod(F.hash("edge_region"), F.lit(num_blocks))

    def build_join_side(name: str, low_block: Column, high_block: Column) -> DataFrame:
        replicated = materialized.select(
            *within, low_block, high_block, F.struct("*")
        ).toDF(*join_keys, name)
        return replicated.repartition(num_partitions, *join_keys)

    low_side = build_join_side(
        "low", block_id, F.explode(F.sequence(block_id, F.lit(num_blocks - 1)))
    )
    high_side = build_join_side(
        "high", F.explode(F.sequence(F.lit(0), block_id)), block_id
    )
    is_in_order = F.col("low.edge_region") < F.col("high.edge_region")
    return (
        low_side.join(high_side.hint("shuffle_hash"), join_keys)
        .filter(is_in_order | (F.col("low_block") < F.col("high_block")))
        .withColumn("a", F.when(is_in_order, F.col("low")).otherwise(F.col("high")))
        .withColumn("b", F.when(is_in_order, F.col("high")).otherwise(F.col("low")))
        .select(
            F.col("a.edge_region").alias("region_a"),
            F.col("b.edge_region").alias("region_b"),
            "a",
            "b",
        )
    )
