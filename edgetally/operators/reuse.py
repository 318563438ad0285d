"""Exact reuse distances in bytes, used to derive the hits of an LRU cache of any size.

A request's reuse distance is the total size of the distinct objects requested since the previous
request for the same object (Mattson et al., 1970). This equals all bytes requested in that reuse
interval, minus the bytes of repeat requests whose own reuse interval is nested inside it.

Each region's n requests are indexed and split into blocks of about sqrt(n) rows. A nested interval
either ends in the same block as the outer one, starts in the same block, or lies entirely in the
blocks between. The first two cases are summed per block, and the third from a grid of block-pair totals.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.times import MINUTE, time_bucket_index
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.ordered import (
    preceding_rows_window,
    with_prefix_max,
    with_prefix_sums,
)

SMALLEST_BLOCK = 4096


def reuse_distances(uses: DataFrame) -> DataFrame:
    """Return the ``edge_region`` and reuse ``distance`` of every repeat access to a ``path``.

    Accesses are ordered by ``event_ts`` and path. All rows for a region and path must have the same ``size``.
    """
    intervals = materialize_to_parquet(_reuse_intervals(uses))
    join_keys = ["edge_region", "start_block", "end_block"]
    joined = join_lookup(intervals, _nested_bytes_by_block_pair(intervals), join_keys)
    adjusted = joined.withColumn("distance", F.col("distance") - F.col("nested")).drop(
        "nested"
    )
    adjusted = _subtract_nested_intervals(
        adjusted, sharing="end_block", ending_before="end"
    )
    return _subtract_nested_intervals(
        adjusted, sharing="start_block", ending_before="end_block"
    ).select("edge_region", "distance")


def _reuse_intervals(uses: DataFrame) -> DataFrame:
    """Return the start and end positions and blocks of each reuse interval, with its total bytes as ``distance``."""
    bucketed = uses.withColumns(
        {"minute": time_bucket_index("event_ts", MINUTE), "uses": F.lit(1)}
    )
    prefix_sums = with_prefix_sums(
        bucketed, ["edge_region"], ["minute"], ["event_ts", "path"], ["uses", "size"]
    )
    block_size = F.greatest(F.ceil(F.sqrt("uses_in_all")), F.lit(SMALLEST_BLOCK)).alias(
        "width"
    )
    offset_cols = [
        F.col("uses_before").alias("end"),
        F.col("size_before").alias("bytes"),
    ]
    indexed = materialize_to_parquet(
        prefix_sums.select("edge_region", "path", "size", block_size, *offset_cols)
    )
    with_blocks = indexed.withColumn(
        "end_block", F.call_function("div", "end", "width")
    )
    return (
        with_prefix_max(
            with_blocks,
            ["edge_region", "path"],
            ["end_block"],
            ["end"],
            ["end", "bytes"],
        )
        .withColumnRenamed("end_before", "start")
        .filter(F.col("start").isNotNull())
        .withColumn("start_block", F.call_function("div", "start", "width"))
        .withColumn("distance", F.col("bytes") - F.col("bytes_before"))
        .select(
            "edge_region",
            "start",
            "end",
            "start_block",
            "end_block",
            "size",
            "distance",
        )
    )


def _nested_bytes_by_block_pair(intervals: DataFrame) -> DataFrame:
    """For each block pair, sum the sizes of intervals that start after the first block and end before the second."""
    block_pair_keys = ["edge_region", "start_block", "end_block"]
    totals = intervals.groupBy(*block_pair_keys).agg(F.sum("size").alias("size"))
    grid = (
        totals.groupBy("edge_region")
        .agg(F.explode(F.sequence(F.lit(0), F.max("end_block"))).alias("end_block"))
        .repartition("edge_region", "end_block")
        .withColumn("start_block", F.explode(F.sequence(F.lit(0), "end_block")))
        .join(totals, block_pair_keys, "left")
    )
    start_desc_window = Window.partitionBy("edge_region", "end_block").orderBy(
        F.desc("start_block")
    )
    later_start_bytes = F.sum("size").over(
        start_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    nested_bytes = F.sum("starting_later").over(
        preceding_rows_window(["edge_region", "start_block"], ["end_block"])
    )
    return grid.withColumn("starting_later", later_start_bytes).select(
        *block_pair_keys, F.zeroifnull(nested_bytes).alias("nested")
    )


def _subtract_nested_intervals(
    intervals: DataFrame, sharing: str, ending_before: str
) -> DataFrame:
    """Subtract the sizes of nested intervals in the same ``sharing`` block from each interval's distance.

    An interval counts as nested if it starts later and has a lower value in the ``ending_before`` column.
    """

    # Defined locally so it is serialized with the task and executors do not need the package installed.
    def subtract_within_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("start", "descending")])
        end_ranks = np.unique(block[ending_before].to_numpy(), return_inverse=True)[1]
        sizes = block["size"].to_numpy()
        distances = block["distance"].to_numpy().copy()
        # Radix comparison: a < b if, at the highest bit where they differ, a has a 0 and b has a 1.
        for bit in range(int(end_ranks.max()).bit_length()):
            order = np.argsort(end_ranks >> (bit + 1), kind="stable")
            higher_bits = end_ranks[order] >> (bit + 1)
            has_bit = end_ranks[order] >> bit & 1
            prefix_sums = np.concatenate([[0], np.cumsum(sizes[order] * (1 - has_bit))])
            distances[order] -= has_bit * (
                prefix_sums[1:] - prefix_sums[np.searchsorted(higher_bits, higher_bits)]
            )
        return block.drop_columns("distance").append_column(
            "distance", pa.array(distances)
        )

    return intervals.groupBy("edge_region", sharing).applyInArrow(
        subtract_within_block, intervals.schema
    )
