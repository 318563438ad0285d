"""Approximate aggregations using bounded-size sketches, for metrics too expensive to compute exactly."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.numbers import ratio_at_least
from edgetally.functions.times import week_start
from edgetally.functions.uris import uri_path
from edgetally.operators.grains import explode_grains
from edgetally.operators.normalize import filter_valid_day
from edgetally.operators.pairs import build_region_pairs
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    PERCENTILES,
    latency_percentile,
    sum_columns,
    with_latency_ranks,
)

_AUDIENCE_GRAINS = {
    "region_day": REGION_DAY,
    "region": ("edge_region",),
    "day": ("dt",),
    "all": (),
}
_LATENCY_GRAINS = {
    "region_week": ("edge_region", "week_start"),
    "region": ("edge_region",),
    "all": (),
}

# Each scan task emits one sketch per group. These are first merged in this many salt buckets, so
# that no single task has to merge the sketches of the entire scan.
_MERGE_BUCKETS = 64

_LATENCY_DIGITS = 3


def audience_sketches(requests: DataFrame, precision: int = 13) -> DataFrame:
    """Summarize each region-day's clients and URIs in theta sketches of ``2 ** precision`` hashes.

    The default has a standard error of 1.1% and is exact below 8,192 distinct values.
    """
    return _theta_sketches(
        requests, REGION_DAY, precision, clients=F.col("client_ip"), uris=F.col("uri")
    )


def audience_from_sketches(sketches: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct clients and URIs per region-day, per region, per day and overall, without reading the logs."""
    return (
        explode_grains(sketches, _AUDIENCE_GRAINS)
        .groupBy("grain", *REGION_DAY)
        .agg(
            *sum_columns("request_count"),
            F.theta_sketch_estimate(F.theta_union_agg("clients", precision)).alias(
                "client_estimate"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("uris", precision)).alias(
                "uri_estimate"
            ),
        )
    )


def latency_summaries(requests: DataFrame) -> DataFrame:
    """Build one latency histogram per region-day, stored in the ``buckets`` array.

    Latencies are rounded to three significant digits, which bounds the relative error at 0.5% and
    leaves fewer than 14,000 possible buckets. Each bucket also stores its exact sum, for the mean.
    """
    latency = F.col("time_taken_ms").cast("long")
    bucket_width = F.pow(
        F.lit(10),
        F.greatest(F.length(F.abs(latency).cast("string")) - _LATENCY_DIGITS, F.lit(0)),
    )
    return (
        filter_valid_day(requests)
        .filter(latency.isNotNull())
        .groupBy(
            *REGION_DAY,
            (F.floor(latency / bucket_width + 0.5) * bucket_width)
            .cast("long")
            .alias("rounded_ms"),
        )
        .agg(F.count("*").alias("request_count"), F.sum(latency).alias("total_ms"))
        .groupBy(*REGION_DAY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rounded_ms", "request_count", "total_ms"))
            ).alias("buckets")
        )
    )


def percentiles_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate latency percentiles per region-week, per region and overall, without reading the logs."""
    keys = ["grain", "edge_region", "week_start"]
    buckets = summaries.select(
        "edge_region",
        week_start(F.col("dt").try_cast("date")).alias("week_start"),
        F.inline("buckets"),
    )
    merged_buckets = (
        explode_grains(buckets, _LATENCY_GRAINS)
        .groupBy(*keys, F.col("rounded_ms").alias("time_taken_ms"))
        .agg(*sum_columns("request_count", "total_ms"))
    )
    return (
        with_latency_ranks(merged_buckets, keys)
        .groupBy(*keys)
        .agg(
            F.sum("request_count").alias("sample_count"),
            (F.sum("total_ms") / F.sum("request_count")).alias("latency_avg_ms"),
            *[
                latency_percentile(quantile).cast("double").alias(name)
                for name, quantile in PERCENTILES.items()
            ],
        )
    )


def heavy_hitters(
    requests: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find the clients and paths with at least ``min_share`` of the requests, in one pass and fixed memory.

    There are no false negatives, and no item below half of ``min_share`` is returned. The
    frequent-items sketch is sized so that no count is off by more than a seventh of ``min_share``.
    """
    top_k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(20 / min_share))
    return (
        requests.select(
            F.col("client_ip").alias("client"), uri_path("uri").alias("path")
        )
        .unpivot([], ["client", "path"], "kind", "item")
        .filter(F.col("item").isNotNull())
        .withColumn("lot", _merge_bucket())
        .groupBy("kind", "lot")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total_count"),
        )
        .groupBy("kind")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            *sum_columns("total_count"),
        )
        .select(
            "kind",
            "total_count",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(
            ratio_at_least(
                F.col("count"), F.col("total_count"), min_share * Fraction(3, 4)
            )
        )
        .select("kind", "item", F.col("count").alias("estimated_count"), "total_count")
    )


def region_content_overlap(requests: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the Jaccard index of the paths served by each pair of regions."""
    path_sketches = _theta_sketches(
        requests.filter(F.col("uri").isNotNull()),
        ["edge_region"],
        precision,
        paths=uri_path("uri"),
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.paths", "b.paths")
    )
    # Size the union to hold both sketches so that it samples at the same rate as the intersection.
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.paths", "b.paths", precision + 1)
    )
    return build_region_pairs(path_sketches).select(
        "region_a", "region_b", (intersection_size / union_size).alias("overlap")
    )


def _theta_sketches(
    requests: DataFrame, keys: Sequence[str], precision: int, **columns: Column
) -> DataFrame:
    """Return each group's ``request_count`` and a sketch of the non-null values of each named column."""
    # Hash the values first because the sketch ignores empty strings.
    hashed_columns = {
        name: F.when(column.isNotNull(), F.xxhash64(column))
        for name, column in columns.items()
    }
    return (
        requests.withColumn("lot", _merge_bucket())
        .groupBy(*keys, "lot")
        .agg(
            F.count("*").alias("request_count"),
            *[
                F.theta_sketch_agg(column, precision).alias(name)
                for name, column in hashed_columns.items()
            ],
        )
        .groupBy(*keys)
        .agg(
            *sum_columns("request_count"),
            *[F.theta_union_agg(name, precision).alias(name) for name in columns],
        )
    )


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))
