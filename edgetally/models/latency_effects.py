"""Estimate each region's effect on latency, controlling for content mix and cache misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.uris import uri_path
from edgetally.operators.materialize import (
    Size,
    broadcast_if_small,
    cached,
    checkpointed,
    measure,
)
from edgetally.operators.tally import sum_columns

_GROUP_KEYS = ["edge_region", "is_cache_hit"]


def region_latency_effects(requests: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the ratio of each region's latency to the overall latency, both raw and adjusted for traffic mix.

    Log latency is modelled as the sum of path, cache and region effects, estimated by backfitting.
    Requests are scanned once and aggregated by path, region and cache result. The aggregates stay
    partitioned by path, and each path has at most two rows per region.
    """
    aggregates = (
        requests.filter(F.col("uri").isNotNull() & (F.col("time_taken_ms") >= 0))
        .groupBy(uri_path("uri").alias("path"), *_GROUP_KEYS)
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.log1p("time_taken_ms")).alias("total"),
        )
    )
    with cached(
        aggregates.repartition("path").sortWithinPartitions("path")
    ) as path_totals:
        group_totals = checkpointed(
            path_totals.groupBy(*_GROUP_KEYS).agg(*sum_columns("requests", "total"))
        )
        effects_size = measure(group_totals)
        effects = group_totals.select(
            *_GROUP_KEYS,
            F.lit(0.0).alias("hit_effect"),
            F.lit(0.0).alias("region_effect")
        )
        for _ in range(iterations):
            effects = checkpointed(_update_effects(path_totals, effects, effects_size))

    mean = F.try_divide(F.sum("total"), F.sum("requests"))
    overall_mean = group_totals.agg(F.zeroifnull(mean)).first()[0]
    return (
        group_totals.join(broadcast_if_small(effects, effects_size), _GROUP_KEYS)
        .groupBy("edge_region")
        .agg(
            F.sum("requests").alias("request_count"),
            F.exp(mean - overall_mean).alias("raw_factor"),
            F.exp(F.max("region_effect")).alias("adjusted_factor"),
        )
    )


def _update_effects(
    path_totals: DataFrame, effects: DataFrame, effects_size: Size
) -> DataFrame:
    """Run one backfitting iteration, updating the path, cache and region effects in that order."""
    hit_effect = F.col("hit_effect")
    region_effect = F.col("region_effect")
    path_adjusted_total = F.col("total") - F.col("requests") * _mean_residual(
        "path", hit_effect + region_effect
    )
    return (
        path_totals.join(broadcast_if_small(effects, effects_size), _GROUP_KEYS)
        .withColumn("total", path_adjusted_total)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *sum_columns("requests", "total"),
            F.max(region_effect).alias("region_effect")
        )
        .withColumn("hit_effect", _mean_residual("is_cache_hit", region_effect))
        .select(
            *_GROUP_KEYS,
            hit_effect,
            _mean_residual("edge_region", hit_effect).alias("region_effect")
        )
    )


def _mean_residual(factor_col: str, other_effects: Column) -> Column:
    factor_window = Window.partitionBy(factor_col)
    residual = F.col("total") - F.col("requests") * other_effects
    return F.sum(residual).over(factor_window) / F.sum("requests").over(factor_window)
