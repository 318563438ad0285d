"""Mergeable partial aggregates for traffic, cache, error and latency metrics.

Ratios, means and percentiles cannot be merged once computed. Partial aggregates can, because they
hold only additive counters, with one row per group and distinct latency. Latencies are integer
milliseconds, so each group has a few thousand rows regardless of its request count.

This has three benefits. Requests are reduced on the map side by a plain hash aggregate, so a skewed
region with a third of all traffic shuffles no more than any other. Percentiles are exact. Partials
from different days, regions or loads can be merged by summing their counters.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import ratio_at_least, safe_ratio, sum_where

COUNTERS = ("request_count", "bytes_served", "cache_hit_count", "error_count")

PERCENTILES = {
    "latency_p50_ms": Fraction(50, 100),
    "latency_p95_ms": Fraction(95, 100),
    "latency_p99_ms": Fraction(99, 100),
}


def count_requests(requests: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Group normalized requests by ``keys`` and compute the ``COUNTERS``."""
    return requests.groupBy(*keys).agg(
        F.count("*").alias("request_count"),
        F.sum("bytes").alias("bytes_served"),
        F.count_if("is_cache_hit").alias("cache_hit_count"),
        F.count_if("is_error").alias("error_count"),
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def with_ratios(counters: DataFrame) -> DataFrame:
    """Add ``cache_hit_ratio`` and ``error_rate`` as fractions of all requests, or 0.0 if there are none."""
    return counters.withColumns(
        {
            "cache_hit_ratio": safe_ratio("cache_hit_count", "request_count"),
            "error_rate": safe_ratio("error_count", "request_count"),
        }
    )


def aggregate_partials(requests: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate normalized requests into one row of counters per group and latency."""
    return count_requests(requests, [*keys, "time_taken_ms"])


def merge_partials(partials: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partial aggregates to the coarser grain defined by ``keys``."""
    return partials.groupBy(*keys, "time_taken_ms").agg(*sum_columns(*COUNTERS))


def finalize_partials(
    partials: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Finalize partial aggregates into one row per group: counters, ratios, mean latency and ``PERCENTILES``.

    Latency metrics cover the ``sample_count`` requests with a non-null latency, and are null if there are none.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    latency = F.col("time_taken_ms")
    request_count = F.col("request_count")
    sample_count = sum_where(latency.isNotNull(), request_count)
    return (
        with_latency_ranks(partials, keys)
        .groupBy(*keys)
        .agg(
            *sum_columns(*COUNTERS),
            *[
                latency_percentile(quantile).cast("double").alias(name)
                for name, quantile in PERCENTILES.items()
            ],
            F.try_divide(
                F.sum(latency.cast("double") * request_count), sample_count
            ).alias("latency_avg_ms"),
            sample_count.alias("sample_count"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .transform(with_ratios)
    )


def with_latency_ranks(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative and total sample counts per group required by ``latency_percentile``."""
    latency_window = Window.partitionBy(*keys).orderBy("time_taken_ms")
    sample_count = sum_where(F.col("time_taken_ms").isNotNull(), F.col("request_count"))
    return partials.withColumns(
        {
            "samples_so_far": sample_count.over(
                latency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "samples_in_all": sample_count.over(
                latency_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def latency_percentile(quantile: Fraction) -> Column:
    """Return an aggregate for the smallest latency whose cumulative share of samples is at least ``quantile``."""
    reaches_quantile = ratio_at_least(
        F.col("samples_so_far"), F.col("samples_in_all"), quantile
    )
    return F.min(F.when(reaches_quantile, F.col("time_taken_ms")))
