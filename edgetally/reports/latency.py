"""Latency distribution reports by cache result, day, client network and hop."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import to_decimal
from edgetally.functions.requests import ipv4_network, is_non_empty
from edgetally.functions.times import to_epoch_day, format_epoch_day
from edgetally.operators.grains import with_previous_day
from edgetally.operators.normalize import filter_valid_day
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    PERCENTILES,
    latency_percentile,
    finalize_partials,
    aggregate_partials,
    with_latency_ranks,
)


def hit_miss_latency(requests: DataFrame) -> DataFrame:
    """Compute each region's exact latency percentiles over the whole period, separately for hits and misses."""
    keys = ["edge_region", "is_cache_hit"]
    quantiles = {
        **PERCENTILES,
        "latency_p999_ms": Fraction(999, 1000),
        "latency_max_ms": Fraction(1),
    }
    return (
        with_latency_ranks(
            aggregate_partials(_filter_non_null_latency(requests), keys), keys
        )
        .groupBy(*keys)
        .agg(
            F.sum("request_count").alias("sample_count"),
            *[
                latency_percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Count requests per region and day in latency buckets with upper bounds of 1, 2, 4, 8 ms and so on."""
    latency = F.col("time_taken_ms")
    exponent = F.when(latency > 1, F.length(F.bin(latency - 1))).otherwise(0)
    day_window = Window.partitionBy(*REGION_DAY)
    cumulative_count = F.sum("request_count").over(day_window.orderBy("bucket_max_ms"))
    return (
        _filter_non_null_latency(requests)
        .groupBy(
            *REGION_DAY, F.pow(F.lit(2), exponent).cast("long").alias("bucket_max_ms")
        )
        .agg(F.count("*").alias("request_count"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("request_count").over(day_window),
        )
    )


def latency_distribution_shift(requests: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between a region's latency distributions on consecutive days.

    ``at_latency_ms`` is the latency at which the two CDFs differ most.
    """
    daily = (
        _filter_non_null_latency(filter_valid_day(requests))
        .groupBy(*REGION_DAY, "time_taken_ms")
        .count()
        .withColumn("day", to_epoch_day(F.col("dt")))
    )
    day_window = Window.partitionBy("edge_region", "day")
    cdf_window = day_window.orderBy("time_taken_ms")
    total = to_decimal(F.col("sample_count"))
    previous_total = to_decimal(F.col("previous_total"))
    # Scale both CDFs to a common denominator so that their differences compare exactly.
    gap = F.abs(
        to_decimal(F.sum("count").over(cdf_window)) * previous_total
        - to_decimal(F.sum("previous_count").over(cdf_window)) * total
    )
    return (
        with_previous_day(daily, ["edge_region", "time_taken_ms"], ["count"])
        .withColumns(
            {
                "sample_count": F.sum("count").over(day_window),
                "previous_total": F.sum("previous_count").over(day_window),
            }
        )
        .filter((total > 0) & (previous_total > 0))
        .withColumn("gap", gap)
        .groupBy("edge_region", "day", "sample_count", "previous_total")
        .agg(
            F.max("gap").alias("gap"),
            F.min(F.struct(-F.col("gap"), "time_taken_ms")).alias("widest"),
        )
        .select(
            "edge_region",
            format_epoch_day(F.col("day")).alias("dt"),
            "sample_count",
            F.col("previous_total").alias("previous_count"),
            (
                F.col("gap").cast("double") / (total * previous_total).cast("double")
            ).alias("distance"),
            F.col("widest.time_taken_ms").alias("at_latency_ms"),
        )
    )


def client_network_quality(requests: DataFrame) -> DataFrame:
    """Report traffic, errors and latency per /24 network and region. Non-IPv4 addresses share a null network."""
    keys = ["network", "edge_region"]
    group_exprs = [ipv4_network(F.col("client_ip")).alias("network"), "edge_region"]
    distinct_clients = requests.select("client_ip", "edge_region").distinct()
    client_counts = distinct_clients.groupBy(*group_exprs).agg(
        F.count("client_ip").alias("client_count")
    )
    # Union the client counts as null-latency rows to avoid a join on a nullable key.
    combined = aggregate_partials(requests, group_exprs).unionByName(
        client_counts, allowMissingColumns=True
    )
    network_requests = F.sum("request_count").over(Window.partitionBy("network"))
    return finalize_partials(combined, keys, client_count=F.max("client_count")).select(
        *keys,
        "request_count",
        "client_count",
        (F.col("request_count") / network_requests).alias("traffic_share"),
        "error_rate",
        "latency_avg_ms",
        "latency_p95_ms",
    )


def request_traces(requests: DataFrame) -> DataFrame:
    """Trace requests that multiple regions handled under the same request ID.

    A hop's duration includes all downstream hops plus its own overhead, so the route is ordered by
    descending duration. Records are deduplicated to one row per hop before being collected into lists.
    """
    hops = (
        requests.filter(is_non_empty(F.col("request_id")))
        .groupBy("request_id", "edge_region")
        .agg(
            F.max("time_taken_ms").alias("ms"),
            F.bool_or("is_cache_hit").alias("hit"),
            F.bool_or("is_error").alias("error"),
        )
    )
    sort_key = F.struct(F.isnull("ms"), -F.col("ms").cast("long"), "edge_region", "ms")

    def hop_duration(position: int) -> Column:
        return F.element_at("hops", position)["ms"]

    return (
        hops.withColumn(
            "hop_count", F.count("*").over(Window.partitionBy("request_id")).cast("int")
        )
        .filter(F.col("hop_count") > 1)
        .groupBy("request_id", "hop_count")
        .agg(
            F.sort_array(F.collect_list(sort_key)).alias("hops"),
            F.bool_or("hit").alias("any_hit"),
            F.bool_or("error").alias("any_error"),
        )
        .select(
            "request_id",
            "hop_count",
            F.col("hops.edge_region").alias("route"),
            hop_duration(1).alias("outer_ms"),
            hop_duration(-1).alias("inner_ms"),
            "any_hit",
            "any_error",
        )
    )


def _filter_non_null_latency(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("time_taken_ms").isNotNull())
