"""Plans for traffic analysis: trends, latency, capacity, caching and clients."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.reports import cache, capacity, clients, latency, sketches, trends
from edgetally.sources.warehouse import (
    Warehouse,
    load,
    load_distinct_requests,
    load_requests,
)


def region_hour_health(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute hourly rollup metrics per region, gap-filling hours without traffic."""
    return trends.region_hour_health(load_requests(spark, warehouse))


def tier_region_subtotals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute health metrics by region, tier and day, plus a grand total."""
    return trends.tier_region_subtotals(
        load_requests(spark, warehouse), load(spark, warehouse, "edge_regions")
    )


def week_over_week(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare each region's daily metrics with the same weekday of the previous week."""
    return trends.week_over_week(load_requests(spark, warehouse))


def trailing_week_health(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute each region's traffic, audience and health metrics over a trailing seven-day window."""
    return trends.trailing_week_health(load_requests(spark, warehouse))


def region_day_anomalies(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Detect days when a region's traffic, hit ratio or error rate deviates sharply from its baseline."""
    return trends.region_day_anomalies(load_requests(spark, warehouse))


def hit_miss_latency_exact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute exact latency percentiles per region for cache hits and misses."""
    return latency.hit_miss_latency(load_requests(spark, warehouse))


def latency_histogram(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build latency histograms per region and day for heat maps."""
    return latency.latency_histogram(load_requests(spark, warehouse))


def latency_distribution_shift(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Measure the day-over-day shift in each region's latency distribution."""
    return latency.latency_distribution_shift(load_requests(spark, warehouse))


def client_network_quality(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report latency and errors per client network and region."""
    return latency.client_network_quality(load_requests(spark, warehouse))


def request_traces(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Trace the route and timing of requests that passed through multiple regions."""
    return latency.request_traces(load_requests(spark, warehouse))


def bandwidth_p95(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the mean, p95 and peak five-minute bandwidth per region and day."""
    return capacity.bandwidth_p95(load_requests(spark, warehouse))


def peak_concurrency(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the peak number of concurrent requests per region and day."""
    return capacity.peak_concurrency(load_requests(spark, warehouse))


def region_loss_peaks(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Identify failover targets for a region outage and estimate the increase in their peak hourly load."""
    return capacity.region_loss_peaks(load_distinct_requests(spark, warehouse))


def origin_offload_by_file_type(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Measure the traffic the cache offloads from the origin, by region and file type."""
    return cache.origin_offload_by_file_type(load_requests(spark, warehouse))


def top_paths(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the top ten paths by requests, origin bytes and errors per region and day."""
    return cache.top_paths(load_requests(spark, warehouse))


def cache_working_set(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the object count and bytes needed to cover 50, 80, 90 and 99% of each region's requests."""
    return cache.cache_working_set(load_requests(spark, warehouse))


def one_hit_objects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report objects served only once per region and day, and the cache space they waste."""
    return cache.one_hit_objects(load_distinct_requests(spark, warehouse))


def cache_lifetime_curve(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute each region's achievable hit ratio for cache TTLs from one minute to one day."""
    return cache.cache_lifetime_curve(load_distinct_requests(spark, warehouse))


def cache_eviction_curve(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute each region's hit ratio for LRU cache sizes from 10 MB to 1 TB."""
    return cache.cache_eviction_curve(load_distinct_requests(spark, warehouse))


def miss_stampedes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Detect cache stampedes: misses sent to the origin while the same URI was already being fetched."""
    return cache.miss_stampedes(load_distinct_requests(spark, warehouse))


def avoidable_misses(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report cache misses on objects that the same region served within the preceding hour."""
    return cache.avoidable_misses(load_requests(spark, warehouse))


def parent_cache_savings(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate the daily origin fetches and bytes that a parent cache per tier would save."""
    return cache.parent_cache_savings(
        load_distinct_requests(spark, warehouse), load(spark, warehouse, "edge_regions")
    )


def hit_ratio_change_attribution(
    spark: SparkSession, warehouse: Warehouse
) -> DataFrame:
    """Attribute each day's change in the overall hit ratio to individual regions."""
    return cache.hit_ratio_change_attribution(load_requests(spark, warehouse))


def prefetch_rank(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rank paths for prefetching by how strongly client request sequences lead to them."""
    return cache.prefetch_rank(load_requests(spark, warehouse))


def client_sessions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sessionize each client's requests and report volume, errors and regions per session."""
    return clients.client_sessions(load_requests(spark, warehouse))


def client_request_bursts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute each client's peak request count over a sliding 60-second window."""
    return clients.client_request_bursts(load_requests(spark, warehouse))


def retry_recovery(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Measure how often clients retry a failed request and succeed, per region and status."""
    return clients.retry_recovery(load_requests(spark, warehouse))


def region_failover_flows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report failover flows for clients that switch regions mid-session."""
    return clients.region_failover_flows(load_requests(spark, warehouse))


def playback_quality(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report resolution, quality switches and failed segments for live and on-demand video."""
    return clients.playback_quality(load_requests(spark, warehouse))


def video_startup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report video startup time and abandoned starts per region."""
    return clients.video_startup(load_distinct_requests(spark, warehouse))


def shared_token_groups(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find groups of clients connected by shared signed-URL tokens."""
    return clients.shared_token_groups(load_requests(spark, warehouse))


def approx_heavy_hitters(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find the clients and paths that account for a significant share of total traffic."""
    return sketches.heavy_hitters(load_requests(spark, warehouse))


def approx_region_content_overlap(
    spark: SparkSession, warehouse: Warehouse
) -> DataFrame:
    """Estimate pairwise content overlap between regions to help choose shared parent caches."""
    return sketches.region_content_overlap(load_requests(spark, warehouse))
