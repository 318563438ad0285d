"""Plans that fit a model to the requests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from edgetally.models import (
    client_types,
    expectations,
    forecast,
    latency_effects,
    level_shifts,
    uri_templates,
)
from edgetally.sources.warehouse import Warehouse, load_requests

_LEARN_UNTIL = datetime(2024, 6, 7, tzinfo=timezone.utc)


def region_latency_effects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate each region's effect on latency, controlling for content mix and cache misses."""
    return latency_effects.region_latency_effects(load_requests(spark, warehouse))


def latency_level_shifts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Segment each region's latency history into stable periods between level shifts."""
    return level_shifts.latency_level_shifts(load_requests(spark, warehouse))


def cache_hit_model(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime = _LEARN_UNTIL
) -> DataFrame:
    """Compare cache hits from ``cutoff`` onward with hit probabilities from a model trained on earlier data."""
    return expectations.expected_cache_hits(load_requests(spark, warehouse), cutoff)


def unexpected_misses(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime = _LEARN_UNTIL
) -> DataFrame:
    """Find paths whose miss rate from ``cutoff`` onward far exceeds that of similar content before it."""
    return expectations.unexpected_cache_misses(load_requests(spark, warehouse), cutoff)


def expected_latency_model(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime = _LEARN_UNTIL
) -> DataFrame:
    """Compare latencies from ``cutoff`` onward with predictions from a model trained on earlier data."""
    return expectations.expected_latencies(load_requests(spark, warehouse), cutoff)


def traffic_forecast(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime = _LEARN_UNTIL
) -> DataFrame:
    """Return forecast and actual hourly request counts per region for three days from ``cutoff``."""
    return forecast.traffic_forecast(load_requests(spark, warehouse), cutoff)


def client_behaviour_clusters(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Cluster clients by behaviour to separate viewers, browsers, downloaders and scanners."""
    return client_types.client_behaviour_clusters(load_requests(spark, warehouse))


def abusive_client_scores(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Score clients by their similarity to scanners, scrapers and flooders."""
    return client_types.abusive_client_scores(load_requests(spark, warehouse))


def health_without_abusers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute region-day metrics, excluding traffic from scanners, scrapers and flooders."""
    return client_types.health_without_abusers(load_requests(spark, warehouse))


def uri_template_health(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute cache, error and latency metrics per route template inferred from the URIs."""
    return uri_templates.uri_template_health(load_requests(spark, warehouse))
