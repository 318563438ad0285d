"""Read-only plans for the region-day rollup, the region dimension and run health."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators import health, regions, rollup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import prefilter_by_day
from edgetally.operators.parsing import parse_json_lines
from edgetally.operators.rollup import REGION_DAY, ROLLUP_INPUTS
from edgetally.operators.tally import PERCENTILES, count_requests, with_ratios
from edgetally.sources.warehouse import (
    Warehouse,
    load,
    load_requests,
    get_rules,
    table_path,
)


def region_day_rollup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute traffic, hit ratio, error rate and latency per region and day."""
    return rollup.region_day_rollup(
        load(spark, warehouse, "access_logs"), get_rules(warehouse)
    )


def traffic_volume(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the request count and bytes served per region and day."""
    return _load_region_day_metrics(spark, warehouse).select(
        *REGION_DAY, "request_count", "bytes_served"
    )


def cache_hit_ratio(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the cache hit count and hit ratio per region and day."""
    return _load_region_day_metrics(spark, warehouse).select(
        *REGION_DAY, "cache_hit_count", "cache_hit_ratio"
    )


def error_rate(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the error count and error rate per region and day."""
    return _load_region_day_metrics(spark, warehouse).select(
        *REGION_DAY, "error_count", "error_rate"
    )


def latency_percentiles(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the p50, p95 and p99 latency per region and day."""
    return region_day_rollup(spark, warehouse).select(*REGION_DAY, *PERCENTILES)


def latency_mean(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the mean latency per region and day, ignoring nulls."""
    return (
        load_requests(spark, warehouse)
        .groupBy(*REGION_DAY)
        .agg(F.avg("time_taken_ms").alias("latency_avg_ms"))
    )


def regions_by_error_rate(
    spark: SparkSession, warehouse: Warehouse, day: str = "2024-06-01"
) -> DataFrame:
    """Rank one day's regions by descending error rate, computed directly from the logs."""
    logs = prefilter_by_day(load(spark, warehouse, "access_logs"), day)
    return rollup.rank_regions_by_error_rate(
        rollup.region_day_rollup(logs, get_rules(warehouse)), day
    )


def dedupe_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the manually maintained region dimension by region code."""
    return regions.dedupe_dimension(load(spark, warehouse, "edge_regions"))


def region_dimension_dedupe(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the large site dimension by code and report conflicting entries."""
    return regions.dimension_conflicts(load(spark, warehouse, "site_regions"))


def enrich_broadcast(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Enrich the rollup with tiers and names, broadcasting the dimension after a size check."""
    return regions.enrich(
        region_day_rollup(spark, warehouse),
        load(spark, warehouse, "edge_regions"),
        "broadcast",
    )


def enrich_shuffle(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Enrich the embedded-site rollup with tiers and names using a shuffle join to the large site dimension."""
    site_rollup = rollup.region_day_rollup(
        load(spark, warehouse, "site_logs"), get_rules(warehouse)
    )
    return regions.enrich(
        site_rollup, load(spark, warehouse, "site_regions"), "shuffle"
    )


def enrich_auto(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Enrich the combined region and site rollup from both dimensions, letting Spark choose the join strategy."""
    logs = load(spark, warehouse, "access_logs").union(
        load(spark, warehouse, "site_logs")
    )
    dimension = load(spark, warehouse, "edge_regions").union(
        load(spark, warehouse, "site_regions")
    )
    return regions.enrich(
        rollup.region_day_rollup(logs, get_rules(warehouse)), dimension
    )


def enrich_without_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the rollup in the output table's schema when no dimension is available."""
    return regions.enrich(region_day_rollup(spark, warehouse), None)


def global_health(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute row and corrupt line counts, hit ratio, error rate and p95 latency over all raw JSON lines."""
    return health.global_health(_load_outcome_partials(spark, warehouse))


def output_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the total request and region counts in the rollup."""
    return health.output_totals(region_day_rollup(spark, warehouse))


def run_record(
    spark: SparkSession, warehouse: Warehouse, run: health.Run | None = None
) -> DataFrame:
    """Build the health record for a dry run over the raw JSON lines, without writing a table."""
    run = run or health.Run.begin(
        table_path(warehouse, "access_log_lines"), output_path=""
    )
    partials = checkpointed(_load_outcome_partials(spark, warehouse))
    return health.run_record(partials, run, datetime.now(timezone.utc))


def _load_region_day_metrics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return with_ratios(count_requests(load_requests(spark, warehouse), REGION_DAY))


def _load_outcome_partials(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    parsed = parse_json_lines(load(spark, warehouse, "access_log_lines"), ROLLUP_INPUTS)
    return health.aggregate_outcomes(parsed, get_rules(warehouse))
