"""Plans that monitor input data quality, job runs and service errors."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.reports import quality, reliability, runs
from edgetally.sources.warehouse import (
    Warehouse,
    load,
    load_distinct_requests,
    load_requests,
    get_rules,
)


def corrupt_line_alerts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count each delivered file's lines by outcome and flag files with too many corrupt lines."""
    return quality.corrupt_line_alerts(load(spark, warehouse, "access_log_lines"))


def field_quality_profile(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Profile missing, invalid and distinct values per day and log field."""
    return quality.field_quality_profile(load(spark, warehouse, "access_logs"))


def log_key_drift(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List the keys in each day's raw JSON lines to detect schema drift."""
    return quality.log_key_drift(load(spark, warehouse, "access_log_lines"))


def region_coverage_audit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find logged regions missing from the dimension, entries without traffic, and likely misspellings."""
    return quality.region_coverage_audit(
        load(spark, warehouse, "access_logs"), load(spark, warehouse, "edge_regions")
    )


def late_delivery_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report log delivery lag per region to help determine when a day is complete."""
    return quality.late_delivery_report(load_requests(spark, warehouse))


def day_completeness(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Measure data completeness in the hours after each day ends to help schedule the daily job."""
    return quality.day_completeness(load_requests(spark, warehouse))


def duplicate_inflation(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare traffic per region and day before and after deduplication."""
    return quality.duplicate_inflation(
        load(spark, warehouse, "access_logs"), get_rules(warehouse)
    )


def region_silences(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find gaps longer than an hour in each region's logs."""
    return quality.region_silences(load_requests(spark, warehouse))


def run_history_alerts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Check each recorded run against recent runs of the same feed."""
    return runs.run_history_alerts(load(spark, warehouse, "run_history"))


def run_throughput_trend(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report the daily job's throughput per feed and week."""
    return runs.run_throughput_trend(load(spark, warehouse, "run_history"))


def run_gaps_and_overlaps(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find runs that follow a missed run or overlap another run on the same table."""
    return runs.run_gaps_and_overlaps(load(spark, warehouse, "run_history"))


def status_breakdown(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count requests per region and day by HTTP status class."""
    return reliability.status_breakdown(load_requests(spark, warehouse))


def slo_error_budget(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Track each region's consumption of its monthly error and latency budgets by day."""
    return reliability.slo_error_budget(load_requests(spark, warehouse))


def slo_burn_alerts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute hourly error budget burn rates and flag fast burns."""
    return reliability.slo_burn_alerts(load_requests(spark, warehouse))


def error_incidents(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Group each region's high-error hours into incidents, with their size, affected clients and top status."""
    return reliability.error_incidents(load_requests(spark, warehouse))


def error_patterns(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find combinations of region, day, method, client and path where errors are concentrated."""
    return reliability.error_patterns(load_requests(spark, warehouse))


def broken_paths(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find previously served paths that are still requested but now return not-found errors."""
    return reliability.broken_paths(load_distinct_requests(spark, warehouse))


def region_error_correlation(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the pairwise correlation of hourly error rates between regions."""
    return reliability.region_error_correlation(load_requests(spark, warehouse))
