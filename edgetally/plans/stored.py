"""Plans that write tables to the shared directory and query the stored data."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.jobs.dimension import seed_dimension, upsert_dimension
from edgetally.jobs.incremental import IncrementalRollup
from edgetally.jobs.landing import LandingZone
from edgetally.operators import rollup
from edgetally.operators.health import Run
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.regions import dedupe_dimension, enrich
from edgetally.plans import rollups
from edgetally.reports import sketches
from edgetally.schemas import ROLLUP_SCHEMA
from edgetally.sources.dimension import write_dimension
from edgetally.sources.rollup_table import (
    DEFAULT_LAYOUT,
    TableLayout,
    read_table,
    write_table,
)
from edgetally.sources.run_records import read_run_records, write_run_record
from edgetally.sources.storage import scratch_path
from edgetally.sources.warehouse import (
    Warehouse,
    load,
    load_requests,
    get_rules,
    table_path,
)

_SECOND_LOAD_FROM = datetime(2024, 6, 3, tzinfo=timezone.utc)


def sink_partitioned(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the enriched rollup with one file per day and region partition, and read it back."""
    table = enrich(
        rollups.region_day_rollup(spark, warehouse),
        load(spark, warehouse, "edge_regions"),
    )
    return read_table(spark, _store(table))


def sink_compacted(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the rollup as a compacted, unpartitioned table and read it back."""
    table = rollups.enrich_without_dimension(spark, warehouse)
    return read_table(spark, _store(table, TableLayout(partition_columns=())))


def sink_format_and_mode(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the region rollup as ORC, append the embedded-site rollup, and read the table back."""
    path = _store(
        rollups.region_day_rollup(spark, warehouse),
        TableLayout("orc", "error", ("dt",)),
    )
    site_rollup = rollup.region_day_rollup(
        load(spark, warehouse, "site_logs"), get_rules(warehouse)
    )
    write_table(site_rollup, path, TableLayout("orc", "append", ("dt",)))
    return read_table(spark, path, "orc", ROLLUP_SCHEMA)


def sink_run_record(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write a dry run's health record under its run id and read it back."""
    root = scratch_path(spark, "records")
    run = Run.begin(table_path(warehouse, "access_log_lines"), output_path="")
    write_run_record(rollups.run_record(spark, warehouse, run), root, run.run_id)
    return read_run_records(spark, root)


def scan_rollup_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the rollup and read it back by path, recovering day and region from the partition directories."""
    return read_table(
        spark, _store(rollups.region_day_rollup(spark, warehouse)), schema=ROLLUP_SCHEMA
    )


def day_slice(
    spark: SparkSession, warehouse: Warehouse, day: str = "2024-06-01"
) -> DataFrame:
    """Return one day's key metrics from the stored rollup, reading only that day's partition."""
    path = _store(
        rollups.region_day_rollup(spark, warehouse),
        TableLayout(partition_columns=("dt",)),
    )
    return rollup.get_day_metrics(
        read_table(spark, path, schema=ROLLUP_SCHEMA, day=day), day
    )


def worst_regions_report(
    spark: SparkSession, warehouse: Warehouse, day: str = "2024-06-01"
) -> DataFrame:
    """Rank one day's regions by descending error rate, using the stored rollup."""
    path = _store(rollups.region_day_rollup(spark, warehouse))
    return rollup.rank_regions_by_error_rate(
        read_table(spark, path, schema=ROLLUP_SCHEMA, day=day), day
    )


def rollup_late_merge(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime = _SECOND_LOAD_FROM
) -> DataFrame:
    """Incrementally merge logs delivered from ``cutoff`` onward into the stored rollup of earlier logs."""
    logs = load(spark, warehouse, "access_logs")
    is_before_cutoff = F.col("delivered_at") < cutoff
    table = IncrementalRollup(
        scratch_path(spark, "rollup"),
        scratch_path(spark, "ledger"),
        get_rules(warehouse),
    )
    table.merge(logs.filter(is_before_cutoff), "load-1")
    table.merge(logs.filter(~is_before_cutoff), "load-2")
    return table.changes_since(spark, "load-1").select(
        *ROLLUP_SCHEMA.names, "merge_action"
    )


def land_log_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Ingest raw JSON lines into a typed request table and a quarantine table."""
    landing_zone = LandingZone(scratch_path(spark, "landing"))
    landing_zone.land(load(spark, warehouse, "access_log_lines"))
    return landing_zone.all_lines(spark)


def derive_region_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build a region dimension from the codes in the region and site logs."""
    logs = load(spark, warehouse, "access_logs").union(
        load(spark, warehouse, "site_logs")
    )
    return seed_dimension(logs, scratch_path(spark, "dimension"))


def region_dimension_upsert(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Upsert into the stored site dimension, inserting newly logged sites and filling missing attributes."""
    path = scratch_path(spark, "dimension")
    write_dimension(dedupe_dimension(load(spark, warehouse, "site_regions")), path)
    return upsert_dimension(load(spark, warehouse, "site_logs"), path)


def approx_distinct_audience(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Estimate distinct clients and URIs at four grains from stored daily sketches."""
    return sketches.audience_from_sketches(
        materialize_to_parquet(
            sketches.audience_sketches(load_requests(spark, warehouse))
        )
    )


def mergeable_latency_percentiles(
    spark: SparkSession, warehouse: Warehouse
) -> DataFrame:
    """Compute weekly, regional and overall latency percentiles from stored daily summaries."""
    return sketches.percentiles_from_summaries(
        materialize_to_parquet(
            sketches.latency_summaries(load_requests(spark, warehouse))
        )
    )


def _store(table: DataFrame, layout: TableLayout = DEFAULT_LAYOUT) -> str:
    path = scratch_path(table.sparkSession, "rollup")
    write_table(table, path, layout)
    return path
