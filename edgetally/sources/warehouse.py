"""Read the plans' input tables, stored as ``<table>.parquet`` in a warehouse directory.

* ``access_logs``: typed requests to the edge regions, with their day partition and delivery time.
* ``access_log_lines`` and ``access_log_csv``: raw JSON and CSV lines, with their file and line number.
* ``edge_regions``: the manually maintained edge region dimension.
* ``site_logs`` and ``site_regions``: requests to small caches embedded in other networks, each
  treated as a separate region, and the corresponding large dimension table.
* ``run_history``: health records from previous runs of the daily job.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.operators.duplicates import deduplicate_requests
from edgetally.operators.normalize import normalize
from edgetally.schemas import (
    DELIVERY_SCHEMA,
    DIMENSION_SCHEMA,
    RAW_LINE_SCHEMA,
    RUN_RECORD_SCHEMA,
)
from edgetally.sources.storage import join_path

TABLES = {
    "access_logs": DELIVERY_SCHEMA,
    "access_log_lines": RAW_LINE_SCHEMA,
    "access_log_csv": RAW_LINE_SCHEMA,
    "edge_regions": DIMENSION_SCHEMA,
    "site_logs": DELIVERY_SCHEMA,
    "site_regions": DIMENSION_SCHEMA,
    "run_history": RUN_RECORD_SCHEMA,
}


class ConfiguredWarehouse(NamedTuple):
    """A warehouse directory with custom cache-hit and error rules."""

    folder: str
    rules: RequestRules


Warehouse = str | ConfiguredWarehouse


def get_rules(warehouse: Warehouse) -> RequestRules:
    """Return the cache-hit and error rules for a warehouse."""
    return (
        warehouse.rules if isinstance(warehouse, ConfiguredWarehouse) else DEFAULT_RULES
    )


def table_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of a warehouse table."""
    return join_path(
        warehouse.folder if isinstance(warehouse, ConfiguredWarehouse) else warehouse,
        f"{name}.parquet",
    )


def load(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(warehouse, name))


def load_requests(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read ``access_logs`` as normalized requests, including duplicate deliveries."""
    return normalize(load(spark, warehouse, "access_logs"), get_rules(warehouse))


def load_distinct_requests(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read only each request's first delivery, for reports that would mistake duplicates for repeat requests."""
    return normalize(
        deduplicate_requests(load(spark, warehouse, "access_logs")),
        get_rules(warehouse),
    )
