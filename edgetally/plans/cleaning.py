"""Plans that clean, repair or filter request rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators import duplicates, normalize, parsing, sampling
from edgetally.schemas import LOG_FIELDS, NUMERIC_FIELDS
from edgetally.sources.warehouse import Warehouse, load, load_requests, get_rules


def normalize_requests(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return normalized requests with event time, day, defaulted bytes, and cache hit and error flags."""
    return load_requests(spark, warehouse).select(
        *LOG_FIELDS, "event_ts", "dt", "is_cache_hit", "is_error"
    )


def drop_malformed(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Parse raw JSON lines into typed fields, dropping malformed lines."""
    return parsing.drop_corrupt(
        parsing.parse_json_lines(load(spark, warehouse, "access_log_lines"))
    ).drop("line")


def count_malformed(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count the raw JSON lines that cannot be parsed."""
    return parsing.count_corrupt(
        parsing.parse_json_lines(load(spark, warehouse, "access_log_lines"), fields=())
    )


def salvage_mistyped_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Recover requests from JSON lines whose integer fields were logged as strings or decimals."""
    recovered = normalize.default_bytes(
        parsing.recover_mistyped_records(load(spark, warehouse, "access_log_lines"))
    )
    return recovered.select(
        "file_id",
        "line_no",
        "edge_region",
        "request_id",
        *NUMERIC_FIELDS,
        "lost_fields"
    )


def parse_event_time(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each raw timestamp and its parsed event time."""
    parsed = normalize.with_event_time(load(spark, warehouse, "access_logs"))
    return parsed.select("request_id", "timestamp", "event_ts")


def derive_day(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each log row's source partition date and its derived reporting day."""
    logs = load(spark, warehouse, "access_logs").withColumn("folder", F.col("dt"))
    return normalize.with_day(normalize.with_event_time(logs)).select(
        "request_id", "timestamp", "folder", "dt"
    )


def coerce_numerics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Cast the numeric fields of each raw CSV line to integers where possible, even for corrupt lines."""
    raw_fields = parsing.split_csv_lines(load(spark, warehouse, "access_log_csv"))
    return normalize.coerce_numerics(raw_fields).select(
        "file_id", "line_no", *NUMERIC_FIELDS
    )


def default_bytes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each log row's response size, defaulting to 0 when missing."""
    return normalize.default_bytes(load(spark, warehouse, "access_logs")).select(
        "request_id", "bytes"
    )


def require_region(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Drop log rows with a missing region."""
    return normalize.require_region(load(spark, warehouse, "access_logs"))


def flag_cache_hit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each logged cache status and whether it counts as a hit."""
    flagged = normalize.flag_cache_hits(
        load(spark, warehouse, "access_logs"), get_rules(warehouse).hit_values
    )
    return flagged.select("request_id", "cache_status", "is_cache_hit")


def flag_error(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each logged HTTP status and whether it counts as an error."""
    flagged = normalize.flag_errors(
        load(spark, warehouse, "access_logs"), get_rules(warehouse).error_threshold
    )
    return flagged.select("request_id", "status", "is_error")


def request_dedup(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Deduplicate log rows that were delivered more than once."""
    return duplicates.deduplicate_requests(load(spark, warehouse, "access_logs"))


def trace_sample(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return all failed requests and a deterministic, weighted 5% sample of the rest."""
    logs = load(spark, warehouse, "access_logs")
    return sampling.sample_traces(
        logs, error_threshold=get_rules(warehouse).error_threshold
    )
