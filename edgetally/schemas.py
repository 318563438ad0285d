"""Schemas of all datasets that the library reads and writes.

Schemas are always explicit and never inferred: inference costs a pass over the data, fails
on an empty table and would read a region partition named ``042`` as the number 42.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG, INSTANT = BooleanType(), TimestampType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Return a schema with the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields that an edge cache logs for a request, in CSV column order.
LOG_SCHEMA = struct_of(
    timestamp=TEXT,
    client_ip=TEXT,
    method=TEXT,
    uri=TEXT,
    status=INT,
    bytes=LONG,
    time_taken_ms=INT,
    cache_status=TEXT,
    edge_region=TEXT,
    request_id=TEXT,
)
LOG_FIELDS = tuple(LOG_SCHEMA.names)
NUMERIC_FIELDS = tuple(field.name for field in LOG_SCHEMA if field.dataType != TEXT)

# A parsed request with its date partition and the delivery timestamp of its source file.
DELIVERY_SCHEMA = struct_of(LOG_SCHEMA, dt=TEXT, delivered_at=INSTANT)

# An unparsed line with its source file, line number and date partition.
RAW_LINE_SCHEMA = struct_of(file_id=LONG, line_no=LONG, dt=TEXT, line=TEXT)

REGION_ATTRIBUTES = struct_of(region_tier=TEXT, region_display_name=TEXT)
DIMENSION_SCHEMA = struct_of(struct_of(edge_region=TEXT), REGION_ATTRIBUTES)

ROLLUP_SCHEMA = struct_of(
    edge_region=TEXT,
    dt=TEXT,
    request_count=LONG,
    bytes_served=LONG,
    cache_hit_count=LONG,
    cache_hit_ratio=DOUBLE,
    error_count=LONG,
    error_rate=DOUBLE,
    latency_p50_ms=DOUBLE,
    latency_p95_ms=DOUBLE,
    latency_p99_ms=DOUBLE,
    latency_avg_ms=DOUBLE,
)
ENRICHED_ROLLUP_SCHEMA = struct_of(ROLLUP_SCHEMA, REGION_ATTRIBUTES)

RUN_RECORD_SCHEMA = struct_of(
    run_id=TEXT,
    started_at=TEXT,
    finished_at=TEXT,
    duration_seconds=DOUBLE,
    input_path=TEXT,
    output_path=TEXT,
    rows_read=LONG,
    rows_written=LONG,
    corrupt_rows=LONG,
    distinct_regions=LONG,
    global_cache_hit_ratio=DOUBLE,
    global_error_rate=DOUBLE,
    global_latency_p95_ms=DOUBLE,
    status=TEXT,
    spark_app_id=TEXT,
    extra=TEXT,
)
