"""Helpers for building small, handwritten test inputs. All addresses, IDs and tokens in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgetally.operators.normalize import normalize
from edgetally.schemas import DELIVERY_SCHEMA, DIMENSION_SCHEMA, LOG_FIELDS

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def utc_timestamp(seconds: float = 0) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def naive_timestamp(seconds: float = 0) -> datetime:
    """Return ``utc_timestamp(seconds)`` as a naive datetime, matching collected results."""
    return utc_timestamp(seconds).replace(tzinfo=None)


def request(seconds: float = 0, **changes) -> dict:
    """Build a default access log record, timestamped ``seconds`` after ``NOON`` and delivered a minute later."""
    return {
        "timestamp": utc_timestamp(seconds).isoformat(),
        "client_ip": "10.0.0.1",
        "method": "GET",
        "uri": "/index.html",
        "status": 200,
        "bytes": 100,
        "time_taken_ms": 10,
        "cache_status": "HIT",
        "edge_region": "us-east-1",
        "request_id": None,
        "dt": utc_timestamp(seconds).date().isoformat(),
        "delivered_at": utc_timestamp(seconds + 60),
        **changes,
    }


def make_json_line(seconds: float = 0, **changes) -> str:
    """Build a ``request`` record and serialize its log fields as a JSON line."""
    row = request(seconds, **changes)
    return json.dumps({name: row[name] for name in LOG_FIELDS})


def make_arrow_table(
    rows: Iterable[Mapping | tuple], schema: StructType | str
) -> pa.Table:
    """Create an Arrow table from dictionaries or tuples."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def logs(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a typed access log DataFrame from ``request`` records."""
    return make_dataframe(spark, rows, DELIVERY_SCHEMA)


def requests(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of normalized requests from ``request`` records."""
    return normalize(logs(spark, rows))


def dimension(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a region dimension DataFrame from (code, tier, name) tuples."""
    return make_dataframe(spark, rows, DIMENSION_SCHEMA)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def list_data_files(root: Path | str) -> list[str]:
    """List the data files Spark would read under ``root`` as sorted relative paths."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return sorted(
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
