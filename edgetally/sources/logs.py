"""Read raw log files delivered by the edge caches."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.parsing import (
    classify_outcome,
    parse_csv_lines,
    parse_json_lines,
)
from edgetally.schemas import LOG_FIELDS, LOG_SCHEMA, TEXT, struct_of

_LINE_PARSERS = {"json": parse_json_lines, "csv": parse_csv_lines}

# Matches a path with a dt= partition segment and no glob characters in its root.
_DAY_FOLDER = re.compile(r"(?P<root>(?:[^*?\[{]*?/)?)dt=(?P<day>[^/]+)(?P<rest>.*)")


def read_logs(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    fields: Sequence[str] = LOG_FIELDS,
) -> DataFrame:
    """Return ``dt``, ``outcome`` and the log ``fields`` of every request under ``path``.

    The path may be an unpartitioned directory, a root of ``dt=YYYY-MM-DD`` partitions, a single
    partition or a glob. ``dt`` is the partition value, or null if there is none. Malformed JSON and
    CSV lines get the outcome ``corrupt`` and null fields instead of failing the read. Other Spark
    formats are read with the fixed schema and may also supply ``dt`` as a data column.
    """
    reader = spark.read
    if partition_match := _DAY_FOLDER.fullmatch(path):
        reader = reader.option("basePath", partition_match["root"] or ".")

    if parse := _LINE_PARSERS.get(file_format.lower()):
        raw_lines = reader.text(path)
        day = F.col("dt") if "dt" in raw_lines.columns else F.lit(None)
        logs = parse(
            raw_lines.select(
                F.col("value").alias("line"), day.cast("string").alias("dt")
            ),
            fields,
        )
    else:
        typed_logs = reader.load(
            path, format=file_format, schema=struct_of(LOG_SCHEMA, dt=TEXT)
        )
        logs = typed_logs.withColumn("outcome", classify_outcome(F.col("edge_region")))
    return logs.select("dt", "outcome", *fields)


def is_day_folder(path: str) -> bool:
    """Return whether ``path`` points to a single ``dt=YYYY-MM-DD`` partition directory."""
    match = _DAY_FOLDER.fullmatch(path.rstrip("/"))
    return bool(
        match and not match["rest"] and re.fullmatch(r"\d{4}-\d\d-\d\d", match["day"])
    )


def parse_folder_day(path: str) -> str:
    """Extract the date from the path of a single day partition."""
    if not is_day_folder(path):
        raise ValueError(f"{path!r} is not a single dt=YYYY-MM-DD folder")
    return path.rstrip("/").rpartition("dt=")[2]
