"""Normalization of log rows into requests: the cleaning steps shared by every job and report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.evaluation import evaluate_once
from edgetally.functions.requests import (
    DEFAULT_ERROR_THRESHOLD,
    DEFAULT_HIT_VALUES,
    DEFAULT_RULES,
    RequestRules,
    is_cache_hit,
    is_error,
)
from edgetally.functions.times import parse_instant, utc_date
from edgetally.schemas import LOG_SCHEMA, NUMERIC_FIELDS


def normalize(logs: DataFrame, rules: RequestRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows with a null region and add ``event_ts``, ``dt``, ``is_cache_hit`` and ``is_error``.

    Redelivered rows are not deduplicated, and unknown columns are passed through.
    """
    return annotate(require_region(logs), rules)


def annotate(logs: DataFrame, rules: RequestRules = DEFAULT_RULES) -> DataFrame:
    """Apply the cleaning and derived columns of ``normalize`` without dropping any rows."""
    return (
        logs.transform(coerce_numerics)
        .transform(default_bytes)
        .transform(with_event_time)
        .transform(with_day)
        .transform(flag_cache_hits, rules.hit_values)
        .transform(flag_errors, rules.error_threshold)
    )


def require_region(logs: DataFrame) -> DataFrame:
    """Drop rows with a null region. Codes are not trimmed or case-normalized, and empty strings are kept."""
    return logs.filter(F.col("edge_region").isNotNull())


def coerce_numerics(logs: DataFrame) -> DataFrame:
    """Cast status, bytes and latency to their integer types. Values that cannot be cast become null."""
    return logs.withColumns(
        {
            name: F.col(name).try_cast(LOG_SCHEMA[name].dataType)
            for name in NUMERIC_FIELDS
        }
    )


def default_bytes(logs: DataFrame) -> DataFrame:
    """Fill null response sizes with 0 bytes."""
    return logs.fillna(0, subset=["bytes"])


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_ts``, which is null where ``timestamp`` is not valid ISO-8601."""
    return logs.withColumn("event_ts", parse_instant(F.col("timestamp")))


def with_day(logs: DataFrame) -> DataFrame:
    """Set ``dt`` to the row's input partition date, falling back to the UTC date of ``event_ts``.

    The partition date takes precedence, so reprocessing one input partition affects one day of the output.
    """
    event_day = utc_date("event_ts").cast("string")
    if "dt" not in logs.columns:
        return logs.withColumn("dt", event_day)
    return logs.withColumn("dt", F.coalesce(F.col("dt").cast("string"), event_day))


def prefilter_by_day(logs: DataFrame, day: str) -> DataFrame:
    """Keep the rows that ``with_day`` could assign to ``day``. Unlike a later filter, this is pushed down."""
    return logs.filter((F.col("dt") == day) | F.col("dt").isNull())


def flag_cache_hits(
    logs: DataFrame, hit_values: Iterable[str] = DEFAULT_HIT_VALUES
) -> DataFrame:
    """Add ``is_cache_hit``, which is never null."""
    return logs.withColumn(
        "is_cache_hit", is_cache_hit(F.col("cache_status"), hit_values)
    )


def flag_errors(logs: DataFrame, threshold: int = DEFAULT_ERROR_THRESHOLD) -> DataFrame:
    """Add ``is_error``, which is never null."""
    return logs.withColumn("is_error", is_error(F.col("status"), threshold))


def with_valid_time(requests: DataFrame) -> DataFrame:
    """Keep the requests with a non-null ``event_ts``."""
    evaluated = requests.withColumn("event_ts", evaluate_once(F.col("event_ts")))
    return evaluated.filter(F.col("event_ts").isNotNull())


def filter_valid_day(requests: DataFrame) -> DataFrame:
    """Keep the requests with a non-null ``dt``."""
    return requests.filter(F.col("dt").isNotNull())
