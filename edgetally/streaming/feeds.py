"""Streaming sources and the event-time rules that determine which rows are on time."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from edgetally.functions.evaluation import evaluate_once
from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    add_duration,
)
from edgetally.operators.normalize import flag_cache_hits, flag_errors, with_event_time
from edgetally.schemas import DELIVERY_SCHEMA, FLAG, RAW_LINE_SCHEMA, struct_of

FEED_SCHEMA = struct_of(DELIVERY_SCHEMA, is_heartbeat=FLAG)

# With the default maxFileAge, Spark silently skips files a week older than the newest one it has seen.
_NO_EXPIRY = f"{2**62}ms"


@dataclass(frozen=True)
class EventTimePolicy:
    """Event-time settings for a streaming job. ``max_delay`` is the allowed lateness of a request.

    Spark's watermark starts at the Unix epoch, so earlier events are late by default. For a feed
    with pre-1970 events, set ``lead`` to a whole number of days to shift the watermark column forward.
    """

    max_delay: timedelta = 2 * HOUR
    lead: timedelta = timedelta(0)

    def true_time(self, shifted_ts: Column | str) -> Column:
        """Convert ``shifted_ts`` back to event time by subtracting ``lead``."""
        return add_duration(shifted_ts, -self.lead)


DEFAULT_EVENT_TIME_POLICY = EventTimePolicy()


def delivery_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed log rows from Parquet files under ``path``, in delivery order."""
    return _stream_reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(path)


def raw_line_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines, with their file and line numbers, from Parquet files under ``path``."""
    return _stream_reader(spark, files_per_batch).schema(RAW_LINE_SCHEMA).parquet(path)


def log_file_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line`` and ``dt`` from text files in the ``dt=`` partitions under ``path``."""
    # Parse the date from the file path, since there may be no directories yet for partition discovery.
    partition_date = F.regexp_extract(
        "_metadata.file_path", r".*/dt=(\d{4}-\d\d-\d\d)/", 1
    )
    text_df = _stream_reader(spark, files_per_batch).text(
        path, recursiveFileLookup=True
    )
    return text_df.select(
        F.col("value").alias("line"), F.nullif(partition_date, F.lit("")).alias("dt")
    )


def send_heartbeat(spark: SparkSession, path: str, now: datetime) -> None:
    """Append a heartbeat row signalling that the delivery feed is complete up to ``now``.

    The watermark only advances when rows arrive, so without heartbeats an idle or finished feed
    would keep its last windows and sessions open indefinitely.
    """
    heartbeat_df = spark.range(0, 1, 1, 1).select(
        F.lit(now).alias("delivered_at"), F.lit(True).alias("is_heartbeat")
    )
    heartbeat_df.write.parquet(path, mode="append")


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    """Return the rows of a delivery feed that are not heartbeats."""
    if "is_heartbeat" not in feed.columns:
        return feed
    return feed.filter(~F.col("is_heartbeat").eqNullSafe(True)).drop("is_heartbeat")


def untimely_rows(
    feed: DataFrame, policy: EventTimePolicy = DEFAULT_EVENT_TIME_POLICY
) -> DataFrame:
    """Return the late or invalid rows that ``timely_requests`` rejects, with a ``reason`` column added."""
    reason = evaluate_once(_rejection_reason(policy))
    classified_df = with_event_time(drop_heartbeats(feed)).withColumn("reason", reason)
    return classified_df.filter(F.col("reason").isNotNull()).drop("event_ts")


def timely_requests(
    feed: DataFrame,
    predicate: Column,
    policy: EventTimePolicy = DEFAULT_EVENT_TIME_POLICY,
    rules: RequestRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the on-time requests that match ``predicate``, watermarked on the ``clock`` column.

    Lateness is determined per row, independent of micro-batch boundaries. On-time rows never fall
    behind the watermark, and future timestamps from a cache with clock skew cannot advance it.
    All other rows contribute their delivery time to the watermark before they are dropped.

    Adds ``event_ts``, ``is_cache_hit`` and ``is_error`` and leaves the logged values unchanged.
    """
    is_included = F.coalesce(
        _rejection_reason(policy).isNull() & predicate, F.lit(False)
    )
    effective_ts = F.when(F.col("counts"), F.col("event_ts")).otherwise(
        F.col("delivered_at")
    )
    return (
        with_event_time(feed)
        .transform(flag_cache_hits, rules.hit_values)
        .transform(flag_errors, rules.error_threshold)
        .withColumn("counts", is_included)
        .withColumn("clock", add_duration(effective_ts, policy.lead))
        .withWatermark("clock", f"{policy.max_delay // SECOND + 1} seconds")
        .filter(after_watermark(F.col("counts")))
        .drop("counts")
    )


def after_watermark(condition: Column) -> Column:
    """Wrap a filter on watermarked requests so that the rows it drops still advance the watermark.

    Spark pushes a predicate below the watermark unless it references the watermark column.
    """
    return F.when(condition, F.col("clock")).eqNullSafe(F.col("clock")) & F.isnotnull(
        "clock"
    )


def _rejection_reason(policy: EventTimePolicy) -> Column:
    delay = micros_between("event_ts", "delivered_at")
    is_before_initial_watermark = F.unix_micros("event_ts") <= -to_micros(policy.lead)
    return (
        F.when(F.col("edge_region").isNull(), "no_region")
        .when(delay.isNull(), "no_time")
        .when(delay < 0, "from_the_future")
        .when(
            (delay > to_micros(policy.max_delay)) | is_before_initial_watermark,
            "too_late",
        )
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _NO_EXPIRY)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
