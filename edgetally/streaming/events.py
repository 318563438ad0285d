"""Streaming jobs with append-only output: alerts, deduplicated requests, sessions and failure recovery."""

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.numbers import ratio_at_least, safe_ratio
from edgetally.functions.requests import is_non_empty, is_success
from edgetally.functions.times import HOUR, MINUTE, add_duration
from edgetally.operators.ordered import is_within, later_rows_window
from edgetally.operators.regions import enrich
from edgetally.reports.clients import RETRY_WITHIN, SESSION_GAP
from edgetally.schemas import DOUBLE, INSTANT, INT, LONG, TEXT, struct_of
from edgetally.streaming.feeds import after_watermark
from edgetally.streaming.job import (
    EventTimeJob,
    file_sink,
    format_interval,
    write_batch,
)


@dataclass(frozen=True)
class ErrorAlerts(EventTimeJob):
    """Alerts, enriched with the region tier, for sliding windows with an error rate of at least ``bad_share``.

    A window is evaluated only after it closes, so alerts are never retracted or duplicated.
    """

    dimension: DataFrame | None = None
    width: timedelta = HOUR
    step: timedelta = 15 * MINUTE
    min_requests: int = 5
    bad_share: Fraction = Fraction(1, 4)

    result_schema = struct_of(
        edge_region=TEXT,
        window_start=INSTANT,
        request_count=LONG,
        error_count=LONG,
        error_rate=DOUBLE,
        region_tier=TEXT,
    )

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Append windows that meet the alert thresholds as the watermark closes them."""
        request_count = F.col("request_count")
        error_count = F.col("error_count")
        alerts = (
            requests.groupBy(
                "edge_region",
                F.window(
                    "clock", format_interval(self.width), format_interval(self.step)
                ),
            )
            .agg(
                F.count("*").alias("request_count"),
                F.count_if("is_error").alias("error_count"),
            )
            .filter(
                (request_count >= self.min_requests)
                & ratio_at_least(error_count, request_count, self.bad_share)
            )
            .withColumns(
                {
                    "window_start": self.clock.true_time("window.start"),
                    "error_rate": safe_ratio(error_count, request_count),
                }
            )
        )
        return file_sink(
            enrich(alerts, self.dimension).drop("window", "region_display_name"),
            self.table_path,
        )


@dataclass(frozen=True)
class RequestDedup(EventTimeJob):
    """Deduplicates requests, emitting each in the micro-batch where it first arrives.

    The deduplication key is request id, region and event time. Rows without an id are not deduplicated.
    """

    sets_aside: bool = True

    result_schema = struct_of(
        request_id=TEXT,
        edge_region=TEXT,
        event_ts=INSTANT,
        client_ip=TEXT,
        uri=TEXT,
        status=INT,
        bytes=LONG,
    )

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Deduplicate requests, keeping state for each key until the watermark passes it.

        This uses an aggregation because ``dropDuplicates`` would shuffle every duplicate of a key to
        the same task. Update mode only emits keys present in the current micro-batch, so a request
        is new if all its occurrences so far share the same batch timestamp.
        """
        key_columns = ["request_id", "edge_region", "event_ts"]
        value_columns = ["client_ip", "uri", "status", "bytes"]
        has_id = is_non_empty(F.col("request_id"))
        deduplicated = (
            requests.filter(after_watermark(has_id))
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*key_columns, "clock")
            .agg(
                F.first(F.struct(*value_columns)).alias("copy"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select(*key_columns, "copy.*")
        )
        output_df = deduplicated.union(
            requests.filter(after_watermark(~has_id)).select(
                *key_columns, *value_columns
            )
        )
        return output_df.writeStream.outputMode("update").foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, self.table_path, batch_id)


@dataclass(frozen=True)
class ClientSessions(EventTimeJob):
    """Sessionizes requests by client, emitting sessions once no on-time request can extend or merge them."""

    gap: timedelta = SESSION_GAP

    result_schema = struct_of(
        client_ip=TEXT,
        session_start=INSTANT,
        session_end=INSTANT,
        request_count=LONG,
        bytes_served=LONG,
        error_count=LONG,
    )

    def wanted(self) -> Column:
        """Filter out requests with a null client IP."""
        return F.col("client_ip").isNotNull()

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Append the sessions as the watermark closes them."""
        sessions = requests.groupBy(
            "client_ip", F.session_window("clock", format_interval(self.gap))
        ).agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("request_count"),
            F.sum(F.zeroifnull("bytes")).alias("bytes_served"),
            F.count_if("is_error").alias("error_count"),
        )
        return file_sink(sessions.drop("session_window"), self.table_path)


@dataclass(frozen=True)
class FailureRecovery(EventTimeJob):
    """Matches each failure to the next success, if any, for the same client and URI in the ``within`` interval.

    A stream-stream join would pair every failure with every nearby success, causing a row explosion
    in a retry storm. Instead, state is aggregated per timestamp. Once the watermark passes a time slice
    plus its ``within`` lookahead, the rows are emitted together and matched in a single pass.
    """

    within: timedelta = RETRY_WITHIN

    result_schema = struct_of(
        client_ip=TEXT, uri=TEXT, failed_at=INSTANT, status=INT, recovered_at=INSTANT
    )

    @property
    def slice_width(self) -> timedelta:
        """Duration of the event-time slice whose failures are evaluated together."""
        return 4 * self.within

    def wanted(self) -> Column:
        """Keep failed and successful requests with a non-null client IP and URI."""
        return (
            F.isnotnull("client_ip")
            & F.isnotnull("uri")
            & (F.col("is_error") | is_success(F.col("status")))
        )

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Buffer per-timestamp aggregates in state until the watermark closes their window."""
        sliding_window = F.window(
            "clock",
            format_interval(self.slice_width + self.within),
            format_interval(self.slice_width),
        )
        events = requests.groupBy(
            sliding_window,
            "client_ip",
            "uri",
            F.unix_micros("event_ts").alias("micros"),
        ).agg(
            F.max(F.when(F.col("is_error"), F.col("status"))).alias("status"),
            F.bool_or(is_success(F.col("status"))).alias("succeeded"),
        )
        return events.writeStream.foreachBatch(self._decide)

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        next_success = F.min(F.when(F.col("succeeded"), F.col("event_ts"))).over(
            later_rows_window("client_ip", "uri")
        )
        recovery_results = (
            batch_df.withColumn("event_ts", F.timestamp_micros("micros"))
            .withColumn("time_slice", self.clock.true_time("window.start"))
            .withColumn("next_success", next_success)
            .filter(
                F.col("status").isNotNull()
                & (F.col("event_ts") < add_duration("time_slice", self.slice_width))
            )
            .select(
                "client_ip",
                "uri",
                F.col("event_ts").alias("failed_at"),
                "status",
                F.when(
                    is_within("event_ts", "next_success", self.within),
                    F.col("next_success"),
                ).alias("recovered_at"),
            )
        )
        write_batch(recovery_results, self.table_path, batch_id)
