"""Client behavior and quality-of-experience reports based on request sequences.

Client IPs can be heavily skewed, since one proxy may carry much of the traffic. To avoid sorting
all of a client's requests, these reports collapse duplicates first and then bucket rows by time.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where
from edgetally.functions.requests import is_success
from edgetally.functions.times import (
    MINUTE,
    request_end_time,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from edgetally.functions.uris import query_parameter, uri_path
from edgetally.operators.graphs import connected_components
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import with_valid_time
from edgetally.operators.ordered import (
    with_time_buckets,
    is_within,
    later_rows_window,
    with_previous,
    without_context,
)
from edgetally.operators.tally import (
    count_requests,
    latency_percentile,
    sum_columns,
    with_latency_ranks,
)

SESSION_GAP = 30 * MINUTE
RETRY_WITHIN = MINUTE

# Video segment: /<service>/<title>/<frame height>p/<name>.ts
_SEGMENT_URI = r"^/(?:vod|live)/[^/]+/\d{1,4}p/[^/]+\.ts\z"
# Master playlist, which a player fetches first: /<service>/<title>/master.m3u8
_PLAYLIST_URI = r"^/(?:vod|live)/[^/]+/master\.m3u8\z"


def client_sessions(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each client's requests, ending a session after more than ``gap`` of inactivity.

    Requests in the same ``gap``-wide time bucket always share a session, so they are pre-aggregated
    and only the resulting partial sessions are sorted.
    """
    partial_sessions = (
        _filter_valid_client_requests(requests)
        .groupBy("client_ip", "edge_region", time_bucket_index("event_ts", gap))
        .agg(
            F.min(F.struct("event_ts", F.isnull("uri"), "uri")).alias("entry"),
            F.max("event_ts").alias("last"),
            F.count("*").alias("request_count"),
            F.sum("bytes").alias("bytes_served"),
            F.count_if("is_error").alias("error_count"),
        )
        .withColumn("first", F.col("entry.event_ts"))
    )
    client_window = Window.partitionBy("client_ip").orderBy("first")
    last_seen = F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens_session", ~is_within(last_seen, "first", gap)
        )
        .withColumn(
            "session_start",
            F.max(F.when(F.col("opens_session"), F.col("first"))).over(client_window),
        )
        .groupBy("client_ip", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            *sum_columns("request_count", "bytes_served", "error_count"),
            F.count_distinct("edge_region").alias("region_count"),
            F.min("entry")["uri"].alias("entry_uri"),
        )
    )


def client_request_bursts(requests: DataFrame, span: timedelta = MINUTE) -> DataFrame:
    """Find each client's busiest sliding window of length ``span``, with its request and error counts."""
    window = Window.partitionBy("client_ip", "time_slice").orderBy("micros")

    def rolling_sum(name: str) -> Column:
        # Subtracting two running totals takes one pass, whereas Spark recomputes a sliding frame for every row.
        running_total, lagged_total = (
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -to_micros(span))
        )
        return running_total - F.zeroifnull(lagged_total)

    per_timestamp = count_requests(
        _filter_valid_client_requests(requests), ["client_ip", "event_ts"]
    )
    peak = F.min(
        F.struct(
            -F.col("peak_requests"),
            F.col("event_ts").alias("peak_end"),
            "peak_requests",
            "peak_errors",
        )
    )
    return (
        with_time_buckets(per_timestamp, span)
        .withColumn("micros", F.unix_micros("event_ts"))
        .withColumns(
            {
                "peak_requests": rolling_sum("request_count"),
                "peak_errors": rolling_sum("error_count"),
            }
        )
        .transform(without_context)
        .groupBy("client_ip")
        .agg(*sum_columns("request_count"), peak.alias("peak"))
        .select(
            "client_ip",
            "request_count",
            "peak.peak_requests",
            "peak.peak_end",
            "peak.peak_errors",
        )
    )


def retry_recovery(requests: DataFrame, max_gap: timedelta = RETRY_WITHIN) -> DataFrame:
    """Count errors retried within ``max_gap``, and those whose retry succeeded, per region and status."""
    attempts = (
        _filter_valid_client_requests(requests.filter(F.col("uri").isNotNull()))
        .groupBy("client_ip", "uri", "event_ts", "edge_region", "status", "is_error")
        .count()
    )
    lookahead_window = later_rows_window("client_ip", "uri")
    errors = F.col("count")
    is_retried = is_within("event_ts", "next_attempt", max_gap)
    total_wait_seconds = sum_where(
        is_retried, errors * seconds_between("event_ts", "next_attempt")
    )
    return (
        with_time_buckets(attempts, max_gap, look_ahead=True)
        .withColumns(
            {
                "next_attempt": F.min("event_ts").over(lookahead_window),
                "next_success": F.min(
                    F.when(is_success(F.col("status")), F.col("event_ts"))
                ).over(lookahead_window),
            }
        )
        .transform(without_context)
        .filter("is_error")
        .groupBy("edge_region", "status")
        .agg(
            F.sum(errors).alias("error_count"),
            sum_where(is_retried, errors).alias("retried_count"),
            sum_where(
                is_retried & (F.col("next_success") == F.col("next_attempt")), errors
            ).alias("recovered_count"),
            F.try_divide(total_wait_seconds, sum_where(is_retried, errors)).alias(
                "mean_wait_seconds"
            ),
        )
    )


def region_failover_flows(
    requests: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count clients' region switches within ``max_gap``, and those that followed an error, per day."""
    events = (
        _filter_valid_client_requests(requests)
        .select("client_ip", "event_ts", "edge_region", "is_error")
        .distinct()
    )
    return (
        with_previous(events, ["client_ip"], ["edge_region", "is_error"], max_gap)
        .filter(F.col("previous.edge_region") != F.col("edge_region"))
        .groupBy(
            utc_date("event_ts").alias("event_date"),
            F.col("previous.edge_region").alias("from_region"),
            F.col("edge_region").alias("to_region"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("client_ip").alias("client_count"),
            F.count_if("previous.is_error").alias("after_error_count"),
        )
    )


def playback_quality(requests: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Report mean frame height, quality switches and failed segments per region, day and video service."""
    parts = F.split("uri", "/")
    height = F.col("height")
    segments = count_requests(
        _filter_valid_client_requests(
            requests.filter(F.col("uri").rlike(_SEGMENT_URI))
        ),
        [
            "client_ip",
            parts[1].alias("service"),
            parts[2].alias("title"),
            "event_ts",
            F.substring_index(parts[3], "p", 1).cast("int").alias("height"),
            "edge_region",
        ],
    )
    return (
        with_previous(
            segments,
            ["client_ip", "service", "title"],
            ["height", "edge_region"],
            max_gap,
        )
        .groupBy("edge_region", utc_date("event_ts").alias("event_date"), "service")
        .agg(
            F.sum("request_count").alias("segment_count"),
            F.count_distinct("client_ip").alias("viewer_count"),
            *sum_columns("error_count"),
            (F.sum(height * F.col("request_count")) / F.sum("request_count")).alias(
                "mean_height"
            ),
            F.count_if(height > F.col("previous.height")).alias("up_switches"),
            F.count_if(height < F.col("previous.height")).alias("down_switches"),
        )
    )


def video_startup(requests: DataFrame, timeout: timedelta = MINUTE) -> DataFrame:
    """Report video startup time, from master playlist request to first segment, per region and date.

    A start counts as abandoned if no later segment of that title finishes downloading from any region
    within ``timeout``. Percentiles exclude abandoned starts and are in whole milliseconds.
    Query strings are ignored. ``requests`` must be deduplicated to remove redelivered records.
    """
    path = uri_path("uri")
    starts = F.col("request_count")
    is_segment = path.rlike(_SEGMENT_URI) & is_success(F.col("status"))
    per_timestamp = (
        _filter_valid_client_requests(
            requests.filter(path.rlike(_PLAYLIST_URI) | is_segment)
        )
        .withColumns(
            {
                "is_segment": is_segment,
                "duration": F.greatest("time_taken_ms", F.lit(0)),
            }
        )
        .groupBy(
            "client_ip",
            F.substring_index(path, "/", 3).alias("title"),
            "event_ts",
            "edge_region",
        )
        .agg(
            F.count_if(~F.col("is_segment")).alias("request_count"),
            F.min(
                F.when(F.col("is_segment"), request_end_time("event_ts", "duration"))
            ).alias("arrived"),
        )
    )
    startup_ms = F.floor(micros_between("event_ts", "playing") / 1000)
    keys = ["edge_region", "event_date"]
    startup_histogram = (
        with_time_buckets(per_timestamp, timeout, look_ahead=True)
        .withColumn(
            "playing", F.min("arrived").over(later_rows_window("client_ip", "title"))
        )
        .transform(without_context)
        .filter(starts > 0)
        .withColumn("event_date", utc_date("event_ts"))
        .groupBy(
            *keys,
            F.when(is_within("event_ts", "playing", timeout), startup_ms).alias(
                "time_taken_ms"
            ),
        )
        .agg(*sum_columns("request_count"))
    )
    return (
        with_latency_ranks(startup_histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum(starts).alias("start_count"),
            sum_where(F.isnull("time_taken_ms"), starts).alias("abandoned_count"),
            *[
                latency_percentile(Fraction(percent, 100)).alias(
                    f"startup_p{percent}_ms"
                )
                for percent in (50, 95)
            ],
        )
    )


def shared_token_groups(requests: DataFrame, token_param: str = "token") -> DataFrame:
    """Find connected components of clients that share signed URL tokens. A large group indicates a leaked URL.

    Each client is linked to the token's minimum client IP instead of to every other client, so a
    token with a million clients adds only a million edges.
    """
    client_tokens = checkpointed(
        requests.filter(
            F.col("client_ip").isNotNull() & F.col("uri").contains(f"{token_param}=")
        )
        .select("client_ip", query_parameter("uri", token_param).alias("token"))
        .filter(F.col("token") != "")
        .distinct()
    )
    anchors = client_tokens.groupBy("token").agg(F.min("client_ip").alias("anchor"))
    edges = join_lookup(client_tokens, anchors, ["token"])
    components = connected_components(
        edges.select("client_ip", "anchor").toDF("source", "target")
    )
    clients = checkpointed(
        edges.groupBy("client_ip")
        .agg(F.count_if(F.col("client_ip") == F.col("anchor")).alias("anchored_tokens"))
        .join(components.withColumnRenamed("node", "client_ip"), "client_ip", "left")
        .withColumn("component", F.coalesce("component", "client_ip"))
    )
    groups = clients.groupBy("component").agg(
        F.min("client_ip").alias("group_ip"),
        F.count("*").alias("group_clients"),
        F.sum("anchored_tokens").alias("group_tokens"),
    )
    return join_lookup(clients, groups, ["component"]).drop(
        "component", "anchored_tokens"
    )


def _filter_valid_client_requests(requests: DataFrame) -> DataFrame:
    return with_valid_time(requests.filter(F.col("client_ip").isNotNull()))
