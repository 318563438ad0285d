"""Tests for streaming jobs, which are stopped and restarted after each input batch."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from edgetally.schemas import RAW_LINE_SCHEMA
from edgetally.sources.warehouse import load
from edgetally.streaming import feeds
from edgetally.streaming.dashboards import RegionFreshness, TopPaths, WindowHealth
from edgetally.streaming.events import (
    ClientSessions,
    ErrorAlerts,
    FailureRecovery,
    RequestDedup,
)
from edgetally.streaming.tables import StreamingLanding, StreamingRollup
from tests.comparison import assert_rows, query, rows
from tests.samples import (
    utc_timestamp,
    dimension,
    make_dataframe,
    make_json_line,
    logs,
    naive_timestamp,
    request,
    write_lines,
)

MINUTE, HOUR, DAY = 60, 3600, 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    def run_batch(job, *log_rows, heartbeat_at=None):
        logs(spark, log_rows).coalesce(1).write.parquet(inbox, mode="append")
        if heartbeat_at is not None:
            feeds.send_heartbeat(spark, inbox, utc_timestamp(heartbeat_at))
        job.run(feeds.delivery_feed(spark, inbox))
        return job.read(spark)

    return run_batch


def delete_last_commit(root: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    max(
        Path(root, "checkpoints", "result", "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    ).unlink()


def test_every_row_is_either_timely_or_quarantined(spark, odd_warehouse):
    logs_df = load(spark, odd_warehouse, "access_logs")
    policy = feeds.EventTimePolicy(lead=timedelta(days=2))
    timely_df = feeds.timely_requests(logs_df, F.lit(True), policy)
    assert_rows(
        timely_df.select("uri", "event_ts"),
        query(odd_warehouse, "SELECT uri, event_ts FROM timely_requests"),
    )
    quarantined_df = feeds.untimely_rows(logs_df, policy).drop("reason")
    assert_rows(
        quarantined_df.union(timely_df.select(*quarantined_df.columns)), rows(logs_df)
    )


def test_pre_epoch_request_is_counted_with_lead_and_quarantined_without(
    spark, tmp_path, deliver
):
    default_job = WindowHealth(str(tmp_path / "plain"))
    job_with_lead = WindowHealth(
        str(tmp_path / "leading"), clock=feeds.EventTimePolicy(lead=timedelta(days=365))
    )
    assert deliver(default_job, request(-20_000 * DAY)).isEmpty()
    assert rows(spark.read.parquet(default_job.set_aside_path), "reason") == [
        ("too_late",)
    ]
    assert rows(deliver(job_with_lead), "window_start", "request_count") == [
        (naive_timestamp(-20_000 * DAY), 1)
    ]


def test_windows_are_emitted_immediately_and_updated_by_late_events(
    spark, root, deliver
):
    job = WindowHealth(root)
    columns = ("window_start", "request_count", "error_count", "latency_p95_ms")
    on_time_request = request(2 * HOUR, delivered_at=utc_timestamp(2 * HOUR))
    first_df = deliver(
        job, request(0), request(5 * MINUTE, time_taken_ms=None), on_time_request
    )
    later_windows = [
        (naive_timestamp(5 * MINUTE), 1, 0, None),
        (naive_timestamp(2 * HOUR), 1, 0, 10.0),
    ]
    assert_rows(
        first_df.select(*columns), [(naive_timestamp(), 1, 0, 10.0), *later_windows]
    )

    max_delay_request = request(
        0, status=500, time_taken_ms=80, delivered_at=utc_timestamp(2 * HOUR)
    )
    quarantined_by_reason = {
        "too_late": request(0, delivered_at=utc_timestamp(2 * HOUR + 1e-6)),
        "from_the_future": request(9 * DAY, delivered_at=utc_timestamp(2 * HOUR)),
        "no_time": request(2 * HOUR, timestamp="-"),
        "no_region": request(2 * HOUR, edge_region=None),
    }
    second_df = deliver(
        job, max_delay_request, *quarantined_by_reason.values(), heartbeat_at=3 * HOUR
    )
    assert_rows(
        second_df.select(*columns), [(naive_timestamp(), 2, 1, 80.0), *later_windows]
    )
    quarantined_df = spark.read.parquet(job.set_aside_path).select(
        "reason", "timestamp"
    )
    assert_rows(
        quarantined_df,
        [(reason, row["timestamp"]) for reason, row in quarantined_by_reason.items()],
    )


def test_alert_is_emitted_exactly_once_after_window_closes(spark, root, deliver):
    job = ErrorAlerts(
        root,
        dimension=dimension(spark, ("bad", "primary", None)),
        step=timedelta(hours=1),
    )
    errors = [
        request(n, edge_region=code, status=500)
        for code in ("bad", "recovers")
        for n in range(5)
    ]
    assert deliver(job, *errors).isEmpty()
    successes = [
        request(HOUR - 1, edge_region=code) for code in ["bad"] * 15 + ["recovers"] * 16
    ]
    expected_alerts = [("bad", naive_timestamp(), 20, 5, 0.25, "primary")]
    assert_rows(deliver(job, *successes, heartbeat_at=DAY), expected_alerts)
    delete_last_commit(root)
    assert_rows(deliver(job), expected_alerts)


def test_duplicates_are_dropped_within_and_across_batches(root, deliver):
    job = RequestDedup(root)
    original = request(request_id="x")
    first_df = deliver(
        job, original, original, request(), request(), request(request_id="")
    )
    assert_rows(first_df.select("request_id"), [("x",), (None,), (None,), ("",)])
    delete_last_commit(root)
    duplicate = {**original, "bytes": 7, "delivered_at": utc_timestamp(2 * HOUR)}
    second_df = deliver(
        job,
        duplicate,
        {**duplicate, "edge_region": "next-hop"},
        request(1, request_id="x", bytes=8),
    )
    assert_rows(
        second_df.filter("request_id = 'x'").select("bytes"), [(100,), (7,), (8,)]
    )
    assert second_df.count() == 6


def test_deduplication_preserves_null_values(root, deliver):
    null_fields = dict.fromkeys(["client_ip", "uri", "status", "bytes"])
    result_df = deliver(
        RequestDedup(root),
        request(request_id="x", **null_fields),
        request(**null_fields),
    )
    assert rows(result_df, *null_fields) == [(None,) * 4] * 2


def test_late_event_merges_two_open_sessions(root, deliver):
    job = ClientSessions(root)
    assert deliver(
        job, request(0), request(HOUR, status=404), request(HOUR, client_ip=None)
    ).isEmpty()
    late_request = request(
        30 * MINUTE, bytes=None, delivered_at=utc_timestamp(2 * HOUR)
    )
    next_session_start = 90 * MINUTE + 1e-6
    assert_rows(
        deliver(job, late_request, request(next_session_start), heartbeat_at=DAY),
        [
            ("10.0.0.1", naive_timestamp(), naive_timestamp(HOUR), 3, 200, 1),
            (
                "10.0.0.1",
                naive_timestamp(next_session_start),
                naive_timestamp(next_session_start),
                1,
                100,
                0,
            ),
        ],
    )


def test_failures_are_matched_to_successes_regardless_of_arrival_order(root, deliver):
    job = FailureRecovery(root)
    first_batch = [
        request(239, uri="/a", status=500),
        request(239, uri="/a", status=404),
        request(10, uri="/b"),
    ]
    assert deliver(job, *first_batch).isEmpty()
    second_batch = [
        request(299, uri="/a", edge_region="other"),
        request(0, uri="/b", status=503, delivered_at=utc_timestamp(HOUR)),
        request(300, uri="/c", status=500),
        request(300, uri="/c"),
        request(360.000001, uri="/c"),
    ]
    assert_rows(
        deliver(job, *second_batch, heartbeat_at=DAY).drop("client_ip"),
        [
            ("/a", naive_timestamp(239), 500, naive_timestamp(299)),
            ("/b", naive_timestamp(0), 503, naive_timestamp(10)),
            ("/c", naive_timestamp(300), 500, None),
        ],
    )


def test_path_entering_top_n_includes_counts_from_earlier_batches(root, deliver):
    job = TopPaths(root, limit=2)
    cache_hits = [request(uri=uri) for uri in ["/a", "/a", "/a", "/b", "/b?x", None]]
    first_df = deliver(job, *cache_hits, request(uri="/c", cache_status=None))
    assert_rows(first_df.drop("hour_start"), [(1, "/a", 3, 0), (2, "/b", 2, 0)])
    second_df = deliver(job, request(uri="/c"), request(uri="/c"))
    assert_rows(
        second_df,
        [(naive_timestamp(), 1, "/a", 3, 0), (naive_timestamp(), 2, "/c", 3, 1)],
    )


def test_inactive_regions_become_stale_as_others_report(spark, root, deliver):
    job = RegionFreshness(
        root,
        dimension(spark, ("a", None, None), ("a", "x", None), ("silent", None, None)),
    )
    first_df = deliver(
        job, request(edge_region="a"), request(30 * MINUTE, edge_region="b")
    )
    assert dict(rows(first_df, "edge_region", "stale")) == {
        "a": False,
        "b": False,
        "silent": True,
    }
    assert_rows(
        deliver(job, request(DAY, edge_region="b", delivered_at=utc_timestamp(HOUR))),
        [
            ("a", 1, naive_timestamp(MINUTE), naive_timestamp(), True),
            ("b", 2, naive_timestamp(HOUR), naive_timestamp(30 * MINUTE), False),
            ("silent", 0, None, None, True),
        ],
    )


def test_streaming_rollup_counts_replayed_batch_once(spark, root, inbox):
    job = StreamingRollup(root, dimension(spark, ("us-east-1", "primary", "East")))
    write_lines(
        Path(inbox, "dt=2024-06-02", "1.jsonl"),
        make_json_line(),
        "a made-up corrupt line",
    )
    write_lines(Path(inbox, "dt=2024-06-01", "2.jsonl"), make_json_line(edge_region=""))
    job.run(feeds.log_file_feed(spark, inbox, files_per_batch=1))
    delete_last_commit(root)
    write_lines(
        Path(inbox, "dt=2024-06-02", "3.jsonl"), make_json_line(time_taken_ms=30)
    )
    job.run(feeds.log_file_feed(spark, inbox))
    assert_rows(
        job.read(spark).select(
            "edge_region", "dt", "request_count", "latency_p99_ms", "region_tier"
        ),
        [
            ("", "2024-06-01", 1, 10.0, None),
            ("us-east-1", "2024-06-02", 2, 30.0, "primary"),
        ],
    )


def test_streaming_landing_writes_lines_and_batch_records_exactly_once(
    spark, root, inbox
):
    job = StreamingLanding(root)
    for file_id, lines in enumerate(
        [
            [make_json_line(), "made-up junk", ""],
            [make_json_line(), make_json_line(edge_region=None)],
        ]
    ):
        raw_rows = [
            (file_id, line_number, "2024-06-01", line)
            for line_number, line in enumerate(lines, 1)
        ]
        make_dataframe(spark, raw_rows, RAW_LINE_SCHEMA).coalesce(1).write.parquet(
            inbox, mode="append"
        )
        job.run(feeds.raw_line_feed(spark, inbox))
        delete_last_commit(root)
    assert_rows(
        job.read(spark).drop("dt"),
        [("kept", 2, 2, 200), ("corrupt", 1, 1, 0), ("no_region", 1, 1, 0)],
    )
    assert_rows(job.records(spark), [(0, 1, 0, 1), (1, 1, 1, 0)])


def test_query_failure_stops_all_job_queries(spark, root, deliver):
    class FailingPublishJob(WindowHealth):
        def _publish(self, batch_df, batch_id):
            raise OSError("disk lost")

    with pytest.raises(StreamingQueryException, match="disk lost"):
        deliver(FailingPublishJob(root), request())
    assert not spark.streams.active


@pytest.mark.parametrize(
    "feed", [feeds.delivery_feed, feeds.raw_line_feed, feeds.log_file_feed]
)
def test_file_with_month_old_mtime_is_read_after_restart(spark, inbox, root, feed):
    input_df = (
        logs(spark, [request()]).withColumn("line", F.lit(make_json_line())).coalesce(1)
    )
    writer = (
        input_df.select("line").write.format("text")
        if feed is feeds.log_file_feed
        else input_df.write
    )
    for age_seconds in (0, 30 * DAY):
        existing_files = set(Path(inbox).glob("part-*"))
        writer.save(inbox, mode="append")
        for file in set(Path(inbox).glob("part-*")) - existing_files:
            os.utime(file, (file.stat().st_mtime - age_seconds,) * 2)
        stream_writer = feed(spark, inbox).writeStream.trigger(availableNow=True)
        stream_writer.start(
            f"{root}/copy", checkpointLocation=f"{root}/checkpoint"
        ).awaitTermination()
    assert spark.read.parquet(f"{root}/copy").count() == 2
