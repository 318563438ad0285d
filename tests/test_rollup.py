"""Tests for request normalization, deduplication, rollups and run records."""

import json
import math
import re
from datetime import timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.functions.requests import RequestRules
from edgetally.operators import health
from edgetally.operators.duplicates import deduplicate_requests
from edgetally.operators.normalize import normalize
from edgetally.operators.parsing import parse_json_lines
from edgetally.operators.rollup import (
    REGION_DAY,
    region_day_rollup,
    rollup_from_partials,
    rank_regions_by_error_rate,
)
from edgetally.operators.tally import merge_partials, aggregate_partials
from edgetally.plans import rollups, stored
from edgetally.plans.statements import load_statement
from edgetally.schemas import ROLLUP_SCHEMA, RUN_RECORD_SCHEMA
from tests.comparison import assert_matches_sql, assert_rows, physical_plan, rows
from tests.samples import (
    utc_timestamp,
    make_dataframe,
    make_json_line,
    logs,
    request,
    requests,
)

SCHEMA = "timestamp string, edge_region string, dt string, status long, bytes long, time_taken_ms long, cache_status string"
LATENCIES = st.integers(-5, 50) | st.integers(0, 2**31 - 1)

EDGE_CASE_ROWS = [
    ("2024-03-01T10:00:00Z", "a", None, 399, 10, 10, " hit "),
    ("2024-03-05T10:00:00Z", "a", "2024-03-01", 400, None, 30, "TCP_REFRESH_HIT"),
    ("2024-03-02T01:00:00+02:00", "a", None, None, 5, None, None),
    ("junk", "a", "2024-03-01", 200, 3_000_000_000, 20, "tcp_mem_hit"),
    ("junk", "b", None, 503, None, None, "MISS"),
    ("2024-03-01T10:00:00Z", None, "2024-03-01", 500, 99, 999, "HIT"),
]


def test_rollup_aggregates_by_region_and_day(spark):
    log_rows = [
        ("2024-06-01T12:00:00Z", "us-east-1", "2024-06-01", 200, 1000, 50, "HIT"),
        ("2024-06-01T12:01:00Z", "us-east-1", "2024-06-01", 404, 0, 120, "MISS"),
        ("2024-06-01T12:02:00Z", "eu-west-1", "2024-06-01", 500, 100, 900, "MISS"),
    ]
    rollup_df = region_day_rollup(
        make_dataframe(spark, log_rows, SCHEMA), RequestRules(400, ("HIT", "TCP_HIT"))
    )
    assert rollup_df.schema.simpleString() == ROLLUP_SCHEMA.simpleString()
    assert_rows(
        rollup_df,
        [
            (
                "us-east-1",
                "2024-06-01",
                2,
                1000,
                1,
                0.5,
                1,
                0.5,
                50.0,
                120.0,
                120.0,
                85.0,
            ),
            (
                "eu-west-1",
                "2024-06-01",
                1,
                100,
                0,
                0.0,
                1,
                1.0,
                900.0,
                900.0,
                900.0,
                900.0,
            ),
        ],
    )


def test_rate_denominators_include_rows_with_nulls(spark):
    assert_rows(
        region_day_rollup(make_dataframe(spark, EDGE_CASE_ROWS, SCHEMA)),
        [
            (
                "a",
                "2024-03-01",
                4,
                3_000_000_015,
                2,
                0.5,
                1,
                0.25,
                20.0,
                30.0,
                30.0,
                20.0,
            ),
            ("b", None, 1, 0, 0, 0.0, 1, 1.0, None, None, None, None),
        ],
    )


def test_normalize_derives_missing_dt_column_from_timestamp(spark):
    days = rows(
        normalize(make_dataframe(spark, EDGE_CASE_ROWS, SCHEMA).drop("dt")), "dt"
    )
    assert days == [("2024-03-01",), ("2024-03-05",), ("2024-03-01",), (None,), (None,)]


def test_normalize_casts_numeric_strings_and_preserves_extra_columns(spark):
    raw_df = make_dataframe(
        spark,
        [("", "a", None, "503", "-", "99999999999", "HIT")],
        SCHEMA.replace("long", "string"),
    )
    normalized_df = normalize(raw_df.selectExpr("*", "'x' AS vendor"))
    assert rows(
        normalized_df, "status", "bytes", "time_taken_ms", "is_error", "vendor"
    ) == [(503, 0, None, True, "x")]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(LATENCIES, min_size=1, max_size=120), min_size=1, max_size=6))
def test_percentiles_use_exact_nearest_rank(spark, groups):
    log_rows = [
        request(edge_region=str(n), time_taken_ms=ms)
        for n, group in enumerate(groups)
        for ms in [*group, None]
    ]
    expected = [
        (
            str(n),
            *[
                float(sorted(group)[math.ceil(Fraction(p, 100) * len(group)) - 1])
                for p in (50, 95, 99)
            ],
        )
        for n, group in enumerate(groups)
    ]
    rollup_df = region_day_rollup(logs(spark, log_rows))
    assert_rows(
        rollup_df.select(
            "edge_region", "latency_p50_ms", "latency_p95_ms", "latency_p99_ms"
        ),
        expected,
    )


def test_merged_partial_aggregates_match_full_rollup(spark):
    log_rows = [
        request(time_taken_ms=n * n % 17, status=200 + n * 10) for n in range(40)
    ]
    first_df, second_df = (
        aggregate_partials(requests(spark, batch), REGION_DAY)
        for batch in (log_rows[:9], log_rows[9:])
    )
    merged_df = rollup_from_partials(
        merge_partials(first_df.union(second_df), REGION_DAY)
    )
    assert_rows(merged_df, rows(region_day_rollup(logs(spark, log_rows))))


def test_rollup_prunes_columns_and_aggregates_before_shuffle(spark, small_warehouse):
    plan = physical_plan(rollups.region_day_rollup(spark, small_warehouse), "formatted")
    read_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert read_columns == {
        "timestamp",
        "status",
        "bytes",
        "time_taken_ms",
        "cache_status",
        "edge_region",
        "dt",
    }
    assert "PushedFilters: [IsNotNull(edge_region)]" in plan
    assert re.findall(r"\+- (Exchange|HashAggregate|Scan)", plan)[-3:] == [
        "Exchange",
        "HashAggregate",
        "Scan",
    ]


def test_ranks_regions_by_descending_error_rate_then_code(spark):
    log_rows = [
        request(edge_region=code, status=status)
        for code, status in [("c", 200), ("b", 500), ("a", 200)]
    ]
    rollup_df = region_day_rollup(
        logs(spark, [*log_rows, request(86_400, edge_region="d", status=500)])
    )
    assert rows(
        rank_regions_by_error_rate(rollup_df, "2024-06-01"),
        "edge_region",
        "report_rank",
    ) == [("b", 1), ("a", 2), ("c", 3)]
    assert rank_regions_by_error_rate(rollup_df, "2024-07-01").isEmpty()


def test_deduplication_keeps_earliest_delivered_request(spark):
    original = request(request_id="x", bytes=5)
    duplicates = [
        {**original, "delivered_at": utc_timestamp(9000), "bytes": 1},
        {**original, "bytes": None},
        {**original, "bytes": 6},
        original,
    ]
    non_duplicates = [
        request(request_id="x", edge_region="next-hop"),
        request(),
        request(),
        request(request_id=""),
    ]
    deduplicated_df = deduplicate_requests(
        logs(spark, [*duplicates, original, *non_duplicates])
    )
    assert_rows(deduplicated_df, rows(logs(spark, [original, *non_duplicates])))
    assert_rows(deduplicate_requests(deduplicated_df), rows(deduplicated_df))


def test_run_record_metrics_are_weighted_by_request_not_region(spark):
    lines = [make_json_line(edge_region="big", time_taken_ms=ms) for ms in range(1, 32)]
    lines += [
        make_json_line(
            edge_region="", status=500, cache_status="MISS", time_taken_ms=900
        )
    ]
    lines += [make_json_line(edge_region=None), "a made-up corrupt line", ""]
    outcomes_df = health.aggregate_outcomes(
        parse_json_lines(
            make_dataframe(spark, [(line,) for line in lines], "line string")
        )
    )
    run = health.Run("run-1", utc_timestamp(), "in", "out", {"feed": "a"})
    record_df = health.run_record(
        outcomes_df, run, utc_timestamp() + timedelta(seconds=1.23456)
    )
    assert record_df.schema.simpleString() == RUN_RECORD_SCHEMA.simpleString()
    assert record_df.first().asDict() == {
        "run_id": "run-1",
        "started_at": "2024-06-01T12:00:00+00:00",
        "finished_at": "2024-06-01T12:00:01.234560+00:00",
        "duration_seconds": 1.235,
        "input_path": "in",
        "output_path": "out",
        "rows_read": 32,
        "rows_written": 32,
        "corrupt_rows": 1,
        "distinct_regions": 2,
        "global_cache_hit_ratio": 0.9688,
        "global_error_rate": 0.0313,
        "global_latency_p95_ms": 31.0,
        "status": "success",
        "spark_app_id": spark.sparkContext.applicationId,
        "extra": json.dumps({"feed": "a"}),
    }


def test_run_ids_are_unique_and_prefixed_with_utc_timestamp():
    first_run = health.Run.begin("in", "out")
    second_run = health.Run.begin("in", "out")
    assert re.fullmatch(
        rf"{first_run.started_at:%Y%m%dT%H%M%S}Z-[0-9a-f]{{8}}", first_run.run_id
    )
    assert first_run.run_id != second_run.run_id
    with pytest.raises(ValueError, match="must consist of"):
        health.Run.begin("in", "out", run_id="../elsewhere")


@pytest.mark.parametrize("plan", [rollups.run_record, stored.sink_run_record])
def test_run_record_plans_match_global_health_metrics(spark, odd_warehouse, plan):
    metric_columns = rollups.global_health(spark, odd_warehouse).columns
    assert_matches_sql(
        plan(spark, odd_warehouse).select(*metric_columns),
        odd_warehouse,
        load_statement("global_health"),
    )
