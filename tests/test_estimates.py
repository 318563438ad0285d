"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from edgetally.plans import cleaning, stored, traffic
from edgetally.reports import sketches
from tests import brute_force
from tests.comparison import assert_rows, query, rows


@pytest.fixture(params=["medium_warehouse", "odd_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_requests(spark):
    """Return requests whose cardinality far exceeds the capacity of any sketch.

    Region ``b`` has URIs 0 to 149,999, and region ``a`` has a third of them.
    """
    return spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id < 150000, 'b', 'a') AS edge_region",
        "'2024-06-01' AS dt",
        "CASE WHEN id % 400 = 0 THEN 'busy' WHEN id % 1100 = 1 THEN 'quiet' ELSE string(id) END AS client_ip",
        "string(id % 150000) AS uri",
        "int(id * 10007 % 2000000) - 1000 AS time_taken_ms",
    )


def test_audience_estimates_at_every_grain(spark, warehouse):
    exact = query(
        warehouse,
        """
        SELECT ['region_day', 'region', 'day', 'all'][grouping(edge_region, dt) + 1], edge_region, dt,
            count(*), count(DISTINCT client_ip), count(DISTINCT uri)
        FROM requests GROUP BY CUBE (edge_region, dt)
        """,
    )
    estimates = {
        row[:3]: row[3:]
        for row in rows(stored.approx_distinct_audience(spark, warehouse))
    }
    assert len(estimates) == len(exact)
    for *key, request_count, distinct_clients, distinct_uris in exact:
        assert estimates[tuple(key)][0] == request_count
        assert estimates[tuple(key)][1:] == pytest.approx(
            (distinct_clients, distinct_uris), rel=0.05
        )


def test_audience_sketches_have_bounded_size_and_ignore_duplicates(many_requests):
    summaries = sketches.audience_sketches(many_requests)
    assert summaries.agg(F.max(F.octet_length("uris"))).first()[0] < 150_000
    baseline, with_duplicates = (
        rows(
            sketches.audience_from_sketches(sketch_df).orderBy("grain", "edge_region"),
            "uri_estimate",
        )
        for sketch_df in (
            summaries,
            sketches.audience_sketches(
                many_requests.union(many_requests).repartition(5)
            ),
        )
    )
    assert baseline == with_duplicates
    assert baseline[0][0] == pytest.approx(150_000, rel=0.05)


def test_percentiles_from_summaries_are_within_half_a_percent(spark, warehouse):
    groups = defaultdict(list)
    for region, week, latency in query(
        warehouse,
        """
        SELECT edge_region, date_trunc('week', dt::DATE)::DATE, time_taken_ms FROM requests
        WHERE dt IS NOT NULL AND time_taken_ms IS NOT NULL ORDER BY time_taken_ms
        """,
    ):
        for key in [
            ("region_week", region, week),
            ("region", region, None),
            ("all", None, None),
        ]:
            groups[key].append(latency)
    estimates = {
        row[:3]: row[3:]
        for row in rows(stored.mergeable_latency_percentiles(spark, warehouse))
    }
    assert estimates.keys() == groups.keys()
    for key, latencies in groups.items():
        exact = [
            brute_force.nearest_rank(latencies, Fraction(percentile, 100))
            for percentile in (50, 95, 99)
        ]
        assert estimates[key][:2] == pytest.approx(
            (len(latencies), fmean(latencies)), rel=1e-12
        )
        assert estimates[key][2:] == pytest.approx(exact, rel=0.005)


def test_latency_summaries_have_bounded_size(many_requests):
    assert (
        sketches.latency_summaries(many_requests)
        .agg(F.max(F.size("buckets")))
        .first()[0]
        < 5000
    )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, warehouse):
    estimates = rows(traffic.approx_heavy_hitters(spark, warehouse))
    for kind, column in [("client", "client_ip"), ("path", "path")]:
        exact = dict(
            query(
                warehouse,
                f"SELECT {column}, count(*) FROM requests WHERE {column} IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(exact.values())
        reported = {
            item: count
            for row_kind, item, count, row_total in estimates
            if (row_kind, row_total) == (kind, total)
        }
        assert {
            item for item, count in exact.items() if count >= total * 0.002
        } <= reported.keys()
        for item, count in reported.items():
            assert (
                exact[item] >= total * 0.001
                and abs(count - exact[item]) <= total * 0.001
            )


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(many_requests):
    [(kind, item, count, total)] = rows(sketches.heavy_hitters(many_requests))
    assert (kind, item, total) == ("client", "busy", 200_000)
    assert count == pytest.approx(500, abs=200)


def test_content_overlap_approximates_jaccard_for_all_region_pairs(spark, warehouse):
    paths = query(
        warehouse,
        "SELECT edge_region, list(DISTINCT path) FROM requests WHERE uri IS NOT NULL GROUP BY 1",
    )
    exact = {
        (a, b): len({*x} & {*y}) / len({*x, *y})
        for (a, x), (b, y) in combinations(sorted(paths), 2)
    }
    estimates = {
        (a, b): overlap
        for a, b, overlap in rows(
            traffic.approx_region_content_overlap(spark, warehouse)
        )
    }
    assert estimates == pytest.approx(exact, abs=0.02)


def test_content_overlap_when_cardinality_exceeds_sketch_capacity(many_requests):
    assert rows(sketches.region_content_overlap(many_requests)) == [
        ("a", "b", pytest.approx(1 / 3, abs=0.02))
    ]


def test_each_region_pair_is_emitted_once_across_blocks(spark):
    single_path_regions = spark.range(150).selectExpr(
        "string(id) AS edge_region", "string(id % 2) AS uri"
    )
    expected = [
        (a, b, float(int(a) % 2 == int(b) % 2))
        for a, b in combinations(sorted(map(str, range(150))), 2)
    ]
    assert_rows(sketches.region_content_overlap(single_path_regions), expected)


def test_trace_sample_keeps_all_failures_and_samples_by_request_id(spark, warehouse):
    traces = query(
        warehouse,
        "SELECT request_id, count(*), bool_or(is_error) FROM requests WHERE request_id <> '' GROUP BY 1",
    )
    sample = Counter(
        rows(cleaning.trace_sample(spark, warehouse), "request_id", "sample_weight")
    )
    failed = {
        (request_id, 1): count for request_id, count, has_failed in traces if has_failed
    }
    successful = {
        (request_id, 20): count
        for request_id, count, has_failed in traces
        if not has_failed
    }
    sampled_successful = {
        key: count for key, count in successful.items() if key in sample
    }
    assert sample == {**failed, **sampled_successful}
    assert abs(len(sampled_successful) - len(successful) / 20) <= 3 + math.sqrt(
        len(successful)
    )
    assert (
        Counter(
            rows(cleaning.trace_sample(spark, warehouse), "request_id", "sample_weight")
        )
        == sample
    )
