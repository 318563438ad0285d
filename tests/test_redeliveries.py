"""Tests for reports that must deduplicate requests, using hand-computed cases with and without redeliveries."""

import random
from collections import OrderedDict
from datetime import date

import pytest

from edgetally.operators import bloom, reuse
from edgetally.plans.catalog import PLANS
from edgetally.plans.statements import load_statement
from edgetally.reports.cache import cache_eviction_curve
from edgetally.sources.warehouse import table_path
from tests.comparison import assert_matches_sql, assert_rows, rows
from tests.samples import utc_timestamp, logs, naive_timestamp, request, requests

REGION = "us-east-1"
DATE = date(2024, 6, 1)
HOUR = 3600


@pytest.fixture(params=["once", "twice"])
def report(request, spark, tmp_path):
    def run_report(name: str, *records: dict):
        originals = [
            {**row, "request_id": str(index)} for index, row in enumerate(records)
        ]
        redeliveries = [
            {
                **row,
                "delivered_at": utc_timestamp(99 * HOUR),
                "dt": "2024-06-05",
                "bytes": 7,
            }
            for row in originals
        ]
        delivered = (
            originals
            if request.param == "once"
            else [*redeliveries, *originals, *originals]
        )
        logs(spark, delivered).write.parquet(table_path(str(tmp_path), "access_logs"))
        return PLANS[name](spark, str(tmp_path))

    return run_report


def test_only_miss_during_in_flight_fetch_is_collapsible(report):
    misses = [
        request(seconds, cache_status="MISS", time_taken_ms=2000)
        for seconds in (0, 1, 10)
    ]
    assert_rows(report("miss_stampedes", *misses), [(REGION, DATE, 3, 1, 1 / 3)])


def test_longer_ttl_covers_more_repeat_requests(report):
    curve_df = report("cache_lifetime_curve", *map(request, (0, 30, 330, 4 * HOUR)))
    assert dict(rows(curve_df, "lifetime_minutes", "repeat_count")) == {
        1: 1,
        10: 2,
        60: 2,
        360: 3,
        1440: 3,
    }


def test_object_requested_once_is_one_hit_object(report):
    result_df = report(
        "one_hit_objects",
        request(uri="/a"),
        request(uri="/a?v=2"),
        request(uri="/b", bytes=300),
    )
    assert_rows(result_df, [(REGION, "2024-06-01", 2, 1, 400, 300, 0.75)])


def test_signed_segment_url_counts_as_video_start(report):
    playlist = "/vod/t1/master.m3u8?token=x"
    segment = "/vod/t1/720p/s1.ts?token=x"
    playlist_requests = [
        request(uri=playlist),
        request(uri=playlist, client_ip="10.0.0.2"),
    ]
    result_df = report(
        "video_startup", *playlist_requests, request(2, uri=segment, time_taken_ms=500)
    )
    assert_rows(result_df, [(REGION, DATE, 2, 1, 2500, 2500)])


def test_path_is_broken_only_if_multiple_clients_get_404(report):
    served = [request(uri="/gone"), request(uri="/typo")]
    not_found = [
        request(9, uri="/gone", status=404, client_ip=client)
        for client in ("10.0.0.1", "10.0.0.2")
    ]
    retries = [request(seconds, uri="/typo", status=404) for seconds in (5, 6, 7)]
    assert_rows(
        report("broken_paths", *served, *not_found, *retries),
        [("/gone", naive_timestamp(), naive_timestamp(9), 2, 2)],
    )


def test_region_outage_adds_proportional_hourly_load_to_failover_regions(report):
    visits = [
        ("a", "x", 0),
        ("a", "y", 0),
        ("a", None, 0),
        ("b", "x", HOUR),
        ("c", "y", 0),
        ("d", "z", 0),
    ]
    result_df = report(
        "region_loss_peaks",
        *[
            request(seconds, edge_region=region, client_ip=ip)
            for region, ip, seconds in visits
        ],
    )
    assert_rows(
        result_df,
        [
            ("a", "b", 1, 0.5, 1, 1.5, naive_timestamp(), 1.5),
            ("a", "c", 1, 0.5, 1, 2.5, naive_timestamp(), 2.5),
            ("b", "a", 1, 1.0, 3, 3.0, naive_timestamp(), 1.0),
            ("c", "a", 1, 1.0, 3, 4.0, naive_timestamp(), 4 / 3),
        ],
    )


def test_large_object_causes_eviction_only_in_small_caches(report):
    curve_df = report(
        "cache_eviction_curve",
        request(0),
        request(1),
        request(2, uri="/big", bytes=10**8),
        request(3),
    )
    assert (
        rows(curve_df.orderBy("capacity_bytes"), "request_count", "hit_ratio")
        == [(4, 0.25)] * 2 + [(4, 0.5)] * 4
    )


@pytest.mark.parametrize("smallest_block", [1, 4096])
def test_eviction_curve_matches_lru_stack_simulation(
    spark, monkeypatch, smallest_block
):
    monkeypatch.setattr(reuse, "SMALLEST_BLOCK", smallest_block)
    rng = random.Random(1)
    capacities = range(0, 4000, 250)
    sizes = {f"/{index}": rng.randrange(40) for index in range(300)}
    accesses = sorted(
        (rng.randrange(600), f"/{int(300 ** rng.random())}") for _ in range(2000)
    )
    lru_stack, distances = OrderedDict(), []
    for _, path in accesses:
        if path in lru_stack:
            distances.append(
                sum(list(lru_stack.values())[list(lru_stack).index(path) :])
            )
        lru_stack[path] = sizes[path]
        lru_stack.move_to_end(path)

    records = [
        request(seconds, uri=path, bytes=sizes[path], edge_region=region)
        for seconds, path in accesses
        for region in "ab"
    ]
    hit_ratios = {
        capacity: sum(distance <= capacity for distance in distances) / 2000
        for capacity in capacities
    }
    expected = [
        (region, capacity, 2000, ratio)
        for region in "ab"
        for capacity, ratio in hit_ratios.items()
    ]
    assert_rows(cache_eviction_curve(requests(spark, records), capacities), expected)


def test_saturated_bloom_filter_does_not_change_results(
    spark, odd_warehouse, monkeypatch
):
    monkeypatch.setattr(bloom, "_WORDS", 1)
    for name in ("request_dedup", "duplicate_inflation"):
        assert_matches_sql(
            PLANS[name](spark, odd_warehouse), odd_warehouse, load_statement(name)
        )
