"""Table-driven tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from edgetally.functions import numbers, regions, requests, times, uris
from edgetally.operators.ordered import log_scale_bucket
from tests.comparison import rows
from tests.samples import make_dataframe


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert dict(rows(input_df.select("value", column_fn(F.col("value"))))) == cases

    return assert_outputs


def test_timestamps_parse_as_utc_unless_offset_is_given(check):
    noon = datetime(2024, 6, 1, 12)
    check(
        times.parse_instant,
        {
            "2024-06-01T12:00:00Z": noon,
            "2024-06-01 12:00:00": noon,
            "2024-06-01T05:00:00-07:00": noon,
            "2024-06-01T17:30:00+0530": noon,
            "2024-06-01T14:00:00+02": noon,
            "2024-06-01T12:00:00.1234567Z": noon.replace(microsecond=123456),
        },
    )


def test_invalid_or_partial_iso_timestamps_parse_as_null(check):
    malformed = [
        None,
        "",
        "-",
        "2024",
        "2024-06-01",
        "12:00:00",
        "1717243200",
        "01/06/2024 12:00:00",
    ]
    out_of_range = [
        "2024-02-30T12:00:00Z",
        "2024-06-01T25:00:00Z",
        "2024-06-01T12:00:00+99:00",
    ]
    padded = [
        " 2024-06-01T12:00:00Z",
        "2024-06-01T12:00:00Z\n",
        "2024-06-01T12:00:00 CET",
    ]
    check(times.parse_instant, dict.fromkeys([*malformed, *out_of_range, *padded]))


def test_utc_date_handles_offsets_and_pre_epoch_timestamps(check):
    check(
        lambda text: times.utc_date(times.parse_instant(text)),
        {
            "2024-06-02T01:00:00+02:00": date(2024, 6, 1),
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        },
    )


def test_weeks_start_on_monday(check):
    check(
        times.week_start,
        {date(2024, 6, 2): date(2024, 5, 27), date(2024, 6, 3): date(2024, 6, 3)},
        "date",
    )


def test_cache_hit_matches_full_status_ignoring_case_and_surrounding_spaces(check):
    hits = ["HIT", " hit ", "Tcp_Hit", "tcp_mem_hit"]
    misses = ["TCP_REFRESH_HIT", "\tHIT", "HIT, MISS", "MISS", "", None]
    check(
        requests.is_cache_hit,
        {**dict.fromkeys(hits, True), **dict.fromkeys(misses, False)},
    )


def test_cache_hit_values_are_configurable(check):
    check(
        lambda status: requests.is_cache_hit(status, ["stale"]),
        {"STALE": True, "HIT": False},
    )
    check(lambda status: requests.is_cache_hit(status, []), {"HIT": False, None: False})


def test_error_threshold_is_inclusive(check):
    check(requests.is_error, {399: False, 400: True, 999: True, None: False}, "int")
    check(lambda status: requests.is_error(status, 500), {499: False, 500: True}, "int")


def test_ipv4_network_requires_canonical_address(check):
    invalid = [
        "10.0.01.7",
        "256.0.0.1",
        "10.0.0.1:80",
        "10.0.0.1, 10.0.0.2",
        " 10.0.0.1",
        "10.0.0.1\n",
        "::1",
        None,
    ]
    check(
        requests.ipv4_network,
        {
            "10.0.255.7": "10.0.255.0/24",
            "0.0.0.0": "0.0.0.0/24",
            **dict.fromkeys(invalid),
        },
    )


def test_extracts_uri_path_and_file_type(check):
    check(uris.uri_path, {"/a?b?c": "/a", "?b": "", "/a": "/a", None: None})
    check(
        uris.file_type,
        {
            "/a.tar.GZ": "gz",
            "/a.m3u8": "m3u8",
            "/v1.4/list": None,
            "/a.": None,
            "/a.é": None,
        },
    )


def test_query_parameter_returns_first_exact_name_match(check):
    check(
        lambda uri: uris.query_parameter(uri, "token"),
        {
            "/a?token=x&token=y": "x",
            "/a?page_token=p&token=y=z?": "y=z?",
            "/a?token=&token=y": "",
            "/a&token=x?b=1": "",
            "/a?b=1?token=x": "",
        },
    )


def test_default_region_tier_and_display_name(check):
    tiers = {
        "us-east-1": "primary",
        "aus-coral-1": "primary",
        "US-A": "secondary",
        "": "secondary",
    }
    check(regions.default_tier, tiers)
    codes = [
        "us-east-1",
        "eu-delta-1a",
        "US-LAKES-1",
        " eu-a",
        "lab/canary",
        "o'neil-é2b",
        "星舟x",
        "",
    ]
    check(
        regions.default_display_name,
        {code: code.replace("-", " ").title() for code in codes},
    )


def test_rounded_ratio_rounds_half_up(check):
    expected_by_denominator = {32: 0.0313, 3: 0.3333, 20_000: 0.0001, 0: 0.0}
    check(
        lambda denominator: numbers.rounded_ratio(F.lit(1), denominator, 4),
        expected_by_denominator,
        "long",
    )


def test_log_scale_buckets_preserve_sort_order(spark):
    values = [-(2**63), -1000, -999, -1, 0, 1, 2, 999, 1000, 1100, 2**63 - 1]
    buckets = rows(
        make_dataframe(spark, [(value,) for value in values], "value long").select(
            log_scale_bucket(F.col("value"))
        )
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) >= len(values) - 2
