"""Model tests using brute-force references, holdout days and synthetic traffic with known ground truth."""

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from edgetally.models import (
    client_types,
    expectations,
    forecast,
    level_shifts,
    uri_templates,
)
from edgetally.operators.rollup import region_day_rollup
from edgetally.plans import models
from tests import brute_force
from tests.comparison import assert_rows, query, rows
from tests.samples import utc_timestamp, logs, naive_timestamp, request, requests

HOUR, DAY = 3600, 86_400
TRAINING_FILTER = "event_ts < '2024-06-07'"


def test_region_effects_match_request_level_backfitting(spark, odd_warehouse):
    valid_rows = query(
        odd_warehouse,
        """
        SELECT path, is_cache_hit, edge_region, time_taken_ms FROM requests
        WHERE uri IS NOT NULL AND time_taken_ms >= 0
        """,
    )
    assert_rows(
        models.region_latency_effects(spark, odd_warehouse),
        brute_force.region_effects(valid_rows),
    )


def test_level_shifts_match_exhaustive_changepoint_search(spark, medium_warehouse):
    series = defaultdict(list)
    for region, *point in query(
        medium_warehouse,
        """
        SELECT edge_region, hour_start, avg(ln(1.0 + time_taken_ms)) FROM timed_requests
        WHERE time_taken_ms >= 0 GROUP BY ALL ORDER BY ALL
        """,
    ):
        series[region].append(point)
    expected = [
        (code, *period)
        for code, points in series.items()
        for period in brute_force.steady_periods(points, 12)
    ]
    assert_rows(models.latency_level_shifts(spark, medium_warehouse), expected)


def test_injected_latency_shift_is_detected_at_exact_hour(spark):
    latencies = [10] * 15 + [100] * 15 + [10] * 15
    valid_records = [
        request(hour * HOUR, time_taken_ms=ms) for hour, ms in enumerate(latencies)
    ]
    invalid_records = [
        request(time_taken_ms=-1),
        request(time_taken_ms=None),
        request(timestamp="-", time_taken_ms=9000),
    ]
    assert_rows(
        level_shifts.latency_level_shifts(
            requests(spark, [*valid_records, *invalid_records])
        ),
        [
            (
                "us-east-1",
                naive_timestamp(n * HOUR),
                naive_timestamp((n + 14) * HOUR),
                15,
                float(latencies[n]),
            )
            for n in (0, 15, 30)
        ],
    )


def test_cache_hit_model_beats_mean_baseline_on_holdout(spark, medium_warehouse):
    [(baseline_ratio,)] = query(
        medium_warehouse,
        f"SELECT avg(is_cache_hit::INT) FROM timed_requests WHERE {TRAINING_FILTER}",
    )
    predicted = rows(models.cache_hit_model(spark, medium_warehouse))
    observed = query(
        medium_warehouse,
        f"""
        SELECT edge_region, method, uri, count(*), count(*) FILTER (is_cache_hit) FROM timed_requests
        WHERE NOT {TRAINING_FILTER} GROUP BY ALL
        """,
    )
    assert_rows([row[:5] for row in predicted], observed)

    def squared_error(probabilities):
        return sum(
            hits * (1 - p) ** 2 + (count - hits) * p**2
            for (*_, count, hits, _), p in zip(predicted, probabilities)
        )

    assert squared_error([row[5] for row in predicted]) <= 0.85 * squared_error(
        [baseline_ratio] * len(predicted)
    )


def test_latency_model_beats_median_baseline_on_holdout(spark, medium_warehouse):
    source_sql = "FROM timed_requests WHERE time_taken_ms >= 0 AND"
    [(median,)] = query(
        medium_warehouse, f"SELECT median(time_taken_ms) {source_sql} {TRAINING_FILTER}"
    )
    holdout_rows = query(
        medium_warehouse,
        f"SELECT request_id, edge_region, event_ts, uri, time_taken_ms {source_sql} NOT {TRAINING_FILTER}",
    )
    predicted = rows(models.expected_latency_model(spark, medium_warehouse))
    assert_rows([row[:5] for row in predicted], holdout_rows)
    error = fmean(
        abs(math.log1p(expected) - math.log1p(actual))
        for *_, actual, expected in predicted
    )
    assert error <= 0.7 * fmean(
        abs(math.log1p(median) - math.log1p(row[4])) for row in predicted
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (expectations.expected_cache_hits, "hit_probability"),
        (expectations.expected_latencies, "expected_ms"),
    ],
)
def test_holdout_labels_do_not_leak_and_unseen_values_get_predictions(
    spark, model, column
):
    training = [request(-n, time_taken_ms=n, status=200 + n % 2) for n in range(1, 9)]
    unseen = request(
        1, edge_region="new", method=None, uri=None, status=None, bytes=None
    )
    before, after = (
        rows(
            model(
                requests(spark, [*training, holdout, unseen]), utc_timestamp()
            ).orderBy("edge_region"),
            column,
        )
        for holdout in (
            request(),
            request(
                time_taken_ms=9000,
                **({"cache_status": "MISS"} if "hit" in column else {}),
            ),
        )
    )
    assert_rows(before, after)
    assert len(before) == 2 and all(0 <= value < 10 for (value,) in before)


def test_unexpected_misses_flag_cache_regression_but_not_isolated_miss(spark):
    def make_traffic(seconds, uri, hits, misses):
        return [
            request(seconds, uri=uri, cache_status=status)
            for status in ["HIT"] * hits + ["MISS"] * misses
        ]

    training = make_traffic(-HOUR, "/img/a.png?v=1", 90, 10) + make_traffic(
        -HOUR, "/api/search", 0, 100
    )
    normal = make_traffic(0, "/img/b.png?v=1", 45, 5) + make_traffic(
        0, "/api/search", 0, 50
    )
    isolated_miss = make_traffic(0, "/img/c.png?v=1", 0, 1)
    uncached = (
        make_traffic(0, "/img/d.png?v=1", 0, 10)
        + make_traffic(0, "/img/d.png?v=2", 0, 10)
        + make_traffic(0, None, 0, 50)
    )
    result_df = expectations.unexpected_cache_misses(
        requests(spark, training + normal + isolated_miss + uncached), utc_timestamp()
    )
    assert rows(result_df.drop("surprise")) == [
        ("/img/d.png", 20, 20, pytest.approx(2, abs=0.5))
    ]


@pytest.mark.parametrize(("is_busy", "error_ratio"), [(False, 1.0), (True, 0.8)])
def test_forecast_beats_weekly_mean_baseline(
    spark, medium_warehouse, large_warehouse, is_busy, error_ratio
):
    warehouse = large_warehouse if is_busy else medium_warehouse
    means = dict(
        query(
            warehouse,
            f"SELECT edge_region, count(*) FILTER (event_ts >= '2024-05-31') / 168 FROM timed_requests"
            f" WHERE {TRAINING_FILTER} GROUP BY 1",
        )
    )
    hourly_counts = query(
        warehouse, "SELECT edge_region, hour_start, request_count FROM region_hours"
    )
    actual = {(region, hour): count for region, hour, count in hourly_counts}
    predicted = rows(models.traffic_forecast(spark, warehouse))
    assert len(predicted) == len({row[:2] for row in predicted}) == 72 * len(means)
    assert all(
        count == actual.get((region, hour), 0) for region, hour, count, _ in predicted
    )
    error = sum((count - expected) ** 2 for _, _, count, expected in predicted)
    assert error <= error_ratio * sum(
        (count - means[region]) ** 2 for region, _, count, _ in predicted
    )


def test_forecast_follows_daily_seasonality_and_ignores_holdout_data(spark):
    def seasonal_count(hour):
        return round(20 + 15 * math.sin(hour * math.tau / 24))

    history = [
        request(hour * HOUR)
        for hour in range(-7 * 24, 0)
        for _ in range(seasonal_count(hour))
    ]
    surge = [request(HOUR)] * 500 + [request(HOUR, edge_region="new")]
    predicted = rows(
        forecast.traffic_forecast(
            requests(spark, history + surge), utc_timestamp(), 24
        ).orderBy("hour_start")
    )
    assert [row[2] for row in predicted] == [0, 500] + [0] * 22
    assert [row[3] for row in predicted] == pytest.approx(
        [seasonal_count(hour) for hour in range(24)], abs=3
    )


def test_forecast_uses_seasonality_from_older_history(spark):
    flat_week = [request(hour * HOUR) for hour in range(-7 * 24, 0)]
    noon_peaks = [
        request(-day * DAY + hour * HOUR)
        for day in range(60, 74)
        for hour in (-1, 0, 1)
    ] * 20
    predicted = rows(
        forecast.traffic_forecast(
            requests(spark, flat_week + noon_peaks), utc_timestamp(), 24
        ).orderBy("hour_start")
    )
    assert predicted[0][3] > 2 * predicted[12][3]


def test_clusters_are_compact_and_clients_map_to_nearest_centroid(
    spark, medium_warehouse
):
    clustered = rows(models.client_behaviour_clusters(spark, medium_warehouse))
    profiles = query(
        medium_warehouse,
        """
        SELECT client_ip, count(*), avg(is_cache_hit::INT), avg(is_error::INT), avg(greatest(bytes, 0))
        FROM requests WHERE client_ip IS NOT NULL GROUP BY 1
        """,
    )
    assert_rows([row[:5] for row in clustered], profiles)
    points = np.array(
        [
            [math.log(n), hits, errors, math.log1p(size)]
            for _, n, hits, errors, size, _ in clustered
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[5] for row in clustered])
    distances = np.stack(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert distances[np.arange(len(labels)), labels].sum() <= 0.5 * (points**2).sum()


def test_single_client_forms_single_cluster(spark):
    assert rows(
        client_types.client_behaviour_clusters(requests(spark, [request()])),
        "cluster_id",
    ) == [(0,)]


def test_flags_abusive_clients_but_not_high_volume_proxy(spark):
    rng = random.Random(3)

    def make_browsing_traffic(client, count):
        pages = [f"/site/p{n}.html" for n in range(40)] + [
            f"/img/a{n}.png" for n in range(200)
        ]
        statuses = [404] + [200] * 30
        return [
            request(
                rng.randrange(DAY),
                client_ip=client,
                uri=rng.choice(pages),
                status=rng.choice(statuses),
            )
            for _ in range(count)
        ]

    records = [
        *[
            request(n, client_ip="scanner", uri=f"/probe{n}/setup.php", status=404)
            for n in range(50)
        ],
        *make_browsing_traffic("scanner", 60),
        *[
            request(n * 20, client_ip="scraper", uri=f"/site/p{n}.html")
            for n in range(400)
        ],
        *[request(n / 20, client_ip="flooder", uri="/login") for n in range(600)],
        *make_browsing_traffic("proxy", 5000),
        request(client_ip="stray", uri=None, status=404, timestamp=None),
        request(client_ip=None),
    ]
    scores_df = client_types.abusive_client_scores(requests(spark, records))
    abuse_verdicts = {kind: kind for kind in ("scanner", "scraper", "flooder")}
    assert dict(rows(scores_df, "client_ip", "verdict")) == {
        **abuse_verdicts,
        "proxy": "ordinary",
        "stray": "ordinary",
    }
    assert all(0 <= score <= 1 for (score,) in rows(scores_df, "abuse_score"))


def test_health_without_abusers_matches_rollup_of_remaining_clients(spark):
    ordinary = [
        request(time_taken_ms=30),
        request(status=500, bytes=None),
        request(client_ip=None, time_taken_ms=None),
    ]
    probes = [
        request(
            n,
            client_ip="scanner",
            uri=f"/probe{n}",
            status=404,
            time_taken_ms=1,
            edge_region=region,
        )
        for n, region in enumerate(["us-east-1"] * 30 + ["only-scanned"] * 20)
    ]
    [rollup_row] = rows(region_day_rollup(logs(spark, ordinary)))
    assert_rows(
        client_types.health_without_abusers(requests(spark, ordinary + probes)),
        [
            (*rollup_row, 30, 30),
            ("only-scanned", "2024-06-01", 0, 0, 0, 0.0, 0, 0.0, *[None] * 4, 20, 20),
        ],
    )


def test_templates_replace_numbers_ids_and_high_cardinality_segments(spark):
    names = ["".join(random.Random(n).choices("ghijklmnop", k=6)) for n in range(12)]
    routes = {
        "/vod/t{n}/{n}p/seg_{n}.ts": [
            "/vod/t1/720p/seg_00012.ts",
            "/vod/t22/1080p/seg_7.ts?token=abc",
        ],
        "/api/v2/orders/{id}": [
            "/api/v2/orders/123e4567-e89b-12d3-a456-426614174000",
            "/api/v2/orders/9f86d081884c",
        ],
        "/site/{*}/p{n}.html": [f"/site/{name}/p3.html" for name in names],
        "/site/{*}/feed.xml": ["/site/north/feed.xml", "/site/south/feed.xml"],
        "/{*}/setup.php": [f"/{name}/setup.php" for name in names],
        "/radio/index.m3u8": ["/radio/index.m3u8"],
        "/live/index.m3u8": ["/live/index.m3u8"],
        "/img/caf%C3%A9.png": ["/img/caf%C3%A9.png"],
        "": [""],
        None: [None],
    }
    records = [request(uri=uri) for uris in routes.values() for uri in uris]
    health_df = uri_templates.uri_template_health(requests(spark, records))
    assert dict(rows(health_df, "template", "request_count")) == {
        route: len(uris) for route, uris in routes.items()
    }


def test_template_totals_match_source_totals(spark, odd_warehouse):
    health_rows = rows(
        models.uri_template_health(spark, odd_warehouse),
        "request_count",
        "bytes_served",
        "error_count",
    )
    totals = query(
        odd_warehouse,
        "SELECT count(*), sum(bytes)::BIGINT, count(*) FILTER (is_error) FROM requests",
    )
    assert [tuple(map(sum, zip(*health_rows)))] == totals
