"""Generate a small warehouse of edge-case rows. All data, including corrupt text, is synthetic.

Values are sampled from short lists and timestamps from a coarse grid. This produces many cases that
tend to expose bugs: ties, duplicates and gaps of exactly a minute or an hour, or a microsecond more.
"""

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from edgetally.schemas import LOG_FIELDS, NUMERIC_FIELDS
from edgetally.sources.warehouse import TABLES, table_path
from tests.samples import make_arrow_table

# Covers a month boundary, missing days, dates one week apart and a pre-epoch date.
_DATES = [
    "2024-05-25",
    "2024-05-31",
    "2024-06-01",
    "2024-06-01",
    "2024-06-02",
    "2024-06-07",
    "2024-06-08",
    "1969-12-31",
]
_HOURS = [0, 0, 1, 2, 7, 23]
_SECONDS = [
    0,
    0,
    30,
    60,
    90,
    120,
    240,
    270,
    300,
    330,
    600,
    1800,
    1920,
    3540,
    3570,
    3599,
]
_DELAYS = [-1e-6, 0, 0, 60, 60, 90, 7200, 7200.000001, 90_000]
_BAD_TIMESTAMPS = [
    None,
    "",
    "-",
    "1717243200",
    "01/06/2024 10:00:00",
    "2024-02-30T10:00:00Z",
    "2024-06-01",
    "2024",
]

_REGIONS = [
    "us-a-1",
    "us-a-1",
    "us-a-1",
    "eu-b-1a",
    "US-A-1",
    " eu-b-1a",
    "042",
    "",
    None,
    "lab/é😀",
]
_CLIENT_IPS = [
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.7",
    "10.0.01.7",
    "256.0.0.1",
    "::1",
    "",
    None,
]
_URIS = [
    "/a.JS",
    "/a.JS?v=2",
    "/a.JS?v=2",
    "/dl/x.tar.gz?os=1&token=aa",
    "/dl/y.zip?token=bb&token=cc",
    "/api?page_token=aa",
    "/vod/t1/master.m3u8?token=aa",
    "/vod/t1/360p/s1.ts",
    "/vod/t1/720p/s2.ts",
    "/live/t1/1080p/s3.ts",
    "/live/t1/0480p/s4.ts",
    "/vod/t1/720p/s2.ts?x",
    "/￮",
    "/😀",
    "/removed-in-june",
    "?only=query",
    "",
    None,
]
_STATUSES = [200, 200, 200, 200, 200, 206, 304, 399, 400, 404, 500, 503, 0, 999, None]
_BYTES = [0, 1, 100, 100, 5000, -1, 2**33, None]
_LATENCIES = [
    -1,
    0,
    1,
    2,
    3,
    10,
    10,
    1000,
    1001,
    1024,
    1025,
    30_000,
    60_000,
    4_000_000,
    2**31 - 1,
    None,
]
_CACHE_STATUSES = [
    "HIT",
    " hit ",
    "Tcp_Mem_Hit",
    "TCP_REFRESH_HIT",
    "\tHIT",
    "HIT, MISS",
    "MISS",
    "MISS",
    "",
    None,
]
_MISTYPED_VALUES = [
    "200",
    " +7 ",
    "1.5",
    "n/a",
    "",
    20.9,
    -3.5,
    2**31,
    2**64,
    True,
    {"ms": 1},
    [1],
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each table, keyed by table name."""
    rng = random.Random(seed)
    sites = [f"site-{i}" for i in range(30)] + _REGIONS
    return {
        "access_logs": _generate_log_rows(rng, 2500, _REGIONS),
        "site_logs": _generate_log_rows(rng, 200, sites),
        "access_log_lines": _generate_raw_lines(
            rng,
            [
                _generate_json_line(rng, row)
                for row in _generate_log_rows(rng, 500, _REGIONS)
            ],
        ),
        "access_log_csv": _generate_raw_lines(
            rng,
            [
                _generate_csv_line(rng, row)
                for row in _generate_log_rows(rng, 300, _REGIONS)
            ],
        ),
        "edge_regions": _entries(
            rng, 12, ["us-a-1", "eu-b-1a", "EU-B-1A", "idle", "", None]
        ),
        "site_regions": _entries(rng, 60, [*sites[10:], "idle"]),
        "run_history": [_generate_run_record(rng, i) for i in range(200)],
    }


def write_warehouse(warehouse_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every warehouse table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(warehouse_dir), name),
        )
    return str(warehouse_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    day = datetime.fromisoformat(rng.choice(_DATES)).replace(tzinfo=timezone.utc)
    offset = timedelta(
        hours=rng.choice(_HOURS),
        seconds=rng.choice(_SECONDS),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return day + offset


def _generate_log_rows(
    rng: random.Random, count: int, regions: Sequence[str | None]
) -> list[dict]:
    rows = [_generate_log_row(rng, regions) for _ in range(count)]
    redelivered = [
        {**row, "bytes": rng.choice(_BYTES), "dt": rng.choice(_DATES)}
        for row in rows[: count // 20]
    ]
    return rows + rows[: count // 10] + redelivered


def _generate_log_row(rng: random.Random, regions: Sequence[str | None]) -> dict:
    event_ts = _random_timestamp(rng)
    valid_timestamps = [
        event_ts.isoformat().replace("+00:00", "Z"),
        event_ts.astimezone(timezone(timedelta(hours=-7))).isoformat(),
        event_ts.replace(tzinfo=None).isoformat(" "),
    ]
    uri = rng.choice(_URIS)
    status_overrides = {
        "/😀": 500,
        "/removed-in-june": 404 if event_ts.month == 6 else None,
    }
    return {
        "timestamp": rng.choice(
            _BAD_TIMESTAMPS if rng.random() < 0.05 else valid_timestamps
        ),
        "client_ip": rng.choice(_CLIENT_IPS),
        "method": rng.choice(["GET"] * 6 + ["get", "POST", " ", None]),
        "uri": uri,
        "status": status_overrides.get(uri) or rng.choice(_STATUSES),
        "bytes": rng.choice(_BYTES),
        "time_taken_ms": rng.choice(_LATENCIES),
        "cache_status": rng.choice(_CACHE_STATUSES),
        "edge_region": rng.choice(regions),
        "request_id": rng.choice([None, "", "busy", *[f"id-{rng.randrange(900)}"] * 5]),
        "dt": rng.choice(
            [*[event_ts.date().isoformat()] * 8, rng.choice(_DATES), None]
        ),
        "delivered_at": event_ts + timedelta(seconds=rng.choice(_DELAYS)),
    }


def _generate_json_line(rng: random.Random, row: dict) -> str:
    record = {
        name: row[name] for name in rng.sample(LOG_FIELDS, rng.choice([10, 10, 9]))
    }
    if rng.random() < 0.15:
        record[rng.choice(NUMERIC_FIELDS)] = rng.choice(_MISTYPED_VALUES)
    if rng.random() < 0.1:
        record.update(
            dt="1999-01-01", origin={"edge_region": "nested", "status": "text"}
        )
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed = [
        "",
        "  ",
        "\t",
        line[:-9],
        line + line,
        f"[{line}]",
        f"{line} x",
        "null",
        "17",
        "plain text",
        "{}",
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else line


def _generate_csv_line(rng: random.Random, row: dict) -> str:
    fields = [row[name] for name in LOG_FIELDS]
    if rng.random() < 0.1:
        fields[rng.choice([4, 5, 6])] = rng.choice(["-", "x", 2**64])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    line = buffer.getvalue()
    malformed = ["", " ", ",".join(LOG_FIELDS), f"{line},more", line.rpartition(",")[0]]
    return rng.choice(malformed) if rng.random() < 0.1 else line


def _generate_raw_lines(rng: random.Random, lines: Sequence[str]) -> list[dict]:
    rows = [
        {
            "file_id": i // 40,
            "line_no": i % 40 + 1,
            "dt": rng.choice(_DATES[1:5]),
            "line": line,
        }
        for i, line in enumerate(lines)
    ]
    return [*rows, {"file_id": 999, "line_no": 1, "dt": _DATES[0], "line": " "}]


def _entries(
    rng: random.Random, count: int, region_codes: Sequence[str | None]
) -> list[tuple]:
    tiers = ["primary", "Primary", "secondary", None]
    names = ["North", 'Say "hi"', "Åland", "", None]
    return [
        (rng.choice(region_codes), rng.choice(tiers), rng.choice(names))
        for _ in range(count)
    ]


def _generate_run_record(rng: random.Random, run_index: int) -> dict:
    started_at = _random_timestamp(rng)
    duration_seconds = rng.choice([0, 30, 60, 60.5, 1800, 200_000])
    feed = rng.choice(["a", "a", "a", "b", "B", f"rare-{run_index % 20}"])
    rows_read = rng.choice([0, 19, 50, 100, 2**33])
    return {
        "run_id": f"{started_at:%Y%m%dT%H%M%SZ}-{rng.getrandbits(32):08x}",
        "started_at": started_at.isoformat(),
        "finished_at": (started_at + timedelta(seconds=duration_seconds)).isoformat(),
        "duration_seconds": float(duration_seconds),
        "input_path": f"logs/{feed}",
        "output_path": f"tables/{feed}",
        "rows_read": rows_read,
        "rows_written": rows_read,
        "corrupt_rows": rng.choice([0, 1, 6]),
        "distinct_regions": 3,
        "global_cache_hit_ratio": 0.5,
        "global_error_rate": rng.choice([0.0, 0.01, 0.02, 0.05]),
        "global_latency_p95_ms": rng.choice([0.0, 100.0, 200.0, 201.0]),
        "status": "success",
    }
