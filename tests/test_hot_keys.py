"""Data skew tests: no task may process most of the rows when half share one client, path, region and request ID.

Rows per task are read from Spark's event log. Adaptive query execution is disabled, so partitions are
neither coalesced nor split at runtime and the plans must handle the skew themselves.
"""

from pathlib import Path

import pytest

from edgetally.operators import lookups, materialize, pairs
from edgetally.operators.materialize import BROADCAST_LIMIT_BYTES, Size, measure
from edgetally.plans.catalog import PLANS
from edgetally.session import session_settings
from edgetally.sources.warehouse import table_path
from tests.comparison import assert_rows, physical_plan, rows
from tests.event_log import (
    max_task_shuffle_rows,
    event_log_settings,
    shuffle_rows_per_task,
)
from tests.local_spark import start_session
from tests.samples import dimension

ROW_COUNT = 40_000
ROW_LIMIT = ROW_COUNT // 3

ORDER_DEPENDENT_PLANS = [
    "avoidable_misses",
    "cache_eviction_curve",
    "cache_lifetime_curve",
    "client_request_bursts",
    "client_sessions",
    "late_delivery_report",
    "miss_stampedes",
    "parent_cache_savings",
    "peak_concurrency",
    "playback_quality",
    "region_failover_flows",
    "retry_recovery",
    "video_startup",
]
GROUPED_PLANS = [
    "cache_working_set",
    "client_network_quality",
    "region_day_rollup",
    "region_loss_peaks",
    "request_dedup",
    "request_traces",
    "top_paths",
    "trace_sample",
    "trailing_week_health",
]


@pytest.fixture(scope="module")
def event_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark(event_folder):
    static_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    session = start_session(
        {**static_partition_conf, **event_log_settings(event_folder)}
    )
    yield session
    session.stop()


@pytest.fixture(scope="module", params=["busy client", "copies"])
def warehouse(request, spark, tmp_path_factory) -> str:
    """Write a warehouse where half the rows are one client's requests over two days or duplicates of one request."""
    hot_offset_expr = "id * 4" if request.param == "busy client" else "0"
    warehouse_dir = str(tmp_path_factory.mktemp("hot"))
    spark.range(0, ROW_COUNT, 1, 4).selectExpr(
        "id % 2 = 0 AS hot",
        "id",
        f"timestamp_seconds(1717200000 + IF(id % 2 = 0, {hot_offset_expr}, id * 4)) AS at",
    ).selectExpr(
        "date_format(at, \"yyyy-MM-dd'T'HH:mm:ssXXX\") AS timestamp",
        "IF(hot, 'proxy', string(id % 999)) AS client_ip",
        "'GET' AS method",
        "concat('/vod/t', IF(hot, 0, id), '/720p/s.ts') AS uri",
        "200 AS status",
        "100L AS bytes",
        "int(IF(hot, 10, id % 500)) AS time_taken_ms",
        "'MISS' AS cache_status",
        "IF(hot, 'big', string(id % 31)) AS edge_region",
        "IF(hot, 'same', string(id)) AS request_id",
        "'2024-06-01' AS dt",
        "at + INTERVAL 1 MINUTE AS delivered_at",
    ).write.parquet(
        table_path(warehouse_dir, "access_logs")
    )
    dimension(spark, ("big", "primary", None)).write.parquet(
        table_path(warehouse_dir, "edge_regions")
    )
    return warehouse_dir


def run_plan(spark, warehouse: str, name: str) -> None:
    PLANS[name](spark, warehouse).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("name", [*ORDER_DEPENDENT_PLANS, *GROUPED_PLANS])
def test_hot_keys_are_distributed_or_pre_aggregated(
    spark, event_folder, warehouse, name
):
    assert (
        max_task_shuffle_rows(
            spark, event_folder, lambda: run_plan(spark, warehouse, name)
        )
        < ROW_LIMIT
    )


@pytest.mark.parametrize("name", ["late_delivery_report", "parent_cache_savings"])
def test_hot_keys_are_salted_when_lookup_exceeds_broadcast_limit(
    spark, event_folder, warehouse, name, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", ROW_COUNT // 20)
    sizes = iter([Size(rows=1, bytes=BROADCAST_LIMIT_BYTES + 1)])
    monkeypatch.setattr(lookups, "measure", lambda df: next(sizes, None) or measure(df))
    assert (
        max_task_shuffle_rows(
            spark, event_folder, lambda: run_plan(spark, warehouse, name)
        )
        < ROW_LIMIT
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, event_folder, monkeypatch, how
):
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", ROW_COUNT // 20)
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", 1000)
    key_expr = "CASE WHEN id % 5 < 2 THEN 0 WHEN id % 5 = 2 THEN id END AS key"
    skewed_df = spark.range(0, ROW_COUNT, 1, 16).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, ROW_COUNT, 3).selectExpr("id AS key", "-id AS value")
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert (
        max_task_shuffle_rows(
            spark, event_folder, joined_df.write.format("noop").mode("overwrite").save
        )
        < ROW_LIMIT
    )
    assert_rows(joined_df, rows(skewed_df.join(lookup_df, "key", how)))


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Lower the broadcast limits so that only the list of hot keys can still be broadcast."""
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", ROW_COUNT // 20)
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", 1000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def write_synthetic_logs(spark, warehouse_dir: Path, **columns: str) -> str:
    """Write access logs whose columns are SQL expressions over the row number ``id``; return the warehouse path."""
    columns = {
        "timestamp": "'2024-06-01T00:00:00Z'",
        "edge_region": "'a'",
        "status": "200",
        **columns,
    }
    logs_df = spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        *[f"{expr} AS {name}" for name, expr in columns.items()]
    )
    logs_df.write.parquet(table_path(str(warehouse_dir), "access_logs"))
    return str(warehouse_dir)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("name", "client_ip", "uri"),
    [
        (
            "prefetch_rank",
            "string(id div 2)",
            "IF(id % 2 = 0, '/hub', concat('/page', id))",
        ),
        ("shared_token_groups", "string(id)", "'/video?token=leaked'"),
        (
            "uri_template_health",
            "'a'",
            "concat('/users/', translate(id, '0123456789', 'ghijklmnop'), '/avatar')",
        ),
    ],
)
def test_iterative_plans_handle_skewed_nodes_groups_and_prefixes(
    spark, event_folder, tmp_path, name, client_ip, uri
):
    warehouse = write_synthetic_logs(spark, tmp_path, client_ip=client_ip, uri=uri)
    assert (
        max_task_shuffle_rows(
            spark, event_folder, lambda: run_plan(spark, warehouse, name)
        )
        < ROW_LIMIT
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_trace_sample_shuffles_less_than_twice_its_output(
    spark, event_folder, tmp_path, monkeypatch
):
    warehouse = write_synthetic_logs(
        spark,
        tmp_path,
        request_id="string(id div 2)",
        status="IF(id % 100 = 0, 500, 200)",
    )
    sampled_rows = []
    rows_per_task = shuffle_rows_per_task(
        spark,
        event_folder,
        lambda: sampled_rows.extend(rows(PLANS["trace_sample"](spark, warehouse))),
    )
    assert sum(rows_per_task) < 2 * len(sampled_rows) < ROW_COUNT / 5
    monkeypatch.undo()
    assert_rows(PLANS["trace_sample"](spark, warehouse), sampled_rows)


def test_region_pairs_are_unique_and_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_BYTES", 4000)
    pairs_df = pairs.build_region_pairs(
        spark.range(2000).selectExpr("string(id) AS edge_region")
    )
    rows_per_task = [
        row[1]
        for row in rows(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(rows_per_task)
        == pairs_df.filter("region_a < region_b").distinct().count()
        == 2000 * 1999 // 2
    )
    assert max(rows_per_task) < sum(rows_per_task) / 8


def test_naive_window_partitioned_by_client_exceeds_row_limit(
    spark, event_folder, warehouse
):
    logs_df = spark.read.parquet(table_path(warehouse, "access_logs"))
    lagged_df = logs_df.selectExpr(
        "lag(uri) OVER (PARTITION BY client_ip ORDER BY timestamp)"
    )
    assert (
        max_task_shuffle_rows(
            spark, event_folder, lagged_df.write.format("noop").mode("overwrite").save
        )
        > ROW_LIMIT
    )
