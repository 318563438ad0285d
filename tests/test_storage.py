"""Tests for reading log files and for reading and writing tables, run records and intermediate results."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from edgetally.operators.materialize import checkpointed, measure
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import region_day_rollup
from edgetally.schemas import RUN_RECORD_SCHEMA
from edgetally.session import session_settings
from edgetally.sources import storage
from edgetally.sources.logs import parse_folder_day, read_logs
from edgetally.sources.rollup_table import (
    IncompleteTableError,
    TableLayout,
    is_complete,
    read_table,
    write_table,
)
from edgetally.sources.run_records import read_run_records, write_run_record
from tests.comparison import assert_rows, rows
from tests.samples import (
    list_data_files,
    make_dataframe,
    make_json_line,
    logs,
    request,
    write_lines,
)

UNPARTITIONED_LAYOUT = TableLayout(partition_columns=(), write_tasks=2)


@pytest.fixture
def day_folders(tmp_path) -> Path:
    write_lines(
        tmp_path / "dt=2024-06-01" / "a.jsonl",
        make_json_line(status=201),
        "a made-up corrupt line",
        "",
    )
    write_lines(tmp_path / "dt=2024-06-02" / "b.jsonl", make_json_line(status=202))
    return tmp_path


@pytest.fixture(scope="module")
def rollup(spark):
    log_rows = [
        request(day * 86_400, edge_region=code)
        for day in (0, 1)
        for code in ("042", " lab/x")
    ]
    return checkpointed(
        enrich(
            region_day_rollup(
                logs(spark, [*log_rows, request(dt=None, timestamp="-")])
            ),
            None,
        )
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("{}", [("2024-06-01", 201), ("2024-06-01", None), ("2024-06-02", 202)]),
        (
            "file://{}/",
            [("2024-06-01", 201), ("2024-06-01", None), ("2024-06-02", 202)],
        ),
        ("{}/dt=2024-06-02", [("2024-06-02", 202)]),
        ("{}/dt=2024-06-02/b.jsonl", [("2024-06-02", 202)]),
        ("{}/dt=2024-06-0[2-9]/*.jsonl", [("2024-06-02", 202)]),
    ],
)
def test_read_logs_derives_dt_partition_from_any_path_form(
    spark, day_folders, pattern, expected
):
    assert_rows(
        read_logs(spark, pattern.format(day_folders)).select("dt", "status"), expected
    )


def test_unpartitioned_gzip_logs_have_null_dt(spark, tmp_path):
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(make_json_line().encode()))
    assert rows(read_logs(spark, str(tmp_path)), "dt", "outcome", "status") == [
        (None, "kept", 200)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columnar_formats_are_read_with_log_schema(spark, tmp_path, file_format):
    path = str(tmp_path / "logs")
    logs(spark, [request(), request(edge_region=None)]).write.save(
        path, file_format, partitionBy="dt"
    )
    logs_df = read_logs(spark, path, file_format)
    assert_rows(
        logs_df.select("dt", "outcome", "bytes"),
        [("2024-06-01", "kept", 100), ("2024-06-01", "no_region", 100)],
    )


def test_parse_folder_day_requires_single_partition_directory():
    assert parse_folder_day("s3a://bucket/logs/dt=2024-06-01/") == "2024-06-01"
    for path in ("logs", "logs/dt=2024-06-0*", "logs/dt=2024-06-01/a.jsonl"):
        with pytest.raises(ValueError, match="not a single"):
            parse_folder_day(path)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
@pytest.mark.parametrize("columns", [("dt", "edge_region"), ()])
def test_table_write_read_round_trip(spark, tmp_path, rollup, file_format, columns):
    path = str(tmp_path / "table")
    write_table(
        rollup, path, TableLayout(file_format, partition_columns=columns, write_tasks=2)
    )
    assert_rows(read_table(spark, path, file_format), rows(rollup))
    parent_dirs = [Path(file).parent for file in list_data_files(path)]
    assert (
        len(parent_dirs) == len(set(parent_dirs)) == 5
        if columns
        else len(parent_dirs) <= 2
    )


def test_partition_is_split_into_multiple_files_only_above_advisory_size(
    spark, tmp_path
):
    regions_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "'2024-06-01' AS dt", "md5(string(id)) AS edge_region"
    )
    for advisory_size in ("64m", "64k"):
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_size}
        ):
            write_table(
                regions_df,
                str(tmp_path / advisory_size),
                TableLayout(partition_columns=("dt",)),
            )
    assert (
        len(list_data_files(tmp_path / "64m"))
        == 1
        < len(list_data_files(tmp_path / "64k"))
    )


def test_single_day_read_scans_only_its_partition(spark, tmp_path, rollup):
    path = str(tmp_path / "table")
    write_table(rollup, path)
    day_df = read_table(spark, path, day="2024-06-02")
    assert_rows(
        day_df.select("edge_region", "dt"),
        [("042", "2024-06-02"), (" lab/x", "2024-06-02")],
    )
    assert all("dt=2024-06-02" in file for file in day_df.inputFiles())
    assert read_table(spark, path, day="2030-01-01").isEmpty()


def test_spark_sql_can_query_table_by_path(spark, tmp_path, rollup):
    path = str(tmp_path / "table")
    write_table(rollup, path)
    result_df = spark.sql(
        f"SELECT error_rate, latency_p95_ms FROM parquet.`{path}` WHERE dt = '2024-06-01'"
    )
    assert rows(result_df) == [(0.0, 10.0)] * 2


@pytest.mark.parametrize(
    ("mode", "row_count"), [("overwrite", 1), ("append", 6), ("ignore", 5)]
)
def test_save_modes(spark, tmp_path, rollup, mode, row_count):
    path = str(tmp_path / "table")
    write_table(rollup, path, UNPARTITIONED_LAYOUT)
    write_table(rollup.limit(1), path, TableLayout(mode=mode, partition_columns=()))
    assert read_table(spark, path).count() == row_count


def test_error_mode_leaves_existing_table_unchanged(tmp_path, rollup):
    path = str(tmp_path / "table")
    write_table(rollup, path, UNPARTITIONED_LAYOUT)
    files = list_data_files(path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(rollup, path, TableLayout(mode="error"))
    assert list_data_files(path) == files


@pytest.mark.parametrize("mode", ["append", "ignore", "error"])
def test_incomplete_table_is_rejected_until_overwritten(spark, tmp_path, rollup, mode):
    path = str(tmp_path / "table")
    write_table(rollup, path, UNPARTITIONED_LAYOUT)
    Path(path, "_temporary").mkdir()
    with pytest.raises(IncompleteTableError):
        read_table(spark, path)
    with pytest.raises(IncompleteTableError):
        write_table(rollup, path, TableLayout(mode=mode))
    write_table(rollup, path, UNPARTITIONED_LAYOUT)
    assert is_complete(spark, path)


@pytest.mark.parametrize("mode", ["ignore", "error"])
def test_empty_directory_from_failed_write_does_not_block_retry(
    spark, tmp_path, rollup, mode
):
    write_table(rollup, str(tmp_path), TableLayout(mode=mode, partition_columns=()))
    assert read_table(spark, str(tmp_path)).count() == 5


def test_write_run_record_overwrites_only_matching_run_id(spark, tmp_path):
    root = str(tmp_path / "records")
    assert read_run_records(spark, root).isEmpty()
    for run_id, rows_read in [("a", 1), ("007", 2), ("a", 3)]:
        write_run_record(
            make_dataframe(
                spark, [{"run_id": run_id, "rows_read": rows_read}], RUN_RECORD_SCHEMA
            ),
            root,
            run_id,
        )
    write_lines(
        Path(root, "run_id=old", "metrics.json"),
        json.dumps({"run_id": "old", "rows_read": 4}, indent=2),
    )
    assert_rows(
        read_run_records(spark, root).select("run_id", "rows_read"),
        [("a", 3), ("007", 2), ("old", 4)],
    )


def test_checkpoints_and_scratch_tables_use_shared_folder(spark):
    shared_dir = storage.shared_folder(spark)
    names_before = storage.list_names(spark, shared_dir)
    checkpointed_df = checkpointed(spark.range(3))
    assert len(set(storage.list_names(spark, shared_dir)) - set(names_before)) == 1
    assert checkpointed_df.count() == 3
    assert storage.scratch_path(spark, "x").startswith(shared_dir)


def test_shared_folder_setting_is_required_on_cluster():
    stub_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    )
    stub_session.conf = SimpleNamespace(get=lambda key, default: default)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(stub_session)


def test_measure_counts_string_size_in_bytes(spark):
    empty_size, long_size = (
        measure(make_dataframe(spark, [(text,), (None,)], "text string"))
        for text in ("", "é" * 500)
    )
    assert (empty_size.rows, long_size.bytes - empty_size.bytes) == (2, 1000)
