"""End-to-end CLI tests, from argument parsing to exit codes."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from edgetally import cli
from edgetally.jobs.incremental import IncrementalRollup
from edgetally.jobs.landing import LandingZone
from edgetally.sources.dimension import read_dimension
from edgetally.sources.rollup_table import read_table
from edgetally.sources.run_records import read_run_records
from edgetally.sources.warehouse import table_path
from edgetally.streaming.dashboards import WindowHealth
from edgetally.streaming.events import ClientSessions
from edgetally.streaming.feeds import log_file_feed
from edgetally.streaming.tables import StreamingRollup
from tests.comparison import assert_rows, rows
from tests.samples import list_data_files, make_json_line, logs, request, write_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def environ(tmp_path) -> dict[str, str]:
    write_lines(
        tmp_path / "logs" / "dt=2024-06-01" / "a.jsonl",
        make_json_line(),
        make_json_line(edge_region="eu-1", status=500),
    )
    return {
        "INPUT_PATH": (tmp_path / "logs").as_uri(),
        "OUTPUT_PATH": (tmp_path / "table").as_uri(),
        "OBSERVABILITY_PATH": str(tmp_path / "records"),
    }


def test_daily_job_runs_as_subprocess(spark, environ, tmp_path):
    subprocess_env = {
        **os.environ,
        **environ,
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
    }
    command = [sys.executable, "-m", "edgetally"]
    subprocess_env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    )
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=subprocess_env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert read_table(spark, environ["OUTPUT_PATH"]).count() == 2


@pytest.mark.parametrize("input_path", ["", "${NOT_SET}", "/no/such/folder"])
def test_invalid_input_path_exits_with_1_and_writes_nothing(
    environ, tmp_path, input_path
):
    assert cli.main(["daily"], {**environ, "INPUT_PATH": input_path}) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["logs"]


def test_audit_fails_until_late_data_is_backfilled(
    spark, environ, tmp_path, caplog, capsys
):
    assert cli.main(["daily", "--run-id", "first"], environ) == 0
    write_lines(tmp_path / "logs" / "dt=2024-06-01" / "late.jsonl", make_json_line())
    assert cli.main(["audit"], environ) == 1
    assert "2024-06-01 (1 regions)" in caplog.text
    backfill_env = {**environ, "INPUT_PATH": f"{environ['INPUT_PATH']}/dt=2024-06-01"}
    assert cli.main(["backfill", "--run-id", "second"], backfill_env) == 0
    assert cli.main(["audit"], environ) == 0
    run_records = read_run_records(spark, environ["OBSERVABILITY_PATH"])
    assert_rows(
        run_records.select("run_id", "rows_read"), [("first", 2), ("second", 3)]
    )

    assert cli.main(["worst-regions", environ["OUTPUT_PATH"], "2024-06-01"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.index("eu-1") < stdout.index("us-east-1")


def test_existing_session_and_its_config_are_preserved(spark, environ, tmp_path):
    config = tmp_path / "job.yaml"
    config.write_text(
        "input: {path: '${INPUT_PATH}'}\noutput: {path: '${OUTPUT_PATH}'}\nspark: {shuffle_partitions: 3}"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with ThreadPoolExecutor() as pool:
        assert pool.submit(cli.main, ["daily", str(config)], environ).result() == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert read_table(spark, environ["OUTPUT_PATH"]).count() == 2


def test_merge_and_stream_produce_same_rollup(spark, environ, tmp_path):
    assert (
        cli.main(
            ["merge", "--load-id", "1", "--ledger", str(tmp_path / "ledger")], environ
        )
        == 0
    )
    assert (
        cli.main(["stream", "rollup", environ["INPUT_PATH"], str(tmp_path / "live")])
        == 0
    )
    merged_df, streamed_df = (
        IncrementalRollup(path, "").read(spark).drop("first_load", "last_load")
        for path in (environ["OUTPUT_PATH"], str(tmp_path / "live" / "table"))
    )
    assert merged_df.count() == 2
    assert_rows(streamed_df, rows(merged_df))
    assert cli.main(["audit"], environ) == 0


def test_merge_rejects_daily_job_table_without_modifying_files(
    environ, tmp_path, caplog
):
    assert cli.main(["daily"], environ) == 0
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert (
        cli.main(
            ["merge", "--load-id", "1", "--ledger", str(tmp_path / "ledger")], environ
        )
        == 1
    )
    assert "was not built from the ledger" in caplog.text
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == original_mtimes


def test_backfill_rejects_merged_table(spark, environ, tmp_path, caplog):
    assert (
        cli.main(
            ["merge", "--load-id", "1", "--ledger", str(tmp_path / "ledger")], environ
        )
        == 0
    )
    assert "partitioned by dt alone" in caplog.text
    assert (
        cli.main(
            ["backfill"],
            {**environ, "INPUT_PATH": f"{environ['INPUT_PATH']}/dt=2024-06-01"},
        )
        == 1
    )
    assert read_table(spark, environ["OUTPUT_PATH"]).count() == 2


def test_streaming_jobs_and_reports_use_configured_metric_rules(spark, tmp_path):
    config = tmp_path / "job.yaml"
    warehouse = str(tmp_path / "warehouse")
    config.write_text(
        "metrics: {error_status_threshold: 500, cache_hit_values: [stale]}"
    )
    input_dir = table_path(warehouse, "access_logs")
    job_root = str(tmp_path / "live")
    report_dir = str(tmp_path / "report")
    logs(
        spark,
        [
            request(status=404),
            request(status=404),
            request(status=503, cache_status="STALE"),
        ],
    ).write.save(input_dir)
    assert (
        cli.main(
            ["stream", "window-health", input_dir, job_root],
            {"PIPELINE_CONFIG": str(config)},
        )
        == 0
    )
    assert (
        cli.main(
            [
                "report",
                "region_day_rollup",
                warehouse,
                "--output",
                report_dir,
                "--settings",
                str(config),
            ]
        )
        == 0
    )
    for df in (WindowHealth(job_root).read(spark), spark.read.parquet(report_dir)):
        assert_rows(df.select("cache_hit_count", "error_count"), [(1, 1)])


def test_publish_and_compact_commands(spark, environ, tmp_path):
    assert cli.main(["publish", "--held", environ["INPUT_PATH"]], environ) == 1
    assert cli.main(["publish", "--held", str(tmp_path / "held")], environ) == 0
    assert read_table(spark, environ["OUTPUT_PATH"]).count() == 2
    for _ in range(2):
        logs(spark, [request()]).write.parquet(
            str(tmp_path / "requests"), "append", "dt"
        )
    assert cli.main(["compact", str(tmp_path / "requests"), "2024-06-02"]) == 0
    assert len(list_data_files(tmp_path / "requests")) == 1


def test_streaming_job_succeeds_after_dimension_files_are_deleted(
    spark, environ, tmp_path, monkeypatch
):
    dimension_file = tmp_path / "regions" / "regions.jsonl"
    job_root = str(tmp_path / "live")

    class DimensionDeletingRollup(StreamingRollup):
        def writers(self, feed):
            dimension_file.unlink()
            return super().writers(feed)

    monkeypatch.setitem(
        cli.STREAMING_JOBS, "rollup", (DimensionDeletingRollup, log_file_feed)
    )
    dimension_dir = write_lines(
        dimension_file, '{"edge_region": "eu-1", "region_tier": "partner"}'
    )
    assert (
        cli.main(
            [
                "stream",
                "rollup",
                environ["INPUT_PATH"],
                job_root,
                "--dimension",
                dimension_dir,
            ]
        )
        == 0
    )
    assert_rows(
        StreamingRollup(job_root).read(spark).select("region_tier"),
        [("partner",), (None,)],
    )


def test_regions_commands_seed_dimension_and_add_missing_regions(
    spark, environ, tmp_path
):
    dimension_dir = str(tmp_path / "regions")
    assert cli.main(["regions", "seed", environ["INPUT_PATH"], dimension_dir]) == 0
    write_lines(
        tmp_path / "logs" / "dt=2024-06-02" / "a.jsonl",
        make_json_line(edge_region="ap-1"),
    )
    assert cli.main(["regions", "complete", environ["INPUT_PATH"], dimension_dir]) == 0
    assert_rows(
        read_dimension(spark, dimension_dir).select("region_display_name"),
        [("Us East 1",), ("Eu 1",), ("Ap 1",)],
    )


def test_land_command_quarantines_invalid_lines(spark, odd_warehouse, tmp_path):
    assert (
        cli.main(
            [
                "land",
                table_path(odd_warehouse, "access_log_lines"),
                str(tmp_path / "zone"),
            ]
        )
        == 0
    )
    assert not LandingZone(str(tmp_path / "zone")).quarantine(spark).isEmpty()


def test_reports_are_listed_and_saved_without_overwriting(
    spark, odd_warehouse, tmp_path, capsys
):
    assert cli.main(["reports"]) == 0
    assert "status_breakdown" in capsys.readouterr().out
    command = [
        "report",
        "status_breakdown",
        odd_warehouse,
        "--output",
        str(tmp_path / "report"),
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    assert "count_5xx" in spark.read.parquet(str(tmp_path / "report")).columns


def test_report_options_are_validated_against_plan_parameters(
    spark, odd_warehouse, tmp_path, caplog
):
    options = [
        odd_warehouse,
        "--day",
        "2024-06-02",
        "--output",
        str(tmp_path / "report"),
    ]
    assert cli.main(["report", "status_breakdown", *options]) == 1
    assert "does not take --day" in caplog.text
    assert cli.main(["report", "cache_hit_model", odd_warehouse]) == 1
    assert "needs --cutoff" in caplog.text
    assert cli.main(["report", "regions_by_error_rate", *options]) == 0
    assert set(rows(spark.read.parquet(options[-1]), "dt")) == {("2024-06-02",)}


def test_heartbeat_lets_streaming_job_close_last_session(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_root = str(tmp_path / "sessions")
    logs(spark, [request()]).write.parquet(input_dir)
    assert cli.main(["heartbeat", input_dir, "--now", "2024-06-02"]) == 0
    assert cli.main(["stream", "client-sessions", input_dir, job_root]) == 0
    assert ClientSessions(job_root).read(spark).count() == 1


def test_config_file_without_subcommand_defaults_to_daily_job(environ, caplog):
    assert cli.main(["missing.yaml"], environ) == 1
    assert "missing.yaml cannot be read" in caplog.text
