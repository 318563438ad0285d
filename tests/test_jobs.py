"""End-to-end tests for the batch jobs, including failures and reruns. The corrupt lines are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from edgetally.functions.requests import RequestRules
from edgetally.jobs.audit import audit_table
from edgetally.jobs.daily import DailyJob, DayBackfill
from edgetally.jobs.incremental import IncrementalRollup
from edgetally.jobs.landing import LandingZone
from edgetally.operators.rollup import region_day_rollup
from edgetally.schemas import RAW_LINE_SCHEMA, ROLLUP_SCHEMA, RUN_RECORD_SCHEMA
from edgetally.settings import JobSettings
from edgetally.sources import ledger
from edgetally.sources.rollup_table import TableLayout, is_complete, read_table
from edgetally.sources.run_records import read_run_records
from tests.comparison import assert_rows, rows
from tests.samples import (
    list_data_files,
    make_dataframe,
    make_json_line,
    logs,
    request,
    write_lines,
)

DAY = 86_400
EXPECTED_ROWS = [
    ("a", "2024-06-01", 2, 1, "primary"),
    ("b", "2024-06-01", 1, 1, None),
    ("a", "2024-06-02", 1, 1, "primary"),
]


@pytest.fixture
def settings(tmp_path) -> JobSettings:
    write_lines(
        tmp_path / "logs" / "dt=2024-06-01" / "part.jsonl",
        make_json_line(edge_region="a"),
        make_json_line(5 * DAY, edge_region="a", cache_status="STALE", status=404),
        make_json_line(edge_region="b"),
        make_json_line(edge_region=None),
        make_json_line(edge_region="a", status="200"),
        make_json_line()[:30],
        "",
    )
    write_lines(
        tmp_path / "logs" / "dt=2024-06-02" / "part.jsonl",
        make_json_line(DAY, edge_region="a"),
    )
    write_lines(
        tmp_path / "regions" / "regions.jsonl",
        '{"edge_region": "a", "region_tier": "primary"}',
    )
    return JobSettings(
        *(str(tmp_path / name) for name in ("logs", "table", "regions", "records"))
    )


def read_output_table(spark, settings):
    table_df = read_table(spark, settings.output_path)
    return table_df.select(
        "edge_region", "dt", "request_count", "cache_hit_count", "region_tier"
    )


def settings_for_day(settings, day="2024-06-01", **overrides):
    return replace(settings, input_path=f"{settings.input_path}/dt={day}", **overrides)


class FailingWriteJob(DailyJob):
    def store_table(self, table_df):
        super().store_table(
            table_df.withColumn("error_rate", F.raise_error("disk lost").cast("double"))
        )


def test_run_writes_table_and_run_record(spark, settings):
    result = DailyJob(spark, settings).run()
    assert_rows(read_output_table(spark, settings), EXPECTED_ROWS)
    assert [
        str(Path(file).parent) for file in list_data_files(settings.output_path)
    ] == [
        "dt=2024-06-01/edge_region=a",
        "dt=2024-06-01/edge_region=b",
        "dt=2024-06-02/edge_region=a",
    ]
    [file] = list_data_files(settings.record_path)
    record = json.loads(Path(settings.record_path, file).read_text())
    assert file.startswith(f"run_id={result.run_id}/")
    assert list(record) == RUN_RECORD_SCHEMA.names
    assert [
        record[name] for name in ("rows_read", "rows_written", "corrupt_rows", "extra")
    ] == [4, 4, 2, None]


def test_run_logs_result_and_stores_labels_as_json_object(spark, settings, caplog):
    caplog.set_level("INFO", "edgetally")
    labels = {"ticket": "0042", "attempt": 2}
    result = DailyJob(spark, settings).run("nightly", labels)
    assert result == (
        "nightly",
        settings.output_path,
        f"{settings.record_path}/run_id=nightly",
        4,
    )
    assert json.dumps(result._asdict()) in caplog.text
    [file] = list_data_files(result.record_path)
    assert json.loads(Path(result.record_path, file).read_text())["extra"] == labels
    assert (
        json.loads(read_run_records(spark, settings.record_path).first().extra)
        == labels
    )
    assert DailyJob(spark, replace(settings, record_path=None)).run()[2:] == ("", 4)


def test_run_reads_logs_once_and_leaves_nothing_cached(spark, settings):
    class InputTruncatingJob(DailyJob):
        def store_record(self, record, run):
            for file in Path(settings.input_path).rglob("*.jsonl"):
                file.write_text("")
            super().store_record(record, run)

    InputTruncatingJob(spark, settings).run()
    assert rows(read_run_records(spark, settings.record_path), "rows_read") == [(4,)]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_empty_input_writes_empty_table_and_zero_metrics(spark, settings, tmp_path):
    (tmp_path / "nothing").mkdir()
    DailyJob(spark, replace(settings, input_path=str(tmp_path / "nothing"))).run()
    assert read_output_table(spark, settings).isEmpty()
    assert rows(
        read_run_records(spark, settings.record_path), *RUN_RECORD_SCHEMA.names[6:13]
    ) == [(0,) * 7]


def test_run_records_can_be_disabled(spark, settings):
    DailyJob(spark, replace(settings, record_path=None)).run()
    assert not Path(settings.record_path).exists()


@pytest.mark.parametrize("missing", ["input_path", "dimension_path"])
def test_missing_path_fails_before_any_write(spark, settings, tmp_path, missing):
    with pytest.raises(AnalysisException):
        DailyJob(spark, replace(settings, **{missing: str(tmp_path / "typo")})).run()
    assert (
        not Path(settings.output_path).exists()
        and not Path(settings.record_path).exists()
    )


def test_failed_run_writes_no_record_and_retries_are_idempotent(spark, settings):
    with pytest.raises(PySparkException, match="disk lost"):
        FailingWriteJob(spark, settings).run("night-1")
    assert not is_complete(spark, settings.output_path)
    assert read_run_records(spark, settings.record_path).isEmpty()
    for run_id in ("night-1", "night-1", "night-2"):
        DailyJob(spark, settings).run(run_id)
    assert_rows(read_output_table(spark, settings), EXPECTED_ROWS)
    assert_rows(
        read_run_records(spark, settings.record_path).select("run_id"),
        [("night-1",), ("night-2",)],
    )


def test_backfill_fully_overwrites_only_target_partition(spark, settings):
    DailyJob(spark, settings).run()
    other_day_files = list_data_files(f"{settings.output_path}/dt=2024-06-02")
    backfill_settings = settings_for_day(
        settings, rules=RequestRules(hit_values=("HIT", "STALE"))
    )
    write_lines(
        Path(backfill_settings.input_path, "part.jsonl"),
        make_json_line(edge_region="a", cache_status="STALE"),
    )
    for _ in range(2):
        DayBackfill(spark, backfill_settings).run()
        assert_rows(
            read_output_table(spark, settings),
            [("a", "2024-06-01", 1, 1, "primary"), EXPECTED_ROWS[2]],
        )
    assert list_data_files(f"{settings.output_path}/dt=2024-06-02") == other_day_files


def test_failed_backfill_marks_table_incomplete_until_retried(spark, settings):
    class FailingBackfill(FailingWriteJob, DayBackfill):
        pass

    DayBackfill(spark, settings_for_day(settings, "2024-06-02")).run()
    assert_rows(read_output_table(spark, settings), EXPECTED_ROWS[2:])
    with pytest.raises(PySparkException, match="disk lost"):
        FailingBackfill(spark, settings_for_day(settings)).run()
    assert not is_complete(spark, settings.output_path)
    DayBackfill(spark, settings_for_day(settings)).run()
    assert_rows(read_output_table(spark, settings), EXPECTED_ROWS)


def test_backfill_requires_dt_as_first_partition_column(spark, settings):
    with pytest.raises(ValueError, match="partitioned by dt first"):
        DayBackfill(
            spark,
            settings_for_day(
                settings, layout=TableLayout(partition_columns=("edge_region", "dt"))
            ),
        ).run()


def test_audit_detects_source_changes_since_run(spark, settings):
    write_lines(
        Path(settings.input_path, "dt=2024-06-03", "part.jsonl"),
        make_json_line(edge_region=""),
    )
    DailyJob(spark, settings).run()
    assert audit_table(spark, settings).isEmpty()
    write_lines(
        Path(settings.input_path, "dt=2024-06-01", "late.jsonl"),
        make_json_line(edge_region="b"),
    )
    write_lines(
        Path(settings.input_path, "dt=2024-06-02", "part.jsonl"),
        make_json_line(edge_region="c"),
    )
    findings = [
        ("b", "2024-06-01", "different"),
        ("a", "2024-06-02", "unexpected"),
        ("c", "2024-06-02", "missing"),
    ]
    assert_rows(
        audit_table(spark, settings).select("edge_region", "dt", "finding"), findings
    )
    assert_rows(
        audit_table(spark, settings_for_day(settings)).select(
            "edge_region", "dt", "finding"
        ),
        findings[:1],
    )


class TestIncrementalRollup:
    EARLY = [request(time_taken_ms=5), request(-DAY), request(dt=None, timestamp=None)]
    LATE = [
        request(time_taken_ms=70),
        request(edge_region=""),
        request(DAY),
        request(dt=None, timestamp="-"),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = IncrementalRollup(str(tmp_path / "table"), str(tmp_path / "ledger"))
        table.merge(logs(spark, self.EARLY), "load-1")
        return table

    def assert_equals_rebuild(self, spark, table):
        rebuilt_df = region_day_rollup(logs(spark, self.EARLY + self.LATE))
        assert_rows(table.read(spark).select(*ROLLUP_SCHEMA.names), rows(rebuilt_df))

    def test_only_affected_partitions_are_rewritten(self, spark, table):
        unaffected_files = list_data_files(f"{table.table_path}/dt=2024-05-31")
        assert set(table.merge(logs(spark, self.LATE), "load-2")) == {
            "2024-06-01",
            "2024-06-02",
            None,
        }
        assert list_data_files(f"{table.table_path}/dt=2024-05-31") == unaffected_files
        self.assert_equals_rebuild(spark, table)

    def test_merge_is_idempotent(self, spark, table):
        for load_id, records in [
            ("load-2", self.LATE),
            ("load-2", self.LATE),
            ("load-1", self.EARLY),
            ("load-3", []),
        ]:
            table.merge(logs(spark, records), load_id)
        self.assert_equals_rebuild(spark, table)

    def test_retry_recovers_from_failure_between_ledger_and_table_writes(
        self, spark, table, monkeypatch
    ):
        original_overwrite = ledger.overwrite_partitions

        def fail_on_table_write(df, path, *columns):
            if path == table.table_path:
                raise InterruptedError
            original_overwrite(df, path, *columns)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(ledger, "overwrite_partitions", fail_on_table_write)
            table.merge(logs(spark, self.LATE), "load-2")
        table.merge(logs(spark, self.LATE), "load-2")
        self.assert_equals_rebuild(spark, table)


def test_landing_quarantines_rejected_raw_lines_and_is_idempotent(spark, tmp_path):
    raw_lines = [
        make_json_line(),
        make_json_line(),
        make_json_line(edge_region=None),
        "cut off {",
        " ",
    ]
    lines_df = make_dataframe(
        spark,
        [(7, line_no, "2024-06-01", line) for line_no, line in enumerate(raw_lines, 1)],
        RAW_LINE_SCHEMA,
    )
    zone = LandingZone(str(tmp_path / "zone"))
    for _ in range(2):
        zone.land(lines_df.repartition(4))
    assert_rows(
        zone.requests(spark).select("line_no", "dt", "status"),
        [(n, "2024-06-01", 200) for n in (1, 2)],
    )
    assert_rows(
        zone.quarantine(spark).select("file_id", "line_no", "outcome", "line"),
        [(7, 3, "no_region", raw_lines[2]), (7, 4, "corrupt", raw_lines[3])],
    )
    assert len(list_data_files(zone.requests_path)) == 1
