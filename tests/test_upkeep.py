"""Tests for the daily partition quality gate and table compaction. The corrupt lines are synthetic test data."""

from pathlib import Path

import pytest

from edgetally.jobs.compaction import Compaction
from edgetally.jobs.gate import QualityGate
from edgetally.schemas import DELIVERY_SCHEMA
from edgetally.settings import JobSettings, SettingsError
from edgetally.sources.rollup_table import is_complete, read_table
from edgetally.sources.table_notes import changing
from tests.comparison import assert_rows, rows
from tests.samples import list_data_files, make_json_line, logs, request, write_lines

FILE_ROW_COUNTS = {
    "2024-06-01": [3, 3, 3, 1],
    "2024-06-02": [4, 1],
    "2024-06-03": [9],
    None: [1, 1],
    "2024-06-09": [1, 1],
}


def write_log_partition(
    root: Path, day: int, valid_count: int, corrupt_count: int = 0
) -> None:
    write_lines(
        root / "logs" / f"dt=2024-06-{day:02d}" / "a.jsonl",
        *[make_json_line()] * valid_count,
        *["{"] * corrupt_count,
        "",
    )


@pytest.fixture
def gate(tmp_path) -> QualityGate:
    return QualityGate(
        JobSettings(str(tmp_path / "logs"), str(tmp_path / "table")),
        str(tmp_path / "held"),
    )


@pytest.fixture
def compaction(spark, tmp_path) -> Compaction:
    path = str(tmp_path / "requests")
    for day, row_counts in FILE_ROW_COUNTS.items():
        for row_count in row_counts:
            logs(spark, [request(n // 2, dt=day) for n in range(row_count)]).coalesce(
                1
            ).write.parquet(path, "append", "dt")
    return Compaction(path, first_open_day="2024-06-09", rows_per_file=4)


def test_gate_holds_only_partitions_that_violate_thresholds(spark, tmp_path, gate):
    for day, line_counts in enumerate([(19, 1), (18, 1), (9, 0), (8, 0), (0, 0)], 1):
        write_log_partition(tmp_path, day, *line_counts)
    assert [day[1:] for day in gate.run(spark)] == [
        (19, 1, None, "published"),
        (18, 1, 19, "held_corrupt"),
        (9, 0, 18, "published"),
        (8, 0, 18, "held_volume"),
        (0, 0, 9, "held_volume"),
    ]
    assert_rows(
        gate.stored_days(spark).drop("dt"),
        [(1, 19, 0), (0, 0, 18), (1, 9, 0), (0, 0, 8)],
    )


def test_gate_keeps_published_version_until_held_partition_passes(
    spark, tmp_path, gate
):
    stored_counts = []
    for line_counts in [(5, 0), (6, 3), (6, 3), (7, 0)]:
        write_log_partition(tmp_path, 1, *line_counts)
        gate.run(spark)
        stored_counts += rows(
            gate.stored_days(spark), "published_requests", "held_requests"
        )
    assert stored_counts == [(5, 0), (5, 6), (5, 6), (7, 0)]


def test_gate_rejects_unpartitioned_logs(spark, tmp_path, gate):
    write_lines(tmp_path / "logs" / "a.jsonl", make_json_line())
    with pytest.raises(SettingsError, match="dt= folders"):
        gate.run(spark)


def test_compaction_minimizes_files_in_closed_partitions_and_preserves_rows(
    spark, compaction
):
    expected_rows = rows(read_table(spark, compaction.path, schema=DELIVERY_SCHEMA))
    files_before = list_data_files(compaction.path)
    compaction.run(spark)
    assert compaction.file_counts(spark) == dict(zip(FILE_ROW_COUNTS, [3, 2, 3, 1, 2]))
    assert_rows(
        read_table(spark, compaction.path, schema=DELIVERY_SCHEMA), expected_rows
    )
    files_after = list_data_files(compaction.path)
    assert {file[3:13] for file in files_before if file in files_after} == {
        "2024-06-02",
        "2024-06-09",
    }
    compaction.run(spark)
    assert list_data_files(compaction.path) == files_after


def test_interrupted_compaction_is_detected_and_recovers_without_data_loss(
    spark, compaction, monkeypatch
):
    def fail_during_replace(job, session):
        with changing(session, job.path, "compaction"):
            Path(job.path, list_data_files(job.path)[0]).unlink()
            raise InterruptedError

    expected_rows = rows(read_table(spark, compaction.path, schema=DELIVERY_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Compaction, "_replace_from_copy", fail_during_replace)
        compaction.run(spark)
    assert not is_complete(spark, compaction.path)
    compaction.run(spark)
    assert_rows(
        read_table(spark, compaction.path, schema=DELIVERY_SCHEMA), expected_rows
    )
