"""Daily job that builds an enriched region-day table and a health record from raw logs."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.health import Run, run_record, aggregate_outcomes
from edgetally.operators.materialize import cached
from edgetally.operators.parsing import KEPT
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import ROLLUP_INPUTS, rollup_from_partials
from edgetally.settings import JobSettings
from edgetally.sources.dimension import read_dimension
from edgetally.sources.logs import parse_folder_day, read_logs
from edgetally.sources.rollup_table import replace_day, write_table
from edgetally.sources.run_records import record_folder, write_run_record

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """Summary of a completed run. ``record_path`` is empty if health records are disabled."""

    run_id: str
    output_path: str
    record_path: str
    rows_read: int


class DailyJob:
    """Builds the region-day table from all logs under the input path.

    The logs are parsed and reduced to partial aggregates in a single pass. Only the partials are
    cached, and both outputs are derived from them. The health record is written last, so it also
    serves as a success marker. A failed run raises and can be retried without cleanup.
    """

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        self.spark = spark
        self.settings = settings

    def run(
        self, run_id: str | None = None, extra: Mapping[str, object] | None = None
    ) -> RunResult:
        """Run the job, then log and return its result. ``extra`` holds custom labels for the health record.

        Retries with the same ``run_id``, e.g. from a scheduler, produce a single record.
        """
        settings = self.settings
        run = Run.begin(settings.input_path, settings.output_path, run_id, extra)
        log.info("run %s reads %s", run.run_id, settings.input_path)
        dimension = read_dimension(self.spark, settings.dimension_path)
        parsed = read_logs(
            self.spark, settings.input_path, settings.input_format, ROLLUP_INPUTS
        )
        with cached(aggregate_outcomes(parsed, settings.rules)) as partials:
            valid_partials = partials.filter(F.col("outcome") == KEPT)
            self.store_table(enrich(rollup_from_partials(valid_partials), dimension))
            rows_read = valid_partials.agg(
                F.zeroifnull(F.sum("request_count"))
            ).first()[0]
            if settings.record_path:
                self.store_record(
                    run_record(partials, run, datetime.now(timezone.utc)), run
                )
        record_path = (
            record_folder(settings.record_path, run.run_id)
            if settings.record_path
            else ""
        )
        result = RunResult(run.run_id, settings.output_path, record_path, rows_read)
        log.info("run finished: %s", json.dumps(result._asdict()))
        return result

    def store_table(self, table: DataFrame) -> None:
        """Write the enriched rollup. Override to use a different sink."""
        write_table(table, self.settings.output_path, self.settings.layout)

    def store_record(self, record: DataFrame, run: Run) -> None:
        """Write the health record. Override to use a different sink."""
        write_run_record(record, self.settings.record_path, run.run_id)


class DayBackfill(DailyJob):
    """Runs the daily job for a single ``dt=`` partition, overwriting only that day."""

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        super().__init__(spark, settings)
        self.day = parse_folder_day(settings.input_path)

    def store_table(self, table: DataFrame) -> None:
        """Overwrite the day's partition with the new rows."""
        replace_day(table, self.settings.output_path, self.day, self.settings.layout)
