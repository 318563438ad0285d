"""Run the jobs and reports on edge cache access logs. The exit code is 0 on success and 1 on failure."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone

from edgetally.jobs.audit import audit_table
from edgetally.jobs.compaction import Compaction
from edgetally.jobs.daily import DailyJob, DayBackfill
from edgetally.jobs.dimension import DimensionError, seed_dimension, upsert_dimension
from edgetally.jobs.gate import PUBLISHED, QualityGate
from edgetally.jobs.incremental import IncrementalRollup
from edgetally.jobs.landing import LandingZone
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.parsing import drop_corrupt
from edgetally.operators.rollup import ROLLUP_INPUTS, rank_regions_by_error_rate
from edgetally.plans.catalog import PLANS
from edgetally.schemas import RAW_LINE_SCHEMA
from edgetally.session import job_session
from edgetally.settings import (
    DEFAULT_APP_NAME,
    SETTINGS_ENV_VAR,
    SettingsError,
    load_rules,
    load_settings,
)
from edgetally.sources.dimension import read_dimension
from edgetally.sources.logs import read_logs
from edgetally.sources.rollup_table import SAVE_MODES, read_table
from edgetally.sources.table_notes import TableOwnershipError
from edgetally.sources.warehouse import ConfiguredWarehouse
from edgetally.streaming import dashboards, events, feeds, tables

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "rollup": (tables.StreamingRollup, feeds.log_file_feed),
    "landing": (tables.StreamingLanding, feeds.raw_line_feed),
    "window-health": (dashboards.WindowHealth, feeds.delivery_feed),
    "top-paths": (dashboards.TopPaths, feeds.delivery_feed),
    "region-freshness": (dashboards.RegionFreshness, feeds.delivery_feed),
    "error-alerts": (events.ErrorAlerts, feeds.delivery_feed),
    "request-dedup": (events.RequestDedup, feeds.delivery_feed),
    "client-sessions": (events.ClientSessions, feeds.delivery_feed),
    "failure-recovery": (events.FailureRecovery, feeds.delivery_feed),
}


class CheckFailedError(Exception):
    """Raised when a command completes but its validation check fails."""


def main(
    argv: Sequence[str] | None = None, environ: Mapping[str, str] = os.environ
) -> int:
    """Run one command and return its exit code."""
    raw_args = list(sys.argv[1:] if argv is None else argv)
    if not raw_args or raw_args[0].endswith((".yaml", ".yml", ".json")):
        raw_args.insert(0, "daily")
    arguments = _build_parser().parse_args(
        raw_args, argparse.Namespace(environ=environ)
    )
    try:
        arguments.command(arguments)
    except (
        SettingsError,
        CheckFailedError,
        DimensionError,
        TableOwnershipError,
    ) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def run() -> None:
    """Configure logging to stderr, run the CLI and exit with the command's exit code."""
    logging.basicConfig(format="{asctime} {levelname} {name}: {message}", style="{")
    logging.getLogger(__package__).setLevel(logging.INFO)
    sys.exit(main())


def _run_daily(arguments: argparse.Namespace, job: type[DailyJob] = DailyJob) -> None:
    """Build the region-day table from raw logs and store the run's health record."""
    settings = load_settings(arguments.settings, arguments.environ)
    with job_session(settings.app_name, settings.shuffle_partitions) as spark:
        job(spark, settings).run(arguments.run_id)


def _run_backfill(arguments: argparse.Namespace) -> None:
    """Reprocess the dt= partition at the input path and overwrite only that day."""
    _run_daily(arguments, DayBackfill)


def _run_audit(arguments: argparse.Namespace) -> None:
    """Reconcile the stored table against the logs and fail on any mismatch."""
    settings = load_settings(arguments.settings, arguments.environ)
    with job_session(settings.app_name, settings.shuffle_partitions) as spark:
        mismatches = (
            audit_table(spark, settings).groupBy("dt").count().orderBy("dt").collect()
        )
    if mismatches:
        summary = ", ".join(
            f"{day} ({region_count} regions)" for day, region_count in mismatches
        )
        raise CheckFailedError(f"the table disagrees with the logs on {summary}")


def _merge(arguments: argparse.Namespace) -> None:
    """Merge new logs into a rollup table, rewriting only the affected day partitions."""
    settings = load_settings(arguments.settings, arguments.environ)
    if settings.layout.file_format.lower() != "parquet":
        raise SettingsError(
            f"a merged table is always Parquet, not {settings.layout.file_format}"
        )
    if settings.layout.partition_columns != ("dt",):
        log.warning(
            "a merged table is partitioned by dt alone, so output.partition_columns does not apply"
        )
    with job_session(settings.app_name, settings.shuffle_partitions) as spark:
        logs = drop_corrupt(
            read_logs(spark, settings.input_path, settings.input_format, ROLLUP_INPUTS)
        )
        table = IncrementalRollup(
            settings.output_path, arguments.ledger, settings.rules
        )
        days = table.merge(
            logs, arguments.load_id, read_dimension(spark, settings.dimension_path)
        )
        log.info("load %s rewrote %d days", arguments.load_id, len(days))


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the days whose logs pass the data quality checks and quarantine the rest."""
    settings = load_settings(arguments.settings, arguments.environ)
    with job_session(settings.app_name, settings.shuffle_partitions) as spark:
        for result in QualityGate(settings, arguments.held).run(spark):
            log.log(
                logging.INFO if result.decision == PUBLISHED else logging.WARNING,
                "%s",
                result,
            )


def _run_compaction(arguments: argparse.Namespace) -> None:
    """Compact small files in the closed day partitions of a Parquet table."""
    with job_session(DEFAULT_APP_NAME) as spark:
        Compaction(
            arguments.table,
            arguments.first_open_day.isoformat(),
            arguments.rows_per_file,
        ).run(spark)


def _run_landing(arguments: argparse.Namespace) -> None:
    """Parse a Parquet table of raw JSON lines into a typed request table and a quarantine table."""
    with job_session(DEFAULT_APP_NAME) as spark:
        LandingZone(arguments.output).land(
            spark.read.schema(RAW_LINE_SCHEMA).parquet(arguments.lines)
        )


def _update_region_dimension(arguments: argparse.Namespace) -> None:
    """Seed or upsert the region dimension from the region codes in the logs."""
    with job_session(DEFAULT_APP_NAME) as spark:
        logs = read_logs(spark, arguments.logs, arguments.format, ["edge_region"])
        {"seed": seed_dimension, "complete": upsert_dimension}[arguments.action](
            logs, arguments.dimension
        )


def _show_worst_regions(arguments: argparse.Namespace) -> None:
    """Print one day's regions from the stored table, highest error rate first."""
    with job_session(DEFAULT_APP_NAME) as spark:
        table = read_table(spark, arguments.table, arguments.format, day=arguments.day)
        rank_regions_by_error_rate(table, arguments.day).show(
            arguments.rows, truncate=False
        )


def _run_report(arguments: argparse.Namespace) -> None:
    """Run a named plan against a warehouse directory and write or preview its result."""
    plan = PLANS[arguments.name]
    options = {
        name: value for name in ("day", "cutoff") if (value := getattr(arguments, name))
    }
    required = inspect.signature(plan).parameters.keys() & {"day", "cutoff"}
    if unknown := sorted(options.keys() - required):
        raise SettingsError(f"{arguments.name} does not take --{unknown[0]}")
    if missing := sorted(required - options.keys()):
        raise SettingsError(f"{arguments.name} needs --{missing[0]}")
    warehouse = ConfiguredWarehouse(
        arguments.warehouse, load_rules(arguments.settings, arguments.environ)
    )
    with job_session(DEFAULT_APP_NAME) as spark:
        result = plan(spark, warehouse, **options)
        if arguments.output:
            result.write.save(arguments.output, arguments.format, arguments.mode)
        else:
            result.show()


def _list_reports(_arguments: argparse.Namespace) -> None:
    """List the named plans."""
    for name, plan in sorted(PLANS.items()):
        print(f"{name:32}{inspect.getdoc(plan)}")


def _run_stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files arriving in a directory."""
    job_class, feed = STREAMING_JOBS[arguments.name]
    job_fields = {field.name for field in fields(job_class)}
    if arguments.dimension and "dimension" not in job_fields:
        raise SettingsError(f"{arguments.name} does not use a region dimension")
    options = (
        {"rules": load_rules(arguments.settings, arguments.environ)}
        if "rules" in job_fields
        else {}
    )
    with job_session(DEFAULT_APP_NAME) as spark:
        dimension = read_dimension(spark, arguments.dimension)
        # Snapshot the dimension, since the job would fail if its files were overwritten mid-run.
        options |= (
            {}
            if dimension is None
            else {"dimension": materialize_to_parquet(dimension)}
        )
        interval = timedelta(seconds=arguments.every) if arguments.every else None
        job_class(arguments.output, **options).run(
            feed(spark, arguments.input, arguments.files_per_batch), interval
        )


def _send_heartbeat(arguments: argparse.Namespace) -> None:
    """Send a heartbeat to advance event time on an idle delivery feed, so streaming jobs close their windows."""
    with job_session(DEFAULT_APP_NAME) as spark:
        feeds.send_heartbeat(
            spark, arguments.input, arguments.now or datetime.now(timezone.utc)
        )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=DEFAULT_APP_NAME, description=__doc__)
    commands = parser.add_subparsers(
        title="commands (daily if none is given)", metavar="COMMAND", required=True
    )

    def add(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    daily = add("daily", _run_daily)
    backfill = add("backfill", _run_backfill)
    audit = add("audit", _run_audit)
    merge = add("merge", _merge)
    publish = add("publish", _publish)
    for job in (daily, backfill, audit, merge, publish):
        job.add_argument(
            "settings",
            nargs="?",
            help=f"YAML or JSON file (default: ${SETTINGS_ENV_VAR} or built in)",
        )
    for job in (daily, backfill):
        job.add_argument(
            "--run-id",
            help="id of the health record, which a retry then replaces (default: a new one)",
        )
    merge.add_argument(
        "--load-id",
        required=True,
        help="name of this load; names must sort in the order of loading",
    )
    merge.add_argument(
        "--ledger", required=True, help="folder for the tallies of all loads"
    )
    publish.add_argument(
        "--held",
        required=True,
        help="folder for the table of the days that are held back",
    )

    compact = add("compact", _run_compaction)
    compact.add_argument("table", help="Parquet table with dt= folders")
    compact.add_argument(
        "first_open_day",
        type=date.fromisoformat,
        help="the first day that still receives files",
    )
    compact.add_argument("--rows-per-file", type=int, default=Compaction.rows_per_file)

    land = add("land", _run_landing)
    land.add_argument("lines", help="Parquet table with file_id, line_no, dt and line")
    land.add_argument("output", help="folder for the two tables")

    regions = add("regions", _update_region_dimension)
    regions.add_argument("action", choices=["seed", "complete"])
    regions.add_argument("logs", help="folder of log files")
    regions.add_argument("dimension", help="folder of the dimension's JSON lines")
    regions.add_argument("--format", default="json", help="format of the logs")

    worst = add("worst-regions", _show_worst_regions)
    worst.add_argument("table", help="folder of the region-day table")
    worst.add_argument("day", help="YYYY-MM-DD")
    worst.add_argument("--format", default="parquet", help="format of the table")
    worst.add_argument("--rows", type=int, default=50, help="how many regions to print")

    report = add("report", _run_report)
    report.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="see the reports command"
    )
    report.add_argument(
        "warehouse", help="folder with access_logs.parquet and the other tables"
    )
    report.add_argument("--day", help="YYYY-MM-DD, for the plans about one day")
    report.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="ISO-8601 instant up to which a model learns",
    )
    report.add_argument("--output", help="where to store the whole result")
    report.add_argument(
        "--format", default="parquet", help="format of the stored result"
    )
    report.add_argument(
        "--mode",
        default="error",
        choices=SAVE_MODES,
        help="what to do if the output exists",
    )
    add("reports", _list_reports)

    stream = add("stream", _run_stream)
    stream.add_argument("name", choices=list(STREAMING_JOBS))
    stream.add_argument("input", help="folder in which files arrive")
    stream.add_argument(
        "output", help="folder for the job's table, side outputs and checkpoints"
    )
    stream.add_argument(
        "--dimension", help="the region dimension's JSON lines, read once at the start"
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running (default: stop when caught up)",
    )
    stream.add_argument("--files-per-batch", type=int, help="limit the size of a batch")
    for job in (report, stream):
        job.add_argument(
            "--settings",
            help="the daily job's file, for its error threshold and hit values",
        )

    heartbeat = add("heartbeat", _send_heartbeat)
    heartbeat.add_argument("input", help="folder in which files arrive")
    heartbeat.add_argument(
        "--now",
        type=_parse_timestamp,
        help="ISO-8601 instant (default: the current time)",
    )
    return parser
