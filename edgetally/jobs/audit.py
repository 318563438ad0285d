"""Reconciliation of a stored region-day table against the logs, to find days that need a backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where
from edgetally.operators.normalize import normalize
from edgetally.operators.parsing import drop_corrupt
from edgetally.operators.rollup import REGION_DAY, ROLLUP_INPUTS
from edgetally.operators.tally import COUNTERS, count_requests
from edgetally.settings import JobSettings
from edgetally.sources.logs import parse_folder_day, is_day_folder, read_logs
from edgetally.sources.rollup_table import read_table


def audit_table(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Return the region-days where the output table's counters differ from those recomputed from the logs.

    If the input path is a single ``dt=`` partition, only that day is audited.
    """
    day = (
        parse_folder_day(settings.input_path)
        if is_day_folder(settings.input_path)
        else None
    )
    logs = drop_corrupt(
        read_logs(spark, settings.input_path, settings.input_format, ROLLUP_INPUTS)
    )
    stored = read_table(
        spark, settings.output_path, settings.layout.file_format, day=day
    )
    return compare_rollups(
        stored, count_requests(normalize(logs, settings.rules), REGION_DAY)
    )


def compare_rollups(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the mismatches between two rollups, with ``stored_<counter>`` and ``logged_<counter>`` columns.

    ``finding`` is ``missing`` for a region-day found only in the logs, ``unexpected`` for one found
    only in the table, and ``different`` otherwise. Duplicate rows from repeated appends are summed.
    """
    # An empty region code is read back as null when the table is partitioned by region.
    keys = [F.coalesce("edge_region", F.lit("")).alias("edge_region"), "dt"]
    sides = {"stored": stored, "logged": recomputed}
    actual, expected = (
        rollup.select(*keys, F.lit(side).alias("side"), *COUNTERS)
        for side, rollup in sides.items()
    )
    totals = {
        f"{side}_{name}": sum_where(F.col("side") == side, F.col(name))
        for name in COUNTERS
        for side in sides
    }
    has_mismatch = F.greatest(
        *[F.col(f"stored_{name}") != F.col(f"logged_{name}") for name in COUNTERS]
    )
    finding = (
        F.when(F.col("stored_request_count") == 0, "missing")
        .when(F.col("logged_request_count") == 0, "unexpected")
        .otherwise("different")
    )
    return (
        actual.union(expected)
        .groupBy(*REGION_DAY)
        .agg(*[total.alias(name) for name, total in totals.items()])
        .filter(has_mismatch)
        .select(*REGION_DAY, finding.alias("finding"), *totals)
    )
