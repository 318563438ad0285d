"""Build and query the region-day rollup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.operators.normalize import normalize
from edgetally.operators.tally import finalize_partials, aggregate_partials
from edgetally.schemas import ROLLUP_SCHEMA

REGION_DAY = ("edge_region", "dt")

# The log fields that the rollup depends on. Parsers can skip the others.
ROLLUP_INPUTS = (
    "timestamp",
    "status",
    "bytes",
    "time_taken_ms",
    "cache_status",
    "edge_region",
)


def region_day_rollup(
    logs: DataFrame, rules: RequestRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate typed log rows into traffic, cache, error and latency metrics per region and day.

    Requests with an unknown day are grouped separately. Days without traffic produce no rows.
    """
    return rollup_from_partials(aggregate_partials(normalize(logs, rules), REGION_DAY))


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Finalize region-day partial aggregates and select the ``ROLLUP_SCHEMA`` columns."""
    return finalize_partials(partials, REGION_DAY).select(*ROLLUP_SCHEMA.names)


def get_day_metrics(rollup: DataFrame, day: str) -> DataFrame:
    """Return the hit ratio, error rate and p95 latency of every region on one day."""
    return rollup.filter(F.col("dt") == day).select(
        *REGION_DAY, "cache_hit_ratio", "error_rate", "latency_p95_ms"
    )


def rank_regions_by_error_rate(rollup: DataFrame, day: str) -> DataFrame:
    """Rank one day's regions by descending error rate, breaking ties by region code."""
    rank_window = Window.partitionBy("dt").orderBy(F.desc("error_rate"), "edge_region")
    return (
        get_day_metrics(rollup, day)
        .withColumn("report_rank", F.row_number().over(rank_window))
        .orderBy("report_rank")
    )
