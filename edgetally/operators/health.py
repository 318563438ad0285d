"""The health record of a run: rows read, rows rejected and overall traffic metrics."""

import json
import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.numbers import rounded_ratio
from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.operators.normalize import annotate
from edgetally.operators.parsing import CORRUPT, KEPT
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    merge_partials,
    finalize_partials,
    aggregate_partials,
)
from edgetally.schemas import RUN_RECORD_SCHEMA
from edgetally.sources.storage import validate_path_component


@dataclass(frozen=True)
class Run:
    """Metadata that identifies one job run. ``extra`` holds caller-supplied fields for the run record."""

    run_id: str
    started_at: datetime
    input_path: str
    output_path: str
    extra: Mapping[str, object] | None = None

    @classmethod
    def begin(
        cls,
        input_path: str,
        output_path: str,
        run_id: str | None = None,
        extra: Mapping[str, object] | None = None,
    ) -> "Run":
        """Create a run that starts now. Generated ids sort by start time, with a random suffix to avoid collisions."""
        now = datetime.now(timezone.utc)
        run_id = validate_path_component(
            run_id or f"{now:%Y%m%dT%H%M%SZ}-{secrets.token_hex(4)}"
        )
        return cls(run_id, now, input_path, output_path, extra)


def aggregate_outcomes(
    parsed: DataFrame, rules: RequestRules = DEFAULT_RULES
) -> DataFrame:
    """Compute partial aggregates of parsed lines, including rejected ones, by outcome, region and day.

    Both the rollup and the health record are derived from this, so the logs are read only once.
    """
    return aggregate_partials(annotate(parsed, rules), ["outcome", *REGION_DAY])


def global_health(outcome_partials: DataFrame) -> DataFrame:
    """Return one row with the corrupt line count and the metrics of all valid requests, 0 if there are none.

    Every request is weighted equally, which averaging the per-region metrics would not achieve.
    """

    def get_metric(name: str, outcome: str = KEPT) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("outcome") == outcome, F.col(name))))

    request_count = get_metric("request_count")
    return finalize_partials(
        merge_partials(outcome_partials, ["outcome"]), ["outcome"]
    ).agg(
        request_count.alias("rows_read"),
        get_metric("request_count", CORRUPT).alias("corrupt_rows"),
        rounded_ratio(get_metric("cache_hit_count"), request_count, 4).alias(
            "global_cache_hit_ratio"
        ),
        rounded_ratio(get_metric("error_count"), request_count, 4).alias(
            "global_error_rate"
        ),
        get_metric("latency_p95_ms").alias("global_latency_p95_ms"),
    )


def output_totals(rollup: DataFrame) -> DataFrame:
    """Return one row with a rollup's total request count (not its row count) and its distinct region count."""
    return rollup.agg(
        F.zeroifnull(F.sum("request_count")).alias("rows_written"),
        F.count_distinct("edge_region").alias("distinct_regions"),
    )


def compute_run_metrics(outcome_partials: DataFrame) -> DataFrame:
    """Return one row with every field of the health record that depends on the data."""
    totals = output_totals(outcome_partials.filter(F.col("outcome") == KEPT))
    metrics = global_health(outcome_partials).unionByName(
        totals, allowMissingColumns=True
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def run_record(
    outcome_partials: DataFrame, run: Run, finished_at: datetime
) -> DataFrame:
    """Return the one-row health record of a run that has written its table."""
    metadata = {
        "run_id": run.run_id,
        "started_at": run.started_at.isoformat(),
        "finished_at": finished_at.isoformat(),
        "duration_seconds": round((finished_at - run.started_at).total_seconds(), 3),
        "input_path": run.input_path,
        "output_path": run.output_path,
        "status": "success",
        "spark_app_id": outcome_partials.sparkSession.conf.get("spark.app.id", None),
        "extra": json.dumps(dict(run.extra)) if run.extra else None,
    }
    literals = {
        name: F.lit(value).cast(RUN_RECORD_SCHEMA[name].dataType)
        for name, value in metadata.items()
    }
    return (
        compute_run_metrics(outcome_partials)
        .withColumns(literals)
        .select(*RUN_RECORD_SCHEMA.names)
    )
