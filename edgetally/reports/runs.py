"""Monitoring reports for the daily job, built from its stored health records.

Windows over runs are partitioned by feed and day, with the required state carried forward from
earlier days. This avoids skew: a feed that is rerun in a tight loop never lands in a single task.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import ratio_exceeds
from edgetally.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    parse_instant,
    seconds_between,
    utc_date,
    week_start,
)
from edgetally.operators.ordered import top_per_group, with_prefix_max

_RUN_ORDER = ("started", "run_id")


def run_history_alerts(
    records: DataFrame,
    baseline_runs: int = 7,
    max_corrupt_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Flag runs with under half the volume, or over twice the error rate or latency, of their feed's recent median."""
    feed_day_keys = ["input_path", "day"]
    run_metrics = F.struct(
        *_RUN_ORDER, "rows_read", "global_error_rate", "global_latency_p95_ms"
    )
    runs = _with_start(records).withColumn("measures", run_metrics)

    latest_daily_runs = top_per_group(
        runs,
        feed_day_keys,
        [F.desc(name) for name in _RUN_ORDER],
        baseline_runs,
        "recency",
    )
    previous_days_window = (
        Window.partitionBy("input_path").orderBy("day").rowsBetween(-baseline_runs, -1)
    )
    previous_days_runs = (
        latest_daily_runs.groupBy(*feed_day_keys)
        .agg(F.collect_list("measures").alias("last_runs"))
        .select(
            *feed_day_keys,
            F.flatten(F.collect_list("last_runs").over(previous_days_window)).alias(
                "carried"
            ),
        )
    )
    intraday_window = (
        Window.partitionBy(*feed_day_keys)
        .orderBy(*_RUN_ORDER)
        .rowsBetween(-baseline_runs, -1)
    )
    candidates = F.concat("carried", F.collect_list("measures").over(intraday_window))

    def get_baseline(metric: str) -> Column:
        return _lower_median(F.col(f"recent.{metric}"))

    def coalesce_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    corrupt_rows = F.col("corrupt_rows")
    rows_read = F.col("rows_read")
    return (
        runs.join(previous_days_runs, feed_day_keys)
        .withColumn(
            "recent", F.slice(F.sort_array(candidates, asc=False), 1, baseline_runs)
        )
        .select(
            "run_id",
            "input_path",
            rows_read,
            get_baseline("rows_read").alias("baseline_rows"),
            coalesce_false(2 * rows_read < get_baseline("rows_read")).alias(
                "volume_alert"
            ),
            coalesce_false(
                F.col("global_error_rate") > 2 * get_baseline("global_error_rate")
            ).alias("error_alert"),
            coalesce_false(
                F.col("global_latency_p95_ms")
                > 2 * get_baseline("global_latency_p95_ms")
            ).alias("latency_alert"),
            ratio_exceeds(
                corrupt_rows, rows_read + corrupt_rows, max_corrupt_share
            ).alias("corrupt_alert"),
        )
    )


def run_throughput_trend(records: DataFrame) -> DataFrame:
    """Report each feed's weekly rows per second, slowest run and week-over-week throughput ratio."""
    previous_week_window = (
        Window.partitionBy("input_path")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    total_seconds = F.sum("duration_seconds")
    return (
        _with_start(records)
        .groupBy("input_path", week_start(F.col("day")).alias("week_start"))
        .agg(
            F.count("*").alias("run_count"),
            F.sum("rows_read").alias("rows_read"),
            F.when(total_seconds > 0, F.sum("rows_read") / total_seconds).alias(
                "rows_per_second"
            ),
            F.min(F.struct(-F.col("duration_seconds"), "run_id"))["run_id"].alias(
                "slowest_run_id"
            ),
        )
        .withColumn(
            "throughput_ratio",
            F.try_divide(
                "rows_per_second", F.max("rows_per_second").over(previous_week_window)
            ),
        )
    )


def run_gaps_and_overlaps(
    records: DataFrame, max_gap: timedelta = 25 * HOUR
) -> DataFrame:
    """List runs that follow a missed run, or that began while another was writing the same table."""
    runs = _with_start(records).withColumns(
        {
            "identity": F.struct(*_RUN_ORDER),
            "finished": parse_instant(F.col("finished_at")),
        }
    )
    return (
        with_prefix_max(
            runs, ["output_path"], ["day"], _RUN_ORDER, ["identity", "finished"]
        )
        .select(
            "run_id",
            "output_path",
            F.col("identity_before.run_id").alias("previous_run_id"),
            seconds_between("identity_before.started", "started").alias("gap_seconds"),
            (
                micros_between("identity_before.started", "started")
                > to_micros(max_gap)
            ).alias("after_gap"),
            (F.col("finished_before") > F.col("started")).alias("overlapping"),
        )
        .filter(F.col("after_gap") | F.col("overlapping"))
    )


def _with_start(records: DataFrame) -> DataFrame:
    return records.withColumn("started", parse_instant(F.col("started_at"))).withColumn(
        "day", utc_date("started")
    )


def _lower_median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))
