"""Rollup metrics over time windows and grains other than the region-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.times import (
    HOUR,
    to_epoch_day,
    format_epoch_day,
    time_bucket_index,
    time_bucket_start,
)
from edgetally.operators.grains import explode_grains
from edgetally.operators.normalize import filter_valid_day, with_valid_time
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    COUNTERS,
    count_requests,
    merge_partials,
    finalize_partials,
    sum_columns,
    aggregate_partials,
    with_ratios,
)

_HEALTH_METRICS = (
    "request_count",
    "bytes_served",
    "cache_hit_ratio",
    "error_rate",
    "latency_p95_ms",
)

_SUBTOTAL_GRAINS = {
    "region": ("region_tier", "edge_region"),
    "tier_day": ("region_tier", "dt"),
    "tier": ("region_tier",),
    "day": ("dt",),
    "all": (),
}

# Scales scores based on the median absolute deviation (MAD) to be comparable to standard z-scores.
_NORMAL_QUARTILE = 0.6745


def region_hour_health(requests: DataFrame) -> DataFrame:
    """Return health metrics for all 24 hours of each date on which a region had traffic, zero-filling empty hours."""
    partials = aggregate_partials(
        with_valid_time(requests),
        ["edge_region", time_bucket_index("event_ts", HOUR).alias("hour")],
    )
    first_hour = F.col("day") * 24
    return (
        finalize_partials(partials, ["edge_region", "hour"])
        .groupBy("edge_region", F.floor(F.col("hour") / 24).alias("day"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct(*_HEALTH_METRICS)))
            ).alias("busy_hours")
        )
        .withColumn("hour", F.explode(F.sequence(first_hour, first_hour + 23)))
        .withColumn("health", F.try_element_at("busy_hours", "hour"))
        .select(
            "edge_region",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "health.*",
        )
        .fillna(
            0, subset=["request_count", "bytes_served", "cache_hit_ratio", "error_rate"]
        )
    )


def tier_region_subtotals(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report health by region, by tier and day, by tier, by day and overall, from one pass over the requests."""
    keys = ["grain", "region_tier", "edge_region", "dt"]
    partials = explode_grains(
        enrich(aggregate_partials(requests, REGION_DAY), dimension), _SUBTOTAL_GRAINS
    )
    # A row of zeros ensures that the grand total row exists for empty input, without changing any total.
    zero_row = requests.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("grain"), *[F.lit(0).alias(name) for name in COUNTERS]
    )
    merged_partials = merge_partials(
        partials.unionByName(zero_row, allowMissingColumns=True), keys
    )
    return finalize_partials(merged_partials, keys).select(*keys, *_HEALTH_METRICS)


def week_over_week(requests: DataFrame) -> DataFrame:
    """Compare each region-day with the same weekday a week earlier, if the region had traffic then."""
    previous_week_window = (
        Window.partitionBy("edge_region").orderBy("day").rangeBetween(-7, -7)
    )

    def get_previous_week(metric: str) -> Column:
        return F.max(metric).over(previous_week_window)

    return (
        _region_day_metrics(requests)
        .withColumn("day", to_epoch_day(F.col("dt")))
        .select(
            *REGION_DAY,
            "request_count",
            "cache_hit_ratio",
            "error_rate",
            get_previous_week("request_count").alias("previous_requests"),
            (F.col("request_count") / get_previous_week("request_count")).alias(
                "request_ratio"
            ),
            (F.col("cache_hit_ratio") - get_previous_week("cache_hit_ratio")).alias(
                "hit_ratio_change"
            ),
            (F.col("error_rate") - get_previous_week("error_rate")).alias(
                "error_rate_change"
            ),
        )
    )


def trailing_week_health(requests: DataFrame) -> DataFrame:
    """Compute trailing seven-day health metrics and exact distinct client counts for each region-day.

    Requests are reduced to daily partial aggregates and client counts before each day is exploded
    into the seven windows that contain it. ``ages`` is a bitmask of a window's days with traffic,
    where the lowest bit represents its last day.
    """
    keys = ["edge_region", "last_day"]
    valid_requests = filter_valid_day(requests)
    weekly_partials = (
        aggregate_partials(valid_requests, REGION_DAY)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "edge_region",
            (to_epoch_day(F.col("dt")) + F.col("age")).alias("last_day"),
            "time_taken_ms",
        )
        .agg(
            *sum_columns(*COUNTERS),
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("age"))).alias(
                "ages"
            ),
        )
    )
    weekly_metrics = finalize_partials(
        weekly_partials, keys, ages=F.bit_or("ages")
    ).filter(F.bit_get("ages", F.lit(0)) == 1)
    return weekly_metrics.join(_weekly_audience(valid_requests), keys, "left").select(
        "edge_region",
        format_epoch_day(F.col("last_day")).alias("dt"),
        F.bit_count("ages").alias("active_days"),
        "request_count",
        F.zeroifnull("client_count").alias("client_count"),
        *_HEALTH_METRICS[1:],
    )


def region_day_anomalies(
    requests: DataFrame, score_threshold: float = 3.5
) -> DataFrame:
    """Flag outliers in each region's daily traffic, hit ratio and error rate using modified z-scores.

    The median and MAD replace the mean and standard deviation, so that an outlier cannot mask
    itself by skewing the baseline.
    """
    region_metric_window = Window.partitionBy("edge_region", "metric")

    def lower_median(name: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})").over(
            region_metric_window
        )

    deviation = F.col("metric_value") - F.col("typical")
    return (
        _region_day_metrics(requests)
        .unpivot(
            list(REGION_DAY),
            ["request_count", "cache_hit_ratio", "error_rate"],
            "metric",
            "metric_value",
        )
        .withColumn("typical", lower_median("metric_value"))
        .withColumn("distance", F.abs(deviation))
        .withColumn("spread", lower_median("distance"))
        .withColumn(
            "score", F.try_divide(_NORMAL_QUARTILE * deviation, F.col("spread"))
        )
        .withColumn(
            "anomalous", F.coalesce(F.abs("score") > score_threshold, F.lit(False))
        )
        .drop("distance")
    )


def _region_day_metrics(requests: DataFrame) -> DataFrame:
    return with_ratios(count_requests(filter_valid_day(requests), REGION_DAY))


def _weekly_audience(requests: DataFrame) -> DataFrame:
    """Count a region's distinct clients in the seven-day window ending on each ``last_day``.

    A visit counts for seven days or until the client's next visit, so no window counts a client twice.
    """
    day = F.col("day")
    next_visit = F.lead(day).over(
        Window.partitionBy("edge_region", "client_ip").orderBy(day)
    )
    return (
        requests.filter(F.col("client_ip").isNotNull())
        .select(*REGION_DAY, "client_ip")
        .distinct()
        .withColumn("day", to_epoch_day(F.col("dt")))
        .withColumn("counts_until", F.least(day + 6, next_visit - 1))
        .groupBy("edge_region", day, "counts_until")
        .count()
        .withColumn("last_day", F.explode(F.sequence(day, "counts_until")))
        .groupBy("edge_region", "last_day")
        .agg(F.sum("count").alias("client_count"))
    )
