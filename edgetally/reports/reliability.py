"""Reliability reports: error budgets, burn rate alerts, incidents and root cause analysis."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import (
    ratio_exceeds,
    ratio_at_least,
    safe_ratio,
    sum_where,
    to_decimal,
)
from edgetally.functions.times import HOUR, time_bucket_index, time_bucket_start
from edgetally.functions.uris import uri_path
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import filter_valid_day, with_valid_time
from edgetally.operators.ordered import top_per_group
from edgetally.operators.pairs import build_region_pairs
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import count_requests, sum_columns, with_ratios

ERROR_BUDGET = Fraction(5, 100)

_PATTERN_ATTRIBUTES = ("edge_region", "dt", "method", "client_ip", "path")
# HTTP 404 Not Found and 410 Gone.
_NOT_FOUND = (404, 410)


def status_breakdown(requests: DataFrame) -> DataFrame:
    """Count each region-day's requests by status class and report its most frequent error status."""
    status = F.col("status")
    row_count = F.col("count")
    status_classes = {
        f"count_{digit}xx": status.between(digit * 100, digit * 100 + 99)
        for digit in (2, 3, 4, 5)
    }
    return (
        requests.groupBy(*REGION_DAY, status, "is_error")
        .count()
        .groupBy(*REGION_DAY)
        .agg(
            F.sum(row_count).alias("request_count"),
            *[
                sum_where(in_class, row_count).alias(name)
                for name, in_class in status_classes.items()
            ],
            sum_where(status.isNull() | ~status.between(200, 599), row_count).alias(
                "count_other"
            ),
            F.min(F.when(F.col("is_error"), F.struct(-row_count, status)))[
                "status"
            ].alias("top_error_status"),
        )
    )


def slo_error_budget(
    requests: DataFrame, budget: Fraction = ERROR_BUDGET, slow_ms: int = 1000
) -> DataFrame:
    """Report each region's month-to-date budget consumption for the error and latency SLOs, per day."""
    latency = F.col("time_taken_ms")

    def build_objective(name: str, eligible_count: Column, bad_count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("objective"),
            eligible_count.alias("eligible_count"),
            bad_count.alias("bad_count"),
        )

    objectives = F.array(
        build_objective("errors", F.count("*"), F.count_if("is_error")),
        build_objective("latency", F.count(latency), F.count_if(latency > slow_ms)),
    )
    month_to_date_window = Window.partitionBy(
        "edge_region", "objective", F.substring_index("dt", "-", 2)
    ).orderBy("dt")
    month_bad = F.sum("bad_count").over(month_to_date_window)
    month_eligible = F.sum("eligible_count").over(month_to_date_window)
    return (
        filter_valid_day(requests)
        .groupBy(*REGION_DAY)
        .agg(objectives.alias("objectives"))
        .select(*REGION_DAY, F.inline("objectives"))
        .withColumns({"month_eligible": month_eligible, "month_bad": month_bad})
        .withColumns(
            {
                "budget_used": _burn_rate(
                    F.col("month_bad"), F.col("month_eligible"), budget
                ),
                "breached": ratio_exceeds(
                    F.col("month_bad"), F.col("month_eligible"), budget
                ),
            }
        )
    )


def slo_burn_alerts(
    requests: DataFrame,
    budget: Fraction = ERROR_BUDGET,
    alert_burn_1h: int = 6,
    alert_burn_6h: int = 3,
) -> DataFrame:
    """Compute error budget burn rates per region-hour, where a rate of 1 consumes exactly the budget.

    An alert fires only when both the 1-hour and 6-hour rates reach their thresholds: the long window
    keeps brief spikes from paging, and the short one clears the alert soon after recovery.
    """

    def sum_trailing_counts(hours: int) -> tuple[Column, Column]:
        window = (
            Window.partitionBy("edge_region").orderBy("hour").rangeBetween(1 - hours, 0)
        )
        return F.sum("error_count").over(window), F.sum("request_count").over(window)

    should_alert = ratio_at_least(
        *sum_trailing_counts(1), alert_burn_1h * budget
    ) & ratio_at_least(*sum_trailing_counts(6), alert_burn_6h * budget)
    return _count_by_region_hour(requests).select(
        "edge_region",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        "request_count",
        "error_count",
        *[
            _burn_rate(*sum_trailing_counts(hours), budget).alias(f"burn_{hours}h")
            for hours in (1, 6, 24)
        ],
        should_alert.alias("alert"),
    )


def error_incidents(
    requests: DataFrame,
    min_requests: int = 5,
    min_error_rate: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Merge a region's consecutive high-error hours into incidents, with affected client count and top status."""
    request_count = F.col("request_count")
    error_count = F.col("error_count")
    streak_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("edge_region").orderBy("hour")
    )
    streak_window = Window.partitionBy("edge_region", "streak")
    incident_columns = {
        "incident_start": time_bucket_start(F.min("hour").over(streak_window), HOUR),
        "incident_end": time_bucket_start(F.max("hour").over(streak_window) + 1, HOUR),
        "request_count": F.sum(request_count).over(streak_window),
        "error_count": F.sum(error_count).over(streak_window),
    }
    incident_hours = (
        _count_by_region_hour(requests)
        .filter(
            (request_count >= min_requests)
            & ratio_at_least(error_count, request_count, min_error_rate)
        )
        .withColumn("streak", streak_id)
        .select(
            "edge_region",
            "hour",
            *[column.alias(name) for name, column in incident_columns.items()],
        )
    )
    return (
        with_valid_time(requests.filter("is_error"))
        .withColumn("hour", time_bucket_index("event_ts", HOUR))
        .transform(join_lookup, incident_hours, ["edge_region", "hour"])
        .groupBy("edge_region", *incident_columns)
        .agg(
            F.count_distinct("client_ip").alias("affected_clients"),
            F.mode("status", deterministic=True).alias("top_status"),
        )
    )


def error_patterns(
    requests: DataFrame,
    min_errors: int = 5,
    min_share: Fraction = Fraction(1, 200),
    min_lift: Fraction = Fraction(2),
) -> DataFrame:
    """Find combinations of up to three of region, day, method, client and path where errors concentrate.

    A pattern needs at least ``min_share`` of all errors and ``min_lift`` times the overall error
    rate. Each of its values must therefore reach that share on its own. Infrequent values are set
    to null first, so the grouping sets run on a small aggregate instead of the raw requests.
    """
    requests_with_path = requests.withColumn("path", uri_path("uri"))
    frequent_values = _find_frequent_error_values(
        requests_with_path, min_errors, min_share
    )
    pruned_attributes = [
        F.when(F.col(name).isin(frequent_values[name]), F.col(name)).alias(name)
        for name in _PATTERN_ATTRIBUTES
    ]
    base_counts = checkpointed(
        count_requests(requests_with_path, pruned_attributes).select(
            *_PATTERN_ATTRIBUTES, "request_count", "error_count"
        )
    )
    totals = base_counts.agg(*sum_columns("request_count", "error_count")).first()
    total_requests, total_errors = (F.lit(total or 0) for total in totals)

    grouping_sets = [
        grouping_set
        for size in (1, 2, 3)
        for grouping_set in combinations(_PATTERN_ATTRIBUTES, size)
    ]
    has_no_null_keys = F.least(
        *[
            (F.grouping(name) == 1) | F.col(name).isNotNull()
            for name in _PATTERN_ATTRIBUTES
        ]
    )
    error_count = F.col("error_count")
    lift_numerator = to_decimal(error_count) * to_decimal(total_requests)
    lift_denominator = to_decimal(F.col("request_count")) * to_decimal(total_errors)
    return (
        base_counts.groupingSets(grouping_sets, *_PATTERN_ATTRIBUTES)
        .agg(
            *sum_columns("request_count", "error_count"),
            has_no_null_keys.alias("is_pattern"),
        )
        .filter(
            F.col("is_pattern")
            & (error_count >= min_errors)
            & ratio_at_least(error_count, to_decimal(total_errors), min_share)
        )
        .filter(ratio_at_least(lift_numerator, lift_denominator, min_lift))
        .withColumn(
            "lift",
            F.try_divide(
                safe_ratio(error_count, "request_count"),
                safe_ratio(total_errors, total_requests),
            ),
        )
        .drop("is_pattern")
    )


def broken_paths(requests: DataFrame, min_clients: int = 2) -> DataFrame:
    """Find paths that returned 404 or 410 after their last 2xx response, indicating removed or lost content.

    Paths that never succeeded are excluded because they are mostly scanner probes. Paths that affect
    fewer than ``min_clients`` clients are also excluded. ``requests`` must be deduplicated.
    """
    is_missing = F.col("status").isin(*_NOT_FOUND)
    is_served = F.col("status").between(200, 299)
    responses = with_valid_time(
        requests.filter(F.isnotnull("uri") & (is_missing | is_served))
    )
    responses = responses.withColumn("path", uri_path("uri"))
    candidate_paths = (
        responses.groupBy("path")
        .agg(
            F.max(F.when(is_served, F.col("event_ts"))).alias("last_served"),
            F.max("event_ts").alias("last_missing"),
        )
        .filter(F.col("last_missing") > F.col("last_served"))
    )
    return (
        join_lookup(responses.filter(is_missing), candidate_paths, ["path"])
        .filter(F.col("event_ts") > F.col("last_served"))
        .groupBy(*candidate_paths.columns)
        .agg(
            F.count("*").alias("missing_count"),
            F.count_distinct("client_ip").alias("affected_clients"),
        )
        .filter(F.col("affected_clients") >= min_clients)
    )


def region_error_correlation(
    requests: DataFrame, min_shared_hours: int = 3
) -> DataFrame:
    """Correlate the hourly error rates of each pair of regions over the hours in which both had traffic.

    Regions are paired by hour and their co-moments aggregated, so pairs with no shared hour are never generated.
    """
    hourly_rates = with_ratios(_count_by_region_hour(requests))
    x = F.col("a.error_rate")
    y = F.col("b.error_rate")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return (
        build_region_pairs(
            hourly_rates.select("edge_region", "hour", "error_rate"), within=["hour"]
        )
        .groupBy("region_a", "region_b")
        .agg(
            F.count("*").alias("shared_hours"),
            F.round(correlation, 6).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_shared_hours)
    )


def _count_by_region_hour(requests: DataFrame) -> DataFrame:
    return count_requests(
        with_valid_time(requests),
        ["edge_region", time_bucket_index("event_ts", HOUR).alias("hour")],
    )


def _burn_rate(bad_count: Column, eligible_count: Column, budget: Fraction) -> Column:
    return safe_ratio(bad_count * budget.denominator, eligible_count * budget.numerator)


def _find_frequent_error_values(
    requests: DataFrame, min_errors: int, min_share: Fraction
) -> dict[str, list[str]]:
    """Return the values of each attribute that may account for at least ``min_share`` of the errors.

    At most ``1 / min_share`` values can qualify, so only that many of the most frequent are collected.
    """
    value_counts = (
        requests.filter("is_error")
        .unpivot([], list(_PATTERN_ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .count()
        .filter(F.col("value").isNotNull() & (F.col("count") >= min_errors))
    )
    top_values = top_per_group(
        value_counts,
        ["attribute"],
        [F.desc("count"), "value"],
        int(1 / min_share),
        "rank",
    ).collect()
    return {
        name: [row.value for row in top_values if row.attribute == name]
        for name in _PATTERN_ATTRIBUTES
    }
