"""Data quality reports on corrupt, incomplete, late, duplicate and missing log data."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import ceil_div, ratio_exceeds, safe_ratio, sum_where
from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    parse_instant,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from edgetally.operators.duplicates import deduplicate_flagged, flag_possible_duplicates
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import normalize, require_region, with_valid_time
from edgetally.operators.ordered import (
    preceding_rows_window,
    select_row_at_rank,
    log_scale_bucket,
    with_prefix_sums,
)
from edgetally.operators.parsing import (
    CORRUPT,
    KEPT,
    NO_REGION,
    parse_json_lines,
    with_json_keys,
)
from edgetally.operators.rollup import REGION_DAY
from edgetally.schemas import LOG_FIELDS


def corrupt_line_alerts(
    lines: DataFrame, max_corrupt_share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Count each file's lines by parse outcome, and alert if more than ``max_corrupt_share`` are corrupt."""
    outcome = F.col("outcome")
    return (
        parse_json_lines(lines, fields=(), keep_blank=True)
        .groupBy("dt", "file_id")
        .agg(
            F.count(outcome).alias("line_count"),
            F.count_if(outcome == CORRUPT).alias("corrupt_count"),
            F.count_if(outcome == NO_REGION).alias("no_region_count"),
            F.count_if(outcome == KEPT).alias("kept_count"),
            safe_ratio(F.count_if(outcome == CORRUPT), F.count(outcome)).alias(
                "corrupt_share"
            ),
            F.min(F.when(outcome == CORRUPT, F.col("line_no"))).alias(
                "first_corrupt_line"
            ),
        )
        .withColumn(
            "alert",
            ratio_exceeds(
                F.col("corrupt_count"), F.col("line_count"), max_corrupt_share
            ),
        )
    )


def field_quality_profile(logs: DataFrame) -> DataFrame:
    """Count the null, invalid and distinct values of every log field in each ``dt`` partition."""
    field = F.col("field_name")
    value = F.col("value")
    row_count = F.col("count")
    is_invalid = value.isNotNull() & (
        F.when(field == "timestamp", parse_instant(value).isNull())
        .when(field == "status", ~value.try_cast("int").between(100, 599))
        .when(field.isin("bytes", "time_taken_ms"), value.try_cast("long") < 0)
        .otherwise(F.trim(value) == "")
    )
    value_counts = (
        logs.select("dt", *[F.col(name).cast("string") for name in LOG_FIELDS])
        .unpivot("dt", list(LOG_FIELDS), "field_name", "value")
        .groupBy("dt", "field_name", "value")
        .count()
    )
    return value_counts.groupBy("dt", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_where(value.isNull(), row_count).alias("null_count"),
        sum_where(is_invalid, row_count).alias("invalid_count"),
        F.count(value).alias("distinct_count"),
    )


def log_key_drift(lines: DataFrame) -> DataFrame:
    """Return the share of each day's JSON objects that contain each top-level key.

    This exposes schema drift that the fixed read schema hides by ignoring unknown keys and reading
    missing ones as null.
    """
    key_set_counts = checkpointed(with_json_keys(lines).groupBy("dt", "keys").count())
    daily_totals = key_set_counts.groupBy(F.col("dt").alias("day")).agg(
        F.sum("count").alias("object_count")
    )
    return (
        key_set_counts.withColumn("key", F.explode(F.array_distinct("keys")))
        .groupBy("dt", "key")
        .agg(
            F.col("key").isin(*LOG_FIELDS).alias("is_log_field"),
            F.sum("count").alias("line_count"),
        )
        .join(daily_totals, F.col("dt").eqNullSafe(F.col("day")))
        .withColumn("line_share", safe_ratio("line_count", "object_count"))
        .drop(*daily_totals.columns)
    )


def region_coverage_audit(logs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Reconcile logged region codes with the dimension, suggesting matches that differ only in case or padding."""
    region_code = F.col("edge_region")
    in_logs = F.col("request_count") > 0
    in_dimension = F.col("entry_count") > 0
    normalized_code_window = Window.partitionBy(F.lower(F.trim(region_code)))
    all_codes = logs.select(region_code, F.lit(True).alias("in_logs")).union(
        dimension.select(region_code, F.lit(False))
    )
    return (
        require_region(all_codes)
        .groupBy(region_code)
        .agg(
            F.count_if("in_logs").alias("request_count"),
            F.count_if(~F.col("in_logs")).alias("entry_count"),
        )
        .select(
            region_code,
            F.when(~in_dimension, "unlisted")
            .when(~in_logs, "unused")
            .otherwise("matched")
            .alias("coverage"),
            "request_count",
            "entry_count",
            F.when(
                ~in_dimension,
                F.min(F.when(in_dimension, region_code)).over(normalized_code_window),
            ).alias("likely_region"),
        )
    )


def late_delivery_report(
    requests: DataFrame, late_after: timedelta = 2 * HOUR
) -> DataFrame:
    """Report delivery lag and the number of rows in the wrong ``dt`` partition, per region and event date.

    Lag has too many distinct values for a full histogram, so the exact p95 takes two passes. The
    first counts lags per log-scale bucket to find the p95 bucket. The second sorts only that bucket.
    """
    keys = ["edge_region", "event_date"]
    lag = F.col("lag")
    lags = (
        with_valid_time(requests)
        .withColumns(
            {
                "event_date": utc_date("event_ts"),
                "lag": micros_between("event_ts", "delivered_at"),
            }
        )
        .withColumn("band", log_scale_bucket(lag))
    )
    conditions = {
        "late_count": lag > to_micros(late_after),
        "future_count": lag < 0,
        "misfiled_count": F.col("dt").try_cast("date") != F.col("event_date"),
    }
    region_day_window = Window.partitionBy(*keys)
    buckets = (
        lags.groupBy(*keys, "band")
        .agg(
            F.count("*").alias("count"),
            F.max(lag).alias("lag_max"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumns(
            {
                "request_count": F.sum("count").over(region_day_window),
                "lag_max": F.max("lag_max").over(region_day_window),
                **{name: F.sum(name).over(region_day_window) for name in conditions},
            }
        )
        .withColumn("rank", ceil_div(F.col("request_count") * 95, F.lit(100)))
    )
    p95_buckets = select_row_at_rank(buckets, keys, "band").drop("count")
    candidates = join_lookup(
        lags.select(*keys, "band", lag), p95_buckets, [*keys, "band"]
    )
    return select_row_at_rank(
        candidates.groupBy(*candidates.columns).count(), keys, "lag"
    ).select(
        *keys,
        "request_count",
        *conditions,
        (lag / to_micros(SECOND)).alias("lag_p95_seconds"),
        (F.col("lag_max") / to_micros(SECOND)).alias("lag_max_seconds"),
    )


def day_completeness(
    requests: DataFrame, wait_hours: Sequence[int] = (0, 1, 2, 6, 24, 72)
) -> DataFrame:
    """Return the share of each UTC date's requests delivered by each of ``wait_hours`` after the date ended.

    This shows how complete the daily job's input is when it is scheduled at that hour.
    """
    day_end = time_bucket_start(time_bucket_index("event_ts", DAY) + 1, DAY)
    hours_needed = F.ceil(micros_between(day_end, "delivered_at") / to_micros(HOUR))
    arrivals = with_valid_time(requests).groupBy(
        utc_date("event_ts").alias("event_date"),
        F.greatest(hours_needed, F.lit(0)).alias("hours_needed"),
    )
    return (
        arrivals.count()
        .withColumn("wait_hours", F.explode(F.lit(list(wait_hours))))
        .groupBy("event_date", "wait_hours")
        .agg(
            F.sum("count").alias("request_count"),
            sum_where(
                F.col("hours_needed") <= F.col("wait_hours"), F.col("count")
            ).alias("delivered_count"),
        )
        .withColumn("completeness", safe_ratio("delivered_count", "request_count"))
    )


def duplicate_inflation(
    logs: DataFrame, rules: RequestRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each region-day's request and byte totals before and after deduplication."""
    is_logged = F.col("is_logged")
    is_unique = F.col("is_unique")
    flagged_logs = flag_possible_duplicates(logs)
    logged_rows = flagged_logs.withColumns(
        {"is_logged": F.lit(True), "is_unique": ~F.col("may_repeat")}
    ).drop("may_repeat")
    combined_rows = logged_rows.unionByName(
        deduplicate_flagged(flagged_logs).withColumns(
            {"is_logged": F.lit(False), "is_unique": F.lit(True)}
        )
    )
    return (
        normalize(combined_rows, rules)
        .groupBy(*REGION_DAY)
        .agg(
            F.count_if(is_logged).alias("request_count"),
            F.count_if(is_unique).alias("unique_requests"),
            sum_where(is_logged, F.col("bytes")).alias("bytes_served"),
            sum_where(is_unique, F.col("bytes")).alias("unique_bytes"),
        )
        .withColumn(
            "duplicate_share",
            safe_ratio(
                F.col("request_count") - F.col("unique_requests"), "request_count"
            ),
        )
    )


def region_silences(requests: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a region's consecutive requests.

    ``other_requests`` counts the requests that other regions served during the gap, which
    distinguishes an outage from a low-traffic period.
    """
    if gap_threshold < MINUTE:
        raise ValueError("silences of less than a minute cannot be found")
    events = with_valid_time(requests).select(
        "edge_region", "event_ts", time_bucket_index("event_ts", MINUTE).alias("minute")
    )
    minute_stats = checkpointed(
        events.groupBy("edge_region", "minute").agg(
            F.count("*").alias("requests"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
        )
    )
    gaps = minute_stats.select(
        "edge_region",
        F.lag("last")
        .over(Window.partitionBy("edge_region").orderBy("minute"))
        .alias("silent_from"),
        F.col("first").alias("silent_until"),
    ).filter(micros_between("silent_from", "silent_until") > to_micros(gap_threshold))

    boundaries = gaps.withColumn(
        "event_ts", F.explode(F.array("silent_from", "silent_until"))
    )
    is_start = F.col("event_ts") == F.col("silent_from")
    signed_prefix_sum = F.when(is_start, -F.col("earlier") - F.col("count")).otherwise(
        F.col("earlier")
    )
    return (
        boundaries.join(
            _cumulative_request_counts(events, minute_stats, boundaries), "event_ts"
        )
        .groupBy("edge_region", "silent_from", "silent_until")
        .agg(
            seconds_between("silent_from", "silent_until").alias("silent_seconds"),
            F.sum(signed_prefix_sum).alias("other_requests"),
        )
    )


def _cumulative_request_counts(
    events: DataFrame, minute_stats: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count all regions' requests at (``count``) and before (``earlier``) the timestamps in ``boundaries``.

    Per-timestamp counts are computed only for the minutes that contain a boundary.
    """
    boundary_minutes = boundaries.select(
        time_bucket_index("event_ts", MINUTE).alias("minute")
    ).distinct()
    timestamp_counts = (
        join_lookup(events, boundary_minutes, ["minute"])
        .groupBy("minute", "event_ts")
        .count()
    )
    minute_totals = (
        minute_stats.groupBy("minute")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("day", F.floor(F.col("minute") / (DAY // MINUTE)))
    )
    preceding_count = F.col("requests_before") + F.zeroifnull(
        F.sum("count").over(preceding_rows_window(["minute"], ["event_ts"]))
    )
    offsets = with_prefix_sums(minute_totals, [], ["day"], ["minute"], ["requests"])
    return timestamp_counts.join(offsets, "minute").select(
        "event_ts", "count", preceding_count.alias("earlier")
    )
