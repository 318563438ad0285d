"""Cache efficiency reports: origin offload and opportunities to improve it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import ceil_div, safe_ratio, sum_where
from edgetally.functions.times import (
    HOUR,
    MINUTE,
    to_epoch_day,
    format_epoch_day,
    request_end_time,
    to_micros,
    micros_between,
    time_bucket_index,
    utc_date,
)
from edgetally.functions.uris import file_type, uri_path
from edgetally.operators.grains import with_previous_day
from edgetally.operators.graphs import page_rank
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import filter_valid_day, with_valid_time
from edgetally.operators.ordered import (
    log_scale_bucket,
    top_per_group,
    with_prefix_max,
    with_previous,
    with_prefix_sums,
)
from edgetally.operators.regions import enrich
from edgetally.operators.repeats import count_repeated_misses
from edgetally.operators.reuse import reuse_distances
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import count_requests, sum_columns

# Cache capacities in bytes, from 10 MB to 1 TB.
_CAPACITIES = tuple(10**power for power in range(7, 13))


def origin_offload_by_file_type(requests: DataFrame) -> DataFrame:
    """Compute the request and byte hit ratios per region and file extension."""
    bytes_served = F.col("bytes_served")
    origin_bytes = F.col("origin_bytes")
    return (
        requests.groupBy("edge_region", file_type(uri_path("uri")).alias("file_type"))
        .agg(
            F.count("*").alias("request_count"),
            (F.count_if("is_cache_hit") / F.count("*")).alias("cache_hit_ratio"),
            F.sum("bytes").alias("bytes_served"),
            sum_where(~F.col("is_cache_hit"), F.col("bytes")).alias("origin_bytes"),
        )
        .withColumn(
            "byte_hit_ratio",
            F.when(bytes_served > 0, (bytes_served - origin_bytes) / bytes_served),
        )
    )


def top_paths(requests: DataFrame, limit: int = 10) -> DataFrame:
    """List the paths with the most requests, origin bytes and errors in each region and day."""
    measures = {
        "requests": F.count("*"),
        "origin_bytes": sum_where(~F.col("is_cache_hit"), F.col("bytes")),
        "errors": F.count_if("is_error"),
    }
    path_totals = (
        requests.filter(F.col("uri").isNotNull())
        .groupBy(*REGION_DAY, uri_path("uri").alias("path"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .unpivot([*REGION_DAY, "path"], list(measures), "measure", "amount")
        .filter(F.col("amount") > 0)
    )
    ranked = top_per_group(
        path_totals,
        [*REGION_DAY, "measure"],
        [F.desc("amount"), "path"],
        limit,
        "path_rank",
    )
    return ranked.select(*REGION_DAY, "measure", "path_rank", "path", "amount")


def cache_working_set(
    requests: DataFrame, coverage_percents: Sequence[int] = (50, 80, 90, 99)
) -> DataFrame:
    """Find the fewest objects needed to cover a given share of a region's requests, and their total size.

    Objects are selected by descending request count, then ascending size. Objects that tie on both
    are interchangeable, so they are aggregated into one group instead of being sorted individually.
    """
    popularity = F.col("popularity")
    size = F.col("size")
    object_groups = (
        _object_stats(requests, ["edge_region"])
        .groupBy("edge_region", popularity, size)
        .agg(
            F.count("*").alias("objects"),
            F.sum(popularity).alias("requests"),
            F.sum(size).alias("bytes"),
        )
        .withColumns({"rarity": -popularity, "size_band": log_scale_bucket(size)})
        .transform(checkpointed)
    )
    shortfall = ceil_div(
        F.col("requests_in_all") * F.col("coverage_percent"), F.lit(100)
    ) - F.col("requests_before")
    objects_needed = ceil_div(shortfall, popularity)
    sum_cols = ["objects", "requests", "bytes"]
    return (
        with_prefix_sums(
            object_groups, ["edge_region"], ["rarity", "size_band"], ["size"], sum_cols
        )
        .withColumn("coverage_percent", F.explode(F.lit(list(coverage_percents))))
        .filter(shortfall.between(1, F.col("requests")))
        .select(
            "edge_region",
            "coverage_percent",
            (F.col("objects_before") + objects_needed).alias("object_count"),
            (F.col("requests_before") + objects_needed * popularity).alias(
                "covered_requests"
            ),
            (F.col("bytes_before") + objects_needed * size).alias("size_bytes"),
        )
    )


def one_hit_objects(requests: DataFrame) -> DataFrame:
    """Count the objects served only once, and their total size, per region and day.

    Caching such an object saves nothing and evicts something else. If they make up a large share
    of the bytes, it is better to admit objects on their second request. ``requests`` must be
    deduplicated, or each redelivered record would count as a second request.
    """
    is_one_hit = F.col("popularity") == 1
    size = F.col("size")
    return (
        _object_stats(requests, REGION_DAY)
        .groupBy(*REGION_DAY)
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(is_one_hit).alias("one_hit_count"),
            F.sum(size).alias("object_bytes"),
            sum_where(is_one_hit, size).alias("one_hit_bytes"),
        )
        .withColumn("one_hit_byte_share", safe_ratio("one_hit_bytes", "object_bytes"))
    )


def cache_lifetime_curve(
    requests: DataFrame, lifetime_minutes: Sequence[int] = (1, 10, 60, 360, 1440)
) -> DataFrame:
    """Compute each region's achievable hit ratio for each cache lifetime (TTL since last access).

    The actual hit ratio is included to show the potential gain from longer lifetimes or larger
    disks. Within a clock minute, every request for a path after the first is a repeat under any
    lifetime, so only one row per path and minute is sorted. ``requests`` must be deduplicated, or
    each redelivered record would count as a repeat.
    """
    if min(lifetime_minutes) < 1:
        raise ValueError("lifetimes must be at least a minute")
    per_minute = (
        with_valid_time(_filter_successful(requests))
        .groupBy(
            "edge_region",
            uri_path("uri").alias("path"),
            time_bucket_index("event_ts", MINUTE),
        )
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.count("*").alias("request_count"),
            F.count_if("is_cache_hit").alias("cache_hit_count"),
        )
    )
    last_used = F.lag("last").over(
        Window.partitionBy("edge_region", "path").orderBy("first")
    )
    is_cached = micros_between("last_used", "first") <= F.col("lifetime_minutes").cast(
        "long"
    ) * to_micros(MINUTE)
    return (
        per_minute.withColumn("last_used", last_used)
        .withColumn("lifetime_minutes", F.explode(F.lit(list(lifetime_minutes))))
        .groupBy("edge_region", "lifetime_minutes")
        .agg(
            *sum_columns("request_count"),
            safe_ratio(F.sum("cache_hit_count"), F.sum("request_count")).alias(
                "cache_hit_ratio"
            ),
            (F.sum(F.col("request_count") - 1) + F.count_if(is_cached)).alias(
                "repeat_count"
            ),
        )
        .withColumn("reachable_hit_ratio", safe_ratio("repeat_count", "request_count"))
    )


def cache_eviction_curve(
    requests: DataFrame, capacities: Sequence[int] = _CAPACITIES
) -> DataFrame:
    """Compute each region's exact hit ratio for an LRU cache of each capacity.

    Only successful GETs are counted. Objects are keyed by path and use the largest logged size.
    ``requests`` must be deduplicated, or each redelivered record would count as a hit.
    """
    served = with_valid_time(
        _filter_successful(requests).filter(F.col("method") == "GET")
    )
    accesses = checkpointed(
        served.select("edge_region", uri_path("uri").alias("path"), "event_ts", "bytes")
    )
    # Cap sizes so that sums cannot overflow. All sizes above the largest capacity are equivalent.
    size = F.least(F.greatest(F.max("bytes"), F.lit(0)), F.lit(max(capacities) + 1))
    sizes = accesses.groupBy("edge_region", "path").agg(size.alias("size"))
    distances = reuse_distances(
        join_lookup(accesses.drop("bytes"), sizes, ["edge_region", "path"])
    )

    def build_curve_point(capacity: int) -> Column:
        hit_ratio = F.count_if(F.col("distance") <= capacity) / F.sum("count")
        return F.struct(F.lit(capacity).cast("long"), F.sum("count"), hit_ratio)

    combined = (
        accesses.groupBy("edge_region")
        .count()
        .unionByName(distances, allowMissingColumns=True)
    )
    curve = combined.groupBy("edge_region").agg(
        F.inline(F.array(*map(build_curve_point, capacities)))
    )
    return curve.toDF("edge_region", "capacity_bytes", "request_count", "hit_ratio")


def miss_stampedes(requests: DataFrame) -> DataFrame:
    """Count GET misses that started while a fetch of the same URI was in flight, per region and date.

    With request collapsing, none of them would have reached the origin. When several misses start
    at the same timestamp, only one counts as the fetch, so ``requests`` must be deduplicated to
    remove redelivered records.
    """
    is_fetch = (
        ~F.col("is_cache_hit")
        & (F.col("method") == "GET")
        & (F.col("time_taken_ms") > 0)
    )
    per_timestamp = (
        with_valid_time(requests.filter(is_fetch & F.isnotnull("uri")))
        .groupBy("edge_region", "uri", "event_ts")
        .agg(
            F.count("*").alias("misses"),
            F.max(request_end_time("event_ts", "time_taken_ms")).alias("end"),
        )
        .withColumn("slot", time_bucket_index("event_ts", 5 * MINUTE))
    )
    misses = F.col("misses")
    collapsible = F.when(F.col("end_before") > F.col("event_ts"), misses).otherwise(
        misses - 1
    )
    return (
        with_prefix_max(
            per_timestamp, ["edge_region", "uri"], ["slot"], ["event_ts"], ["end"]
        )
        .groupBy("edge_region", utc_date("event_ts").alias("event_date"))
        .agg(
            F.sum(misses).alias("miss_count"),
            F.sum(collapsible).alias("collapsible_count"),
        )
        .withColumn("collapsible_share", safe_ratio("collapsible_count", "miss_count"))
    )


def avoidable_misses(requests: DataFrame, lifetime: timedelta = HOUR) -> DataFrame:
    """Count successful GETs that missed although the region had served the path within ``lifetime``.

    ``query_only_count`` counts misses avoidable only by dropping the query string from the cache key.
    Every URI repeat is also a path repeat, so it equals path repeats minus URI repeats.
    """
    cache_keys = F.posexplode(F.array(uri_path("uri"), "uri")).alias(
        "with_query", "cache_key"
    )
    keyed = _filter_cacheable(requests).select("*", cache_keys)
    is_path_key = F.col("with_query") == 0
    repeats = F.col("repeat_count")
    return (
        count_repeated_misses(
            keyed, ["edge_region", "with_query", "cache_key"], lifetime
        )
        .groupBy("edge_region", "event_date")
        .agg(
            sum_where(is_path_key, F.col("miss_count")).alias("miss_count"),
            sum_where(is_path_key, repeats).alias("avoidable_count"),
            sum_where(is_path_key, F.col("repeat_bytes")).alias("avoidable_bytes"),
            F.sum(F.when(is_path_key, repeats).otherwise(-repeats)).alias(
                "query_only_count"
            ),
        )
    )


def parent_cache_savings(
    requests: DataFrame, dimension: DataFrame, lifetime: timedelta = HOUR
) -> DataFrame:
    """Count the origin fetches that a parent cache shared by a tier's regions would save, per tier and date.

    The parent receives only the regions' misses and retains a URI for ``lifetime`` after its last
    access. Regions without a tier are also assumed to share a parent.
    """
    fetches = enrich(
        _filter_cacheable(requests.filter(~F.col("is_cache_hit"))),
        dimension,
        "broadcast",
    )
    return (
        count_repeated_misses(fetches, ["region_tier", "uri"], lifetime)
        .groupBy("region_tier", "event_date")
        .agg(
            *sum_columns("miss_count", "miss_bytes"),
            F.sum("repeat_count").alias("saved_count"),
            F.sum("repeat_bytes").alias("saved_bytes"),
        )
        .withColumn("saved_share", safe_ratio("saved_count", "miss_count"))
    )


def hit_ratio_change_attribution(requests: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in the overall hit ratio into two additive effects per region.

    ``mix_effect`` comes from traffic moving between regions and ``rate_effect`` from a region's
    own hit ratio changing.
    """
    daily = count_requests(filter_valid_day(requests), REGION_DAY).withColumn(
        "day", to_epoch_day(F.col("dt"))
    )
    raw_previous_ratio = F.try_divide(
        "previous_cache_hit_count", "previous_request_count"
    )
    raw_current_ratio = F.try_divide("cache_hit_count", "request_count")
    previous_share = F.col("previous_share")
    current_share = F.col("traffic_share")
    previous_ratio = F.col("previous_ratio")
    current_ratio = F.col("cache_hit_ratio")

    def daily_share(count_col: str) -> Column:
        return F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy("day")))

    return (
        with_previous_day(daily, ["edge_region"], ["request_count", "cache_hit_count"])
        .select(
            format_epoch_day(F.col("day")).alias("dt"),
            "edge_region",
            daily_share("previous_request_count").alias("previous_share"),
            daily_share("request_count").alias("traffic_share"),
            F.coalesce(raw_previous_ratio, raw_current_ratio).alias("previous_ratio"),
            F.coalesce(raw_current_ratio, raw_previous_ratio).alias("cache_hit_ratio"),
        )
        .filter(previous_share.isNotNull() & current_share.isNotNull())
        .withColumns(
            {
                "mix_effect": (current_share - previous_share)
                * (previous_ratio + current_ratio)
                / 2,
                "rate_effect": (current_ratio - previous_ratio)
                * (previous_share + current_share)
                / 2,
            }
        )
    )


def prefetch_rank(
    requests: DataFrame, max_gap: timedelta = MINUTE, iterations: int = 10
) -> DataFrame:
    """Rank paths for cache warming by running PageRank on clients' path-to-path transitions."""
    visits = (
        with_valid_time(requests.dropna(subset=["client_ip", "uri"]))
        .select("client_ip", "event_ts", uri_path("uri").alias("path"))
        .distinct()
    )
    transitions = (
        with_previous(visits, ["client_ip"], ["path"], max_gap)
        .filter(F.col("previous.path") != F.col("path"))
        .groupBy(F.col("previous.path").alias("source"), F.col("path").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(transitions, iterations).withColumnsRenamed(
        {"node": "path", "weight_in": "transitions_in", "weight_out": "transitions_out"}
    )


def _filter_cacheable(requests: DataFrame) -> DataFrame:
    is_cacheable = (
        (F.col("method") == "GET") & (F.col("status") == 200) & F.isnotnull("uri")
    )
    return with_valid_time(requests.filter(is_cacheable))


def _filter_successful(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("uri").isNotNull() & F.col("status").between(200, 299))


def _object_stats(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the request count (``popularity``) and ``size`` of each successfully served path per group."""
    return (
        _filter_successful(requests)
        .groupBy(*keys, uri_path("uri").alias("path"))
        .agg(
            F.count("*").alias("popularity"),
            F.greatest(F.max("bytes"), F.lit(0)).alias("size"),
        )
    )
