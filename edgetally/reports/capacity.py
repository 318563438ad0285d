"""Peak load reports for sizing network links and connection pools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where, to_decimal
from edgetally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    request_end_time,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import with_valid_time
from edgetally.operators.ordered import preceding_rows_window

# Transit is billed on five-minute samples, of which the highest 5% are free.
_SLOT = 5 * MINUTE
_SLOTS_PER_DAY = DAY // _SLOT
_P95_RANK = _SLOTS_PER_DAY - _SLOTS_PER_DAY * 5 // 100


def bandwidth_p95(requests: DataFrame) -> DataFrame:
    """Compute each region's daily mean, 95th-percentile and peak bandwidth. Idle slots count as 0."""
    first_slot = F.col("day") * _SLOTS_PER_DAY
    all_slots = F.sequence(first_slot, first_slot + _SLOTS_PER_DAY - 1)

    def to_mbps(slot_bytes: Column) -> Column:
        return slot_bytes.cast("double") * 8 / (_SLOT // SECOND) / 1_000_000

    return (
        with_valid_time(requests)
        .groupBy("edge_region", time_bucket_index("event_ts", _SLOT).alias("slot"))
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("edge_region", F.floor(F.col("slot") / _SLOTS_PER_DAY).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bytes"))).alias("busy"),
            F.sum("bytes").alias("total"),
        )
        .withColumn(
            "sent",
            F.transform(
                all_slots, lambda slot: F.zeroifnull(F.try_element_at("busy", slot))
            ),
        )
        .select(
            "edge_region",
            utc_date(time_bucket_start(F.col("day"), DAY)).alias("event_date"),
            (to_mbps(F.col("total")) / _SLOTS_PER_DAY).alias("mean_mbps"),
            to_mbps(F.element_at(F.sort_array("sent"), _P95_RANK)).alias("p95_mbps"),
            to_mbps(F.array_max("sent")).alias("peak_mbps"),
            time_bucket_start(
                first_slot + F.array_position("sent", F.array_max("sent")) - 1, _SLOT
            ).alias("peak_slot"),
        )
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Find the peak number of in-flight requests per region and day, and when it occurred.

    A sweep line over start and end events runs in parallel, partitioned by minute. Each minute's
    peak is its maximum running sum plus the requests still in flight from earlier minutes.
    """
    start = F.col("event_ts")
    end = request_end_time("event_ts", "time_taken_ms")
    deltas = (
        with_valid_time(requests.filter(F.col("time_taken_ms") > 0))
        .select("edge_region", F.posexplode(F.array(start, end)).alias("is_end", "at"))
        .groupBy("edge_region", "at")
        .agg(
            F.sum(1 - F.col("is_end")).alias("starts"),
            F.sum(1 - 2 * F.col("is_end")).alias("change"),
        )
        .withColumn("minute", time_bucket_index("at", MINUTE))
    )
    running_delta = F.sum("change").over(
        Window.partitionBy("edge_region", "minute").orderBy("at")
    )
    per_minute = (
        deltas.withColumn("level", F.when(F.col("starts") > 0, running_delta))
        .groupBy("edge_region", "minute")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            *_earliest_peak("level", "at"),
        )
    )
    prior_in_flight = F.zeroifnull(
        F.sum("change").over(preceding_rows_window(["edge_region"], ["minute"]))
    )
    return (
        per_minute.withColumn("level", F.col("level") + prior_in_flight)
        .filter(F.col("starts") > 0)
        .groupBy("edge_region", utc_date("at").alias("event_date"))
        .agg(
            F.sum("starts").alias("request_count"),
            *_earliest_peak("peak_in_flight", "peak_at"),
        )
    )


def region_loss_peaks(requests: DataFrame) -> DataFrame:
    """Simulate an outage of each region and estimate the growth in its backup regions' peak hourly load.

    The failed region's traffic is redistributed in proportion to the clients it shares with each other region.
    ``requests`` must be deduplicated to remove redelivered records.
    """
    hour = time_bucket_index("event_ts", HOUR).alias("hour")
    visits = checkpointed(
        with_valid_time(requests).groupBy("edge_region", "client_ip", hour).count()
    )
    hourly = visits.groupBy("edge_region", "hour").agg(F.sum("count").alias("count"))
    region_pairs = _count_shared_clients(visits)

    # Scale loads by the share denominator so that comparisons between hours are exact.
    is_backup = F.col("edge_region") == F.col("backup_region")
    total_shared = F.col("all_shared")
    load = to_decimal(F.col("count")) * to_decimal(
        F.when(is_backup, total_shared).otherwise(F.col("shared_clients"))
    )
    loss_peak = F.col("peak.load").cast("double") / total_shared
    return (
        region_pairs.withColumn(
            "edge_region", F.explode(F.array("lost_region", "backup_region"))
        )
        .join(hourly, "edge_region")
        .groupBy(*region_pairs.columns, "hour")
        .agg(
            F.sum(load).alias("load"), sum_where(is_backup, F.col("count")).alias("own")
        )
        .groupBy(*region_pairs.columns)
        .agg(
            F.max("own").alias("usual_peak"),
            F.max(F.struct("load", -F.col("hour"), "hour")).alias("peak"),
        )
        .select(
            "lost_region",
            "backup_region",
            "shared_clients",
            (F.col("shared_clients") / total_shared).alias("takeover_share"),
            "usual_peak",
            loss_peak.alias("loss_peak"),
            time_bucket_start(F.col("peak.hour"), HOUR).alias("peak_hour"),
            (loss_peak / F.col("usual_peak")).alias("peak_growth"),
        )
    )


def _count_shared_clients(visits: DataFrame) -> DataFrame:
    """Count shared clients for each region pair that has any. Clients are pre-aggregated by region set."""
    regions = F.sort_array(F.collect_set("edge_region")).alias("regions")
    multi_region = (
        visits.filter(F.isnotnull("client_ip"))
        .groupBy("client_ip")
        .agg(regions)
        .filter(F.size("regions") > 1)
    )
    return (
        multi_region.groupBy("regions")
        .count()
        .withColumn("lost_region", F.explode("regions"))
        .withColumn(
            "backup_region", F.explode(F.array_remove("regions", F.col("lost_region")))
        )
        .groupBy("lost_region", "backup_region")
        .agg(F.sum("count").alias("shared_clients"))
        .withColumn(
            "all_shared",
            F.sum("shared_clients").over(Window.partitionBy("lost_region")),
        )
    )


def _earliest_peak(level_alias: str, time_alias: str) -> list[Column]:
    """Return aggregate expressions for the maximum ``level`` and its earliest timestamp (``at``)."""
    level = F.col("level")
    sort_key = F.when(level.isNotNull(), F.struct(-level, "at"))
    return [F.max(level).alias(level_alias), F.min(sort_key)["at"].alias(time_alias)]
