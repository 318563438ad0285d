"""Counting cache misses for content that had recently been served."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where
from edgetally.functions.times import time_bucket_index, utc_date
from edgetally.operators.ordered import is_within
from edgetally.operators.tally import sum_columns


def count_repeated_misses(
    requests: DataFrame, keys: Sequence[str], ttl: timedelta
) -> DataFrame:
    """Count cache misses in timestamped requests, and those whose key had a strictly earlier request within ``ttl``.

    The result has ``miss_count``, ``miss_bytes``, ``repeat_count`` and ``repeat_bytes`` in several
    rows per key and ``event_date``, which callers must sum.

    In a time bucket of width ``ttl``, every request after the earliest timestamp is a repeat. Only that
    timestamp depends on the previous bucket, so even for a hot key only one row per bucket is sorted.
    All hits in a bucket are pre-aggregated into one row before the first shuffle.
    """
    is_miss = ~F.col("is_cache_hit")
    metrics = ("count", "bytes")
    bucket_cols = {
        "event_date": utc_date("event_ts"),
        "slot": time_bucket_index("event_ts", ttl),
    }
    buckets = (
        requests.withColumns(bucket_cols)
        .groupBy(
            *keys, *bucket_cols, F.when(is_miss, F.col("event_ts")).alias("missed_at")
        )
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.count_if(is_miss).alias("miss_count"),
            sum_where(is_miss, F.col("bytes")).alias("miss_bytes"),
        )
        .groupBy(*keys, *bucket_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.min("missed_at") == F.min("first")).alias("opens_with_miss"),
            *sum_columns("miss_count", "miss_bytes"),
            *[
                F.min_by(f"miss_{name}", "missed_at").alias(f"first_{name}")
                for name in metrics
            ],
        )
    )
    is_cache_warm = is_within(
        F.lag("last").over(Window.partitionBy(*keys).orderBy("first")), "first", ttl
    )
    repeat_cols = [
        (
            F.col(f"miss_{name}")
            - F.when(F.col("is_cold"), F.col(f"first_{name}")).otherwise(0)
        ).alias(f"repeat_{name}")
        for name in metrics
    ]
    flagged = buckets.withColumn(
        "is_cold", F.col("opens_with_miss") & ~is_cache_warm
    ).filter(F.col("miss_count") > 0)
    return flagged.select(*keys, "event_date", "miss_count", "miss_bytes", *repeat_cols)
