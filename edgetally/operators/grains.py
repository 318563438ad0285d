"""Exploding aggregated rows into several groups, for multi-grain rollups and day-over-day comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where


def explode_grains(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replicate each row once per grain, named in ``grain``, with the keys outside that grain set to null.

    Unlike grouping sets this leaves the aggregation to the caller, who may need several steps.
    """
    keys = dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    grains_by_key = {
        key: [grain for grain, grain_keys in grains.items() if key in grain_keys]
        for key in keys
    }
    return df.withColumn("grain", F.explode(F.lit(list(grains)))).withColumns(
        {
            key: F.when(F.col("grain").isin(grains_by_key[key]), F.col(key))
            for key in keys
        }
    )


def with_previous_day(
    daily: DataFrame, keys: Sequence[str], counter_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_<counter>``, the prior day's value of each counter, per key and integer ``day``.

    A key that occurs on only one of two adjacent days has zeros for the other.
    """
    is_previous = F.col("days_on") == 1
    return (
        daily.withColumn("days_on", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col("day") + F.col("days_on")).alias("day"))
        .agg(
            *[
                sum_where(~is_previous, F.col(name)).alias(name)
                for name in counter_cols
            ],
            *[
                sum_where(is_previous, F.col(name)).alias(f"previous_{name}")
                for name in counter_cols
            ],
        )
    )
