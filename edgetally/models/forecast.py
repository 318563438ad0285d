"""Hourly request forecasts per region, for capacity planning."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.numbers import safe_ratio, sum_where
from edgetally.functions.times import HOUR, time_bucket_index, time_bucket_start
from edgetally.operators.materialize import checkpointed
from edgetally.operators.normalize import with_valid_time

_HOURS_PER_WEEK = 168
_HARMONICS = (1, 2, 3)
# Pseudocount of requests added to each weekday to shrink its factor toward 1.
_WEEKDAY_PRIOR = 1000


def traffic_forecast(
    requests: DataFrame,
    cutoff: datetime,
    horizon_hours: int = 72,
    half_life: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Forecast hourly requests from ``cutoff`` onward using earlier data, and return them with the actuals.

    The forecast is the product of the region's hourly mean over the last week, its daily seasonality,
    and a weekday factor shared by all regions. Seasonality and weekday factors are fitted on the full
    history, with weights that decay exponentially according to ``half_life``.
    """
    first_hour = math.floor(cutoff.timestamp() / HOUR.total_seconds())
    hour, count = F.col("hour"), F.col("count")
    hourly = checkpointed(
        with_valid_time(requests)
        .groupBy("edge_region", time_bucket_index("event_ts", HOUR).alias("hour"))
        .count()
    )
    history = hourly.filter(hour < first_hour).withColumn(
        "weight", F.pow(0.5, (first_hour - hour) / (half_life / HOUR))
    )
    in_last_week = hour >= first_hour - _HOURS_PER_WEEK
    region_params = history.groupBy("edge_region").agg(
        (sum_where(in_last_week, count) / _HOURS_PER_WEEK).alias("level"),
        *[
            coefficient
            for harmonic in _HARMONICS
            for coefficient in _fit_harmonic(harmonic)
        ],
    )
    fourier_terms = [
        F.col(f"cos_{n}") * F.cos(_angle(n)) + F.col(f"sin_{n}") * F.sin(_angle(n))
        for n in _HARMONICS
    ]
    daily_seasonality = F.greatest(1 + sum(fourier_terms), F.lit(0.0))
    weekday_factor = F.lit(_weekday_factors(history))[_weekday()]
    return (
        region_params.withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(first_hour), F.lit(first_hour + horizon_hours - 1))
            ),
        )
        .join(hourly.filter(hour >= first_hour), ["edge_region", "hour"], "left")
        .select(
            "edge_region",
            time_bucket_start(hour, HOUR).alias("hour_start"),
            F.zeroifnull(count).alias("actual_requests"),
            (F.col("level") * daily_seasonality * weekday_factor).alias(
                "forecast_requests"
            ),
        )
    )


def _fit_harmonic(harmonic: int) -> list[Column]:
    """Return aggregates for the two Fourier coefficients at ``harmonic`` cycles per day, relative to the mean.

    The coefficients are shrunk by the noise power expected from random bursts, so a low-traffic region
    with no clear seasonality gets a flat forecast instead of a noisy one.
    """
    weight, count = F.col("weight"), F.col("count")
    weighted = weight * count
    cos = F.sum(weighted * F.cos(_angle(harmonic)))
    sin = F.sum(weighted * F.sin(_angle(harmonic)))
    power = cos * cos + sin * sin
    mean = safe_ratio(F.sum(weighted), F.sum(weight))
    sum_sq_dev = (
        F.sum(weighted * weighted)
        - 2 * mean * F.sum(weight * weighted)
        + mean * mean * F.sum(weight * weight)
    )
    noise_power = F.sum(weight * weighted) + sum_sq_dev
    scale = 2 * safe_ratio(
        F.greatest(power - noise_power, F.lit(0.0)), power * F.sum(weighted)
    )
    return [
        (cos * scale).alias(f"cos_{harmonic}"),
        (sin * scale).alias(f"sin_{harmonic}"),
    ]


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's smoothed ratio of observed to expected requests, using the mean of non-empty hours."""
    hourly = history.groupBy("hour", "weight").agg(F.sum("count").alias("count"))
    weekdays = (
        hourly.groupBy(_weekday())
        .agg(F.sum(F.col("weight") * F.col("count")), F.sum("weight"))
        .collect()
    )
    hourly_mean = sum(row[1] for row in weekdays) / (
        sum(row[2] for row in weekdays) or 1
    )
    factors = {
        day: (count + _WEEKDAY_PRIOR) / (hourly_mean * weight + _WEEKDAY_PRIOR)
        for day, count, weight in weekdays
    }
    return [factors.get(day, 1.0) for day in range(7)]


def _angle(harmonic: int) -> Column:
    return F.pmod("hour", F.lit(24)) * (harmonic * math.tau / 24)


def _weekday() -> Column:
    return F.pmod(F.floor(F.col("hour") / 24), F.lit(7))
