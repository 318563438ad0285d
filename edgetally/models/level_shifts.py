"""Change point detection for sustained shifts in regional latency."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.times import HOUR, time_bucket_index, time_bucket_start
from edgetally.operators.normalize import with_valid_time


def latency_level_shifts(
    requests: DataFrame, min_hours: int = 12, min_shift: float = 0.3
) -> DataFrame:
    """Split each region's history into segments of stable latency using binary segmentation.

    A segment is split at the point that minimizes squared error, provided each side has at least ``min_hours``
    points and the means differ by at least ``min_shift`` on a log scale (0.3 is about 35%). Requests are
    pre-aggregated to one point per hour, so a task holds 8,760 values per year of logs.
    """

    # Nested so that it is serialized by value and executors do not need the library installed.
    def find_segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour")
        hours = series["hour"].to_numpy()
        levels = series["level"].to_numpy()
        segments, stack = [], [(0, len(levels))]
        while stack:
            start, end = stack.pop()
            points = levels[start:end]
            splits = np.arange(min_hours, len(points) - min_hours + 1)
            if len(splits):
                effective_size = splits * (len(points) - splits) / len(points)
                shift = np.cumsum(points - points.mean())[splits - 1] / effective_size
                gain = effective_size * shift**2
                best_index = np.argmax(np.isclose(gain, gain.max(), rtol=1e-12, atol=0))
                if abs(shift[best_index]) >= min_shift:
                    stack += [
                        (start, start + splits[best_index]),
                        (start + splits[best_index], end),
                    ]
                    continue
            segments.append((hours[start], hours[end - 1], len(points), points.mean()))
        segments_pdf = pd.DataFrame(
            segments, columns=["first", "last", "hour_count", "level"]
        )
        return segments_pdf.assign(edge_region=series["edge_region"].iloc[0])

    return (
        with_valid_time(requests.where(F.col("time_taken_ms") >= 0))
        .groupBy("edge_region", time_bucket_index("event_ts", HOUR).alias("hour"))
        .agg(F.avg(F.log1p("time_taken_ms")).alias("level"))
        .groupBy("edge_region")
        .applyInPandas(
            find_segments,
            "edge_region string, first long, last long, hour_count long, level double",
        )
        .select(
            "edge_region",
            time_bucket_start(F.col("first"), HOUR).alias("first_hour"),
            time_bucket_start(F.col("last"), HOUR).alias("last_hour"),
            "hour_count",
            F.expm1("level").alias("level_ms"),
        )
    )
