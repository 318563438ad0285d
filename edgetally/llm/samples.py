"""Deterministic, bounded-size samples for model fitting, independent of partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, hash_col: Column
) -> DataFrame:
    """Sample up to ``limit`` of the ``row_count`` rows, taking those with the lowest ``hash_col``, a 64-bit hash.

    Rows are pre-filtered by a hash threshold with a safety margin, so the final sort sees only slightly
    more than ``limit`` rows.
    """
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(row_count, 1)
    return (
        df.filter(hash_col / F.lit(2.0**64) + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(limit)
    )
