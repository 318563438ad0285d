"""Order-dependent operators that stay parallel under key skew.

A window partitioned by client would sort every request of a busy proxy in a single task. These
operators split a key's rows into buckets and give each bucket the context it needs from its neighbours.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from edgetally.functions.times import (
    to_micros,
    micros_between,
    add_duration,
    time_bucket_index,
)

# A time bucket spans this many lookback intervals, so a fifth of the rows are replicated.
_LOOKBACKS_PER_BUCKET = 5
_BUCKETS_PER_DOUBLING = 64


def with_time_buckets(
    df: DataFrame, lookback: timedelta, look_ahead: bool = False
) -> DataFrame:
    """Add the bucket index ``time_slice``, so that a window over a key and bucket covers each row's ``lookback``.

    Rows near the end of a bucket are replicated into the next one with ``is_context`` set. Callers
    drop those once their window is computed. ``look_ahead`` reverses the direction.
    """
    width = lookback * _LOOKBACKS_PER_BUCKET
    own_bucket = time_bucket_index("event_ts", width)
    context_bucket = time_bucket_index(
        add_duration("event_ts", -lookback if look_ahead else lookback), width
    )
    buckets = F.when(own_bucket == context_bucket, F.array(own_bucket)).otherwise(
        F.array(own_bucket, context_bucket)
    )
    return df.withColumn("time_slice", F.explode(buckets)).withColumn(
        "is_context", F.col("time_slice") != own_bucket
    )


def without_context(sliced: DataFrame) -> DataFrame:
    """Drop the context rows and helper columns added by ``with_time_buckets``."""
    return sliced.filter(~F.col("is_context")).drop("time_slice", "is_context")


def preceding_rows_window(keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    """Return a window over all of a key's rows before the current one."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def later_rows_window(*keys: str) -> WindowSpec:
    """Return a window over the rows of the same key and time bucket that have a strictly later timestamp.

    It sorts by descending time, because Spark computes a growing frame in one pass but recomputes
    a shrinking frame for every row.
    """
    descending_window = Window.partitionBy(*keys, "time_slice").orderBy(
        F.unix_micros("event_ts").desc()
    )
    return descending_window.rangeBetween(Window.unboundedPreceding, -1)


def is_within(earlier: Column | str, later: Column | str, max_gap: timedelta) -> Column:
    """Test that both timestamps are non-null and ``later`` is at most ``max_gap`` after ``earlier``."""
    return F.coalesce(
        micros_between(earlier, later) <= to_micros(max_gap), F.lit(False)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Add ``previous``: the timestamp and ``tie_breakers`` of the key's previous row, if within ``lookback``."""
    order_cols = ["event_ts", *tie_breakers]
    previous_row = F.lag(F.struct(*order_cols)).over(
        Window.partitionBy(*keys, "time_slice").orderBy(*order_cols)
    )
    return (
        with_time_buckets(df, lookback)
        .withColumn("previous", previous_row)
        .transform(without_context)
        .withColumn(
            "previous",
            F.when(
                is_within("previous.event_ts", "event_ts", lookback), F.col("previous")
            ),
        )
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before``: the exclusive prefix sum per key, ordered by ``bucket_cols``, then ``order_cols``.

    ``<value>_in_all`` is the sum over all of the key's rows. Only a key's per-bucket totals are
    shuffled to a single task. Key and bucket columns must not be null.
    """
    bucket_totals = df.groupBy(*keys, *bucket_cols).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    prior_buckets = preceding_rows_window(keys, bucket_cols)
    offsets = bucket_totals.select(
        *keys,
        *bucket_cols,
        *[
            F.zeroifnull(F.sum(name).over(prior_buckets)).alias(f"{name}_before")
            for name in value_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_in_all")
            for name in value_cols
        ],
    )
    prior_rows = preceding_rows_window([*keys, *bucket_cols], order_cols)
    return df.join(offsets, [*keys, *bucket_cols]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + F.zeroifnull(F.sum(name).over(prior_rows))
            for name in value_cols
        }
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before``: the maximum over the key's preceding rows, null for its first row.

    Rows are ordered and partitioned as in ``with_prefix_sums``.
    """
    bucket_maxes = df.groupBy(*keys, *bucket_cols).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )
    prior_buckets = preceding_rows_window(keys, bucket_cols)
    prior_maxes = [
        F.max(name).over(prior_buckets).alias(f"{name}_before") for name in value_cols
    ]
    prior_rows = preceding_rows_window([*keys, *bucket_cols], order_cols)
    return df.join(
        bucket_maxes.select(*keys, *bucket_cols, *prior_maxes), [*keys, *bucket_cols]
    ).withColumns(
        {
            f"{name}_before": F.greatest(f"{name}_before", F.max(name).over(prior_rows))
            for name in value_cols
        }
    )


def log_scale_bucket(value: Column) -> Column:
    """Map an integer to a log-scale bucket about 1% wide. The bucket index is monotonically non-decreasing."""
    return (
        F.signum(value)
        * F.ceil(F.log2(F.abs(value.cast("double")) + 1) * _BUCKETS_PER_DOUBLING)
    ).cast("int")


def select_row_at_rank(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row of each key that contains its ``rank``-th item, where a row represents ``count`` items.

    ``rank`` becomes the position within that row. Applied to buckets of values and then to the
    values of the selected bucket, this finds an exact percentile without sorting a whole group.
    """
    position = F.col("rank") - F.zeroifnull(
        F.sum("count").over(preceding_rows_window(keys, [order_col]))
    )
    return counts.withColumn("rank", position).filter(
        F.col("rank").between(1, F.col("count"))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in the column ``rank_col``.

    Spark applies a limit of up to 1,000 before the shuffle too, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
