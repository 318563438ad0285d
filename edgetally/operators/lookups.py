"""Joining a large DataFrame to a lookup table of unknown size that has one row per key."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.materialize import (
    Size,
    broadcast_if_small,
    checkpointed,
    measure,
)

# Target rows per salt bucket. A key gets one more bucket, and so one more task, for each multiple of this.
ROWS_PER_LANE = 1_000_000

# Salt bucket counts only need to be approximate, so they are estimated from a sample of the rows.
_HOT_KEY_SAMPLE_FRACTION = 0.02

JoinType = Literal["inner", "left"]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join on ``keys``, broadcasting the lookup if it is small enough and salting hot keys otherwise.

    The lookup is materialized and measured first. Spark would detect a small lookup by itself, but
    only after it has begun to shuffle the other side, which is too late when that is the whole log.
    """
    return join_materialized_lookup(rows, checkpointed(lookup), keys, how)


def join_materialized_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, for a lookup that is already materialized and so is cheap to read twice."""
    return make_lookup_joiner(rows, keys, measure(lookup), how)(lookup)


def make_lookup_joiner(
    rows: DataFrame, keys: Sequence[str], size: Size, how: JoinType = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``rows`` to any lookup of at most ``size``, such as one per loop iteration.

    If that is too large to broadcast, hot keys are salted and their lookup rows are replicated for each
    salt value. Adaptive query execution cannot be relied on to handle this skew: it uses compressed
    sizes, and millions of identical rows compress to almost nothing. Hot keys are detected only once.
    """
    keys = list(keys)
    if size.is_broadcastable:
        return lambda lookup: rows.join(broadcast_if_small(lookup, size), keys, how)

    hot_keys = _find_hot_keys(rows, keys)
    num_salts = F.coalesce("lanes", F.lit(1))
    # Unlike a random number, the partition id gives a row the same salt when a failed task is retried.
    # A row with a null key matches nothing, so it can take any salt.
    partition_id = F.spark_partition_id()
    has_null_key = F.array_max(F.array(*map(F.isnull, keys)))
    salt = F.when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    salted = rows.join(hot_keys, keys, "left").withColumn("lane", salt).drop("lanes")

    def join(lookup: DataFrame) -> DataFrame:
        replicated = lookup.join(hot_keys, keys, "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(
            broadcast_if_small(replicated.drop("lanes"), size), [*keys, "lane"], how
        ).drop("lane")

    return join


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the count in ``lanes`` and a join hint applied."""
    num_salts = F.ceil(F.count("*") / (_HOT_KEY_SAMPLE_FRACTION * ROWS_PER_LANE))
    salt_counts = (
        rows.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(num_salts.alias("lanes"))
    )
    hot_keys = checkpointed(salt_counts.filter(F.col("lanes") > 1))
    return broadcast_if_small(hot_keys, measure(hot_keys))
