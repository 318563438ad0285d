"""Materializing DataFrames, and broadcasting them based on their measured size."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from edgetally.session import session_settings
from edgetally.sources.storage import scratch_path, shared_folder

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Per-value overhead in a broadcast hash table, excluding string or binary contents, rounded up.
_BYTES_PER_VALUE = 16


class Size(NamedTuple):
    """The row count and estimated byte size of a DataFrame."""

    rows: int
    bytes: int

    @classmethod
    def of_numbers(cls, rows: int, columns: int) -> "Size":
        """Estimate the size of fixed-width data from its row and column counts."""
        return cls(rows, rows * columns * _BYTES_PER_VALUE)

    @property
    def is_broadcastable(self) -> bool:
        """Whether the size is within the broadcast limit."""
        return self.bytes <= BROADCAST_LIMIT_BYTES


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage and truncate its lineage. The result survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage as a Parquet table and read it back.

    Unlike a checkpoint this also resets Spark's size estimate. Joins multiply estimates, so in a loop
    that joins a result to data derived from it, arithmetic on huge estimates would soon dominate.
    """
    path = scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    # Without this a small aggregate is cached with the full number of shuffle partitions.
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def measure(frame: DataFrame) -> Size:
    """Count the rows and estimate the bytes of a DataFrame with a flat schema. This triggers a Spark job."""
    nested_cols = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    if nested_cols:
        raise TypeError(f"cannot measure the nested columns {nested_cols}")
    variable_width_cols = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = F.lit(_BYTES_PER_VALUE * len(frame.columns)).cast("long")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols),
        fixed_bytes,
    )
    return Size(*frame.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def broadcast_if_small(frame: DataFrame, size: Size) -> DataFrame:
    """Add a broadcast hint to ``frame`` if ``size``, a measured upper bound, is within the limit.

    Otherwise hint a sort-merge join, whose skewed partitions are split by adaptive query execution.
    """
    return F.broadcast(frame) if size.is_broadcastable else frame.hint("merge")
