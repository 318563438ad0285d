"""Base classes and helpers for streaming jobs: storage paths, query lifecycle and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.functions.times import SECOND
from edgetally.session import session_settings
from edgetally.sources.storage import join_path, read_or_empty
from edgetally.streaming.feeds import (
    DEFAULT_EVENT_TIME_POLICY,
    EventTimePolicy,
    timely_requests,
    untimely_rows,
)

# Applied unless already set on the session. RocksDB keeps state off-heap, and row count tracking is
# disabled because it costs a lookup per write. Session windows are merged locally before the shuffle
# to reduce the load on the single task that handles a hot client key.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
}


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its table, side outputs and checkpoints under ``root``."""

    root: str

    result_schema: ClassVar[StructType]

    @property
    def table_path(self) -> str:
        """Path of the result table."""
        return join_path(self.root, "table")

    @property
    def ledger_path(self) -> str:
        """Path of the ledger of per-batch contributions, for jobs that update their table."""
        return join_path(self.root, "ledger")

    @abstractmethod
    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current result table."""
        return read_or_empty(spark, self.table_path, self.result_schema)

    def start(
        self, feed: DataFrame, trigger_interval: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job, using an ``availableNow`` trigger unless ``trigger_interval`` is set."""
        spark = feed.sparkSession
        trigger = (
            {"processingTime": format_interval(trigger_interval)}
            if trigger_interval
            else {"availableNow": True}
        )
        defaults = {
            key: value
            for key, value in _STREAM_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, defaults):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=join_path(self.root, "checkpoints", name)
                )
                for name, writer in self.writers(feed).items()
            ]

    def run(self, feed: DataFrame, trigger_interval: timedelta | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        _await_termination(self.start(feed, trigger_interval))


@dataclass(frozen=True)
class EventTimeJob(StreamingJob):
    """A streaming job over the on-time requests of a delivery feed.

    If ``sets_aside`` is true, late and invalid rows are written to a side output. These rows are
    the same for every job on a feed, so only one job needs to enable it.
    """

    rules: RequestRules = DEFAULT_RULES
    clock: EventTimePolicy = DEFAULT_EVENT_TIME_POLICY
    sets_aside: bool = False

    @property
    def set_aside_path(self) -> str:
        """Path of the side output for rows that are late or lack a region or a valid timestamp."""
        return join_path(self.root, "set_aside")

    def wanted(self) -> Column:
        """Return the job's filter for on-time requests. Filtering downstream would hold back the watermark."""
        return F.lit(True)

    @abstractmethod
    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Build the stream writer that computes the result from watermarked requests."""

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the result and, if enabled, the side output."""
        writers = {
            "result": self.result_writer(
                timely_requests(feed, self.wanted(), self.clock, self.rules)
            )
        }
        if self.sets_aside:
            writers["set_aside"] = file_sink(
                untimely_rows(feed, self.clock), self.set_aside_path
            )
        return writers


def format_interval(duration: timedelta) -> str:
    """Format a duration as a whole-second interval string for Spark windows and triggers."""
    return f"{duration // SECOND} seconds"


def file_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append sink for finalized rows. Spark's commit log guarantees exactly-once writes."""
    return df.writeStream.format("parquet").option("path", path)


def write_batch(
    df: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Write a micro-batch to its own partition, overwriting it so that replays are idempotent."""
    df.write.save(join_path(path, f"batch_id={batch_id}"), file_format, "overwrite")


def load_id(batch_id: int) -> str:
    """Return a zero-padded load id that sorts in batch order."""
    return f"batch-{batch_id:010d}"


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
