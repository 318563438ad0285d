"""Streaming jobs that update dashboard tables after every micro-batch."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.times import HOUR, MINUTE, utc_date
from edgetally.functions.uris import uri_path
from edgetally.operators.materialize import cached
from edgetally.operators.normalize import require_region, with_event_time
from edgetally.operators.ordered import is_within, top_per_group
from edgetally.schemas import DOUBLE, FLAG, INSTANT, INT, LONG, TEXT, struct_of
from edgetally.sources.ledger import Ledger
from edgetally.streaming.job import EventTimeJob, StreamingJob, format_interval, load_id


@dataclass(frozen=True)
class WindowHealth(EventTimeJob):
    """Traffic, cache, error and latency metrics per region and tumbling event-time window of ``width``.

    A window is published as soon as it has a request and updated as late data arrives.
    """

    sets_aside: bool = True
    width: timedelta = 5 * MINUTE

    result_schema = struct_of(
        edge_region=TEXT,
        window_start=INSTANT,
        request_count=LONG,
        bytes_served=LONG,
        cache_hit_count=LONG,
        error_count=LONG,
        latency_p95_ms=DOUBLE,
    )

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Aggregate by region and window, and upsert the windows updated in each micro-batch."""
        windows = (
            requests.groupBy(
                "edge_region", F.window("clock", format_interval(self.width))
            )
            .agg(
                F.count("*").alias("request_count"),
                F.sum(F.zeroifnull("bytes")).alias("bytes_served"),
                F.count_if("is_cache_hit").alias("cache_hit_count"),
                F.count_if("is_error").alias("error_count"),
                F.percentile_approx("time_taken_ms", 0.95)
                .cast("double")
                .alias("latency_p95_ms"),
            )
            .withColumn("window_start", self.clock.true_time("window.start"))
            .withColumn("dt", utc_date("window_start").cast("string"))
            .drop("window")
        )
        return windows.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_revisions(revisions: DataFrame) -> DataFrame:
            return top_per_group(
                revisions,
                ["edge_region", "window_start"],
                [F.desc("revision")],
                1,
                "age",
            ).drop("age")

        entries = batch_df.withColumn("revision", F.lit(batch_id).cast("long"))
        ledger = Ledger(self.ledger_path, get_latest_revisions)
        ledger.apply(
            entries,
            load_id(batch_id),
            self.table_path,
            lambda windows: windows.drop("revision"),
        )


@dataclass(frozen=True)
class TopPaths(EventTimeJob):
    """The top ``limit`` paths by hourly request count across all regions, with cache miss counts.

    Counts increase monotonically, so a path in an hour's top N was also in the top N of the
    micro-batch that last updated it. Only those rows need to be stored for each micro-batch.
    """

    limit: int = 10

    result_schema = struct_of(
        hour_start=INSTANT,
        path_rank=INT,
        path=TEXT,
        request_count=LONG,
        miss_count=LONG,
    )

    def wanted(self) -> Column:
        """Filter out requests with a null URI."""
        return F.col("uri").isNotNull()

    def result_writer(self, requests: DataFrame) -> DataStreamWriter:
        """Count requests by hour and path, and re-rank the hours updated in each micro-batch."""
        counts = (
            requests.groupBy(
                F.window("clock", format_interval(HOUR)), uri_path("uri").alias("path")
            )
            .agg(
                F.count("*").alias("request_count"),
                F.count_if(~F.col("is_cache_hit")).alias("miss_count"),
            )
            .withColumn("hour_start", self.clock.true_time("window.start"))
            .withColumn("dt", utc_date("hour_start").cast("string"))
            .drop("window")
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_counts(candidates: DataFrame) -> DataFrame:
            max_counts = [
                F.max(name).alias(name) for name in ("request_count", "miss_count")
            ]
            return candidates.groupBy("dt", "hour_start", "path").agg(*max_counts)

        entries = self._leaders(batch_df).drop("path_rank")
        Ledger(self.ledger_path, get_latest_counts).apply(
            entries, load_id(batch_id), self.table_path, self._leaders
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts,
            ["hour_start"],
            [F.desc("request_count"), "path"],
            self.limit,
            "path_rank",
        )


@dataclass(frozen=True)
class RegionFreshness(StreamingJob):
    """Each region's last log delivery time, flagged as stale if it lags the freshest region by ``stale_after``.

    Regions in ``dimension`` that have never delivered logs are also stale. Lag is measured against
    other regions rather than wall-clock time, so a backlog does not mark every region stale.
    """

    dimension: DataFrame | None = None
    stale_after: timedelta = 30 * MINUTE

    result_schema = struct_of(
        edge_region=TEXT,
        request_count=LONG,
        last_delivered_at=INSTANT,
        newest_event_ts=INSTANT,
        stale=FLAG,
    )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Keep one state row per region and overwrite the table after each micro-batch."""
        valid_event_ts = F.when(
            F.col("event_ts") <= F.col("delivered_at"), F.col("event_ts")
        )
        regions = (
            with_event_time(require_region(stream_df))
            .groupBy("edge_region")
            .agg(
                F.count("*").alias("request_count"),
                F.max("delivered_at").alias("last_delivered_at"),
                F.max(valid_event_ts).alias("newest_event_ts"),
            )
        )
        return {
            "result": regions.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def _publish(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as regions:
            latest_delivery = regions.agg(F.max("last_delivered_at")).scalar()
            if self.dimension is not None:
                expected_regions = (
                    require_region(self.dimension).select("edge_region").distinct()
                )
                regions = regions.join(expected_regions, "edge_region", "full").fillna(
                    0, subset=["request_count"]
                )
            freshness = regions.withColumn(
                "stale",
                ~is_within("last_delivered_at", latest_delivery, self.stale_after),
            )
            freshness.hint("rebalance").write.parquet(self.table_path, mode="overwrite")
