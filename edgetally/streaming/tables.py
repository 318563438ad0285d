"""Streaming jobs that incrementally update the daily job's tables. Late data is always accepted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.numbers import sum_where
from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.jobs.incremental import IncrementalRollup
from edgetally.jobs.landing import LandingZone, classify_lines
from edgetally.operators.materialize import cached
from edgetally.operators.parsing import (
    CORRUPT,
    KEPT,
    NO_REGION,
    drop_corrupt,
    parse_json_lines,
)
from edgetally.operators.rollup import ROLLUP_INPUTS
from edgetally.schemas import ENRICHED_ROLLUP_SCHEMA, LONG, TEXT, struct_of
from edgetally.sources.ledger import overwrite_partitions
from edgetally.sources.storage import join_path, read_or_empty
from edgetally.streaming.job import StreamingJob, load_id, write_batch

_BATCH_COUNTS = {
    "rows_read": KEPT,
    "no_region_rows": NO_REGION,
    "corrupt_rows": CORRUPT,
}


@dataclass(frozen=True)
class StreamingRollup(StreamingJob):
    """Incrementally updates the enriched region-day table from a feed of JSON lines.

    Each micro-batch is merged as one ``IncrementalRollup`` load. The query is stateless, so memory
    use does not grow with the number of days that can still receive late data.
    """

    dimension: DataFrame | None = None
    rules: RequestRules = DEFAULT_RULES

    result_schema = ENRICHED_ROLLUP_SCHEMA

    @property
    def rollup(self) -> IncrementalRollup:
        """The rollup table that micro-batches are merged into."""
        return IncrementalRollup(self.table_path, self.ledger_path, self.rules)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the writer that parses lines and merges each micro-batch into the rollup."""
        logs_df = drop_corrupt(parse_json_lines(feed, ROLLUP_INPUTS)).select(
            "dt", *ROLLUP_INPUTS
        )
        return {"result": logs_df.writeStream.foreachBatch(self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rollup.merge(batch_df, load_id(batch_id), self.dimension)


@dataclass(frozen=True)
class StreamingLanding(StreamingJob):
    """Ingests raw lines into a typed table and a quarantine table, with data quality metrics per batch."""

    result_schema = struct_of(
        dt=TEXT, outcome=TEXT, line_count=LONG, file_count=LONG, bytes_served=LONG
    )

    @property
    def zone(self) -> LandingZone:
        """The typed and quarantine tables, partitioned by date and batch id."""
        return LandingZone(self.table_path)

    @property
    def records_path(self) -> str:
        """Path of the per-batch data quality metrics."""
        return join_path(self.root, "records")

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the writer that classifies lines and stores each micro-batch."""
        return {"result": classify_lines(feed).writeStream.foreachBatch(self._store)}

    def read(self, spark: SparkSession) -> DataFrame:
        """Return line counts, file counts and bytes served (valid lines only) by date and outcome."""
        return (
            self.zone.all_lines(spark)
            .groupBy("dt", "outcome")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("file_id").alias("file_count"),
                sum_where(F.col("outcome") == KEPT, F.zeroifnull("bytes")).alias(
                    "bytes_served"
                ),
            )
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the data quality metrics of every completed micro-batch."""
        schema = struct_of(batch_id=LONG, **dict.fromkeys(_BATCH_COUNTS, LONG))
        return read_or_empty(spark, self.records_path, schema, "json")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines_df:
            output_df = lines_df.withColumn("batch_id", F.lit(batch_id))
            overwrite_partitions(
                output_df, self.table_path, "dataset", "dt", "batch_id"
            )
            counts = [
                F.count_if(F.col("outcome") == outcome).alias(name)
                for name, outcome in _BATCH_COUNTS.items()
            ]
            write_batch(lines_df.agg(*counts), self.records_path, batch_id, "json")
