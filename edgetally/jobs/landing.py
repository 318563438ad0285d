"""Ingest raw JSON lines into a typed table so that downstream queries do not need to parse them again."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.parsing import KEPT, parse_json_lines
from edgetally.schemas import LOG_FIELDS, LOG_SCHEMA, RAW_LINE_SCHEMA, TEXT, struct_of
from edgetally.sources.storage import join_path, read_or_empty

LANDED_SCHEMA = struct_of(RAW_LINE_SCHEMA, struct_of(outcome=TEXT), LOG_SCHEMA)

_REQUESTS = "requests"
_QUARANTINE = "quarantine"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines and tag each with its target ``dataset``. Only rejected lines retain their raw text."""
    is_valid = F.col("outcome") == KEPT
    return parse_json_lines(lines_df).withColumns(
        {
            "dataset": F.when(is_valid, _REQUESTS).otherwise(_QUARANTINE),
            "line": F.when(~is_valid, F.col("line")),
        }
    )


@dataclass(frozen=True)
class LandingZone:
    """Two Parquet tables under ``root``, both partitioned by day: typed requests and quarantined lines.

    The tables are sibling partitions of a single write, so each line is parsed once without caching
    and both tables are committed together.
    """

    root: str

    @property
    def requests_path(self) -> str:
        """Path to the records that parsed successfully and have a region."""
        return join_path(self.root, f"dataset={_REQUESTS}")

    @property
    def quarantine_path(self) -> str:
        """Path to the rejected lines, stored with their raw text, source location and parse outcome."""
        return join_path(self.root, f"dataset={_QUARANTINE}")

    def land(self, lines_df: DataFrame) -> None:
        """Overwrite both tables. Small daily partitions produce one file; large ones are split across tasks."""
        rebalanced_df = classify_lines(lines_df).hint("rebalance", "dataset", "dt")
        writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.root, mode="overwrite", partitionBy=["dataset", "dt"])

    def requests(self, spark: SparkSession) -> DataFrame:
        """Read the typed requests."""
        return read_or_empty(spark, self.requests_path, LANDED_SCHEMA).drop("line")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the rejected lines."""
        return read_or_empty(spark, self.quarantine_path, LANDED_SCHEMA)

    def all_lines(self, spark: SparkSession) -> DataFrame:
        """Union both tables to return every non-blank line with its source location, parse outcome and fields."""
        combined_df = self.requests(spark).unionByName(
            self.quarantine(spark).drop("line")
        )
        return combined_df.select("file_id", "line_no", "dt", "outcome", *LOG_FIELDS)
