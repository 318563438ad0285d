"""Read and write health records, stored as one JSON line per run in a ``run_id=<id>`` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.schemas import RUN_RECORD_SCHEMA
from edgetally.sources.storage import join_path, read_or_empty


def record_folder(root: str, run_id: str) -> str:
    """Return the directory for a run's record."""
    return join_path(root, f"run_id={run_id}")


def write_run_record(record: DataFrame, root: str, run_id: str) -> None:
    """Write a run's record, overwriting only an existing record with the same run id.

    ``extra`` is a JSON string in the DataFrame and is written as a nested object.
    """
    nested_record = record.withColumn("extra", F.parse_json("extra"))
    nested_record.write.json(
        record_folder(root, run_id), mode="overwrite", ignoreNullFields=False
    )


def read_run_records(spark: SparkSession, root: str) -> DataFrame:
    """Return all run records, or an empty DataFrame if no run has finished yet.

    Files are read in multiline mode to support pretty-printed JSON written by other tools.
    """
    return read_or_empty(spark, root, RUN_RECORD_SCHEMA, "json", multiLine=True)
