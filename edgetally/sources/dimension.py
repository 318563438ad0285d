"""Read and write the region dimension, stored as JSON Lines so it can be edited by hand."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.schemas import DIMENSION_SCHEMA


def read_dimension(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the dimension without deduplicating region codes.

    Return None if the path is unset or contains an unresolved ``${NAME}`` placeholder.
    A nonexistent path raises an error, since a typo would otherwise make every tier null.
    """
    if not path or "${" in path:
        return None
    return spark.read.json(path, schema=DIMENSION_SCHEMA)


def write_dimension(dimension: DataFrame, path: str, mode: str = "error") -> None:
    """Write the dimension with explicit null fields, rebalancing to avoid small files."""
    dimension.hint("rebalance").write.json(path, mode=mode, ignoreNullFields=False)
