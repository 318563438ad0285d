"""Jobs that seed and upsert the region dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.parsing import with_json_keys
from edgetally.operators.regions import (
    complete_dimension,
    derive_dimension,
    dimension_conflicts,
)
from edgetally.schemas import DIMENSION_SCHEMA, TEXT, struct_of
from edgetally.sources import storage
from edgetally.sources.dimension import read_dimension, write_dimension

_MERGED_SCHEMA = struct_of(DIMENSION_SCHEMA, merge_action=TEXT)
_MAX_ERRORS_SHOWN = 5


class DimensionError(ValueError):
    """Raised when the stored dimension contains invalid data that must be fixed manually."""


def seed_dimension(logs: DataFrame, path: str) -> DataFrame:
    """Create the dimension from the logs' region codes if none exists, and return the stored dimension."""
    spark = logs.sparkSession
    if not storage.has_data(spark, path):
        write_dimension(derive_dimension(logs), path, mode="append")
    return read_dimension(spark, path)


def upsert_dimension(logs: DataFrame, path: str) -> DataFrame:
    """Upsert the logs' region codes into the stored dimension and return it with each row's ``merge_action``.

    The stored values are manually curated and cannot be recomputed, so the result is fully staged
    at ``<path>.merged`` before they are overwritten. If a previous overwrite was interrupted, it is
    recovered from staging first. If a rewrite would lose data, ``DimensionError`` is raised and the
    dimension is left unchanged.
    """
    spark = logs.sparkSession
    staging_path = f"{path.rstrip('/')}.merged"
    if storage.is_committed(spark, staging_path) and _was_interrupted(spark, path):
        _publish(spark, staging_path, path)
    _validate_stored_dimension(spark, path)
    write_dimension(
        complete_dimension(read_dimension(spark, path), logs),
        staging_path,
        mode="overwrite",
    )
    _publish(spark, staging_path, path)
    return spark.read.json(path, schema=_MERGED_SCHEMA)


def _validate_stored_dimension(spark: SparkSession, path: str) -> None:
    keys = F.col("keys")
    error = (
        F.when(keys.isNull(), "is not one JSON object")
        .when(
            F.array_intersect(keys, F.lit(_MERGED_SCHEMA.names)) != keys,
            "has an unknown or repeated key",
        )
        .when(
            F.get_json_object("line", "$.edge_region").isNull(), "names no edge_region"
        )
    )
    lines = with_json_keys(
        spark.read.text(path).select(F.col("value").alias("line")), keep_others=True
    )
    conflicts = dimension_conflicts(read_dimension(spark, path)).filter("conflicting")
    errors = lines.select("line", error).union(
        conflicts.select("edge_region", F.lit("has entries that disagree"))
    )
    if sample := errors.toDF("what", "why").dropna().take(_MAX_ERRORS_SHOWN):
        raise DimensionError(
            f"{path} was left unchanged: "
            + "; ".join(f"{value!r} {msg}" for value, msg in sample)
        )


def _was_interrupted(spark: SparkSession, path: str) -> bool:
    return not storage.has_data(spark, path) or storage.has_pending_write(spark, path)


def _publish(spark: SparkSession, staging_path: str, path: str) -> None:
    write_dimension(
        spark.read.json(staging_path, schema=_MERGED_SCHEMA), path, mode="overwrite"
    )
