"""Read and write the region-day rollup table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgetally.schemas import ENRICHED_ROLLUP_SCHEMA
from edgetally.sources import storage
from edgetally.sources.table_notes import (
    TableOwnershipError,
    get_ledger_id,
    list_unfinished_changes,
)

SAVE_MODES = ("overwrite", "append", "ignore", "error")

# Holds a marker file for each day partition overwritten since the last full table write.
_REPLACED_DAYS = "_replaced_days"

# Spark's CSV writer trims whitespace by default, which would merge distinct region codes.
_WRITE_OPTIONS = {
    "csv": {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
}


class IncompleteTableError(RuntimeError):
    """Raised when the table is missing or its last write did not complete."""


@dataclass(frozen=True)
class TableLayout:
    """Table write options: file format, save mode, partition columns and number of write tasks."""

    file_format: str = "parquet"
    mode: str = "overwrite"
    partition_columns: tuple[str, ...] = ("dt", "edge_region")
    write_tasks: int = 8

    def __post_init__(self) -> None:
        if self.mode.lower() not in (*SAVE_MODES, "errorifexists"):
            raise ValueError(
                f"unknown save mode {self.mode!r}; choose one of {', '.join(SAVE_MODES)}"
            )
        if self.write_tasks < 1:
            raise ValueError("a table needs at least one write task")


DEFAULT_LAYOUT = TableLayout()


def write_table(
    rollup: DataFrame, path: str, layout: TableLayout = DEFAULT_LAYOUT
) -> None:
    """Write one file per partition of typical size, or at most ``write_tasks`` files if unpartitioned."""
    save_files(repartition_for_write(rollup, layout), path, layout)


def repartition_for_write(rollup: DataFrame, layout: TableLayout) -> DataFrame:
    """Repartition so that all rows of an output partition go to the same write task.

    A day partition that holds all regions grows with the region count, so Spark may split it when it
    is too large for one task. Unpartitioned tables are also shuffled, because ``coalesce`` would
    reduce the parallelism of the upstream aggregation.
    """
    if layout.partition_columns and "edge_region" not in layout.partition_columns:
        return rollup.hint("rebalance", layout.write_tasks, *layout.partition_columns)
    return rollup.repartition(layout.write_tasks, *layout.partition_columns)


def save_files(df: DataFrame, path: str, layout: TableLayout) -> None:
    """Write a DataFrame without repartitioning it."""
    mode = _resolve_save_mode(df.sparkSession, path, layout.mode.lower())
    if mode == "append":
        _require_no_ledger(df.sparkSession, path)
    options = _WRITE_OPTIONS.get(layout.file_format.lower(), {})
    writer = df.write.options(partitionOverwriteMode="static", **options)
    writer.save(path, layout.file_format, mode, list(layout.partition_columns))


def replace_day(
    rollup: DataFrame, path: str, day: str, layout: TableLayout = DEFAULT_LAYOUT
) -> None:
    """Overwrite one day partition, leaving all other days unchanged.

    The entire day directory is replaced, because dynamic partition overwrite would keep stale rows
    for regions that no longer appear in the day's logs.
    """
    if layout.partition_columns[:1] != ("dt",):
        raise ValueError(
            "a single day can only be replaced in a table that is partitioned by dt first"
        )
    spark = rollup.sparkSession
    _require_no_ledger(spark, path)
    if not storage.list_names(spark, path):
        storage.touch(spark, storage.join_path(path, storage.SUCCESS_MARKER))
    storage.touch(spark, storage.join_path(path, _REPLACED_DAYS, day))
    day_layout = replace(
        layout, mode="overwrite", partition_columns=layout.partition_columns[1:]
    )
    write_table(
        rollup.filter(F.col("dt") == day).drop("dt"),
        storage.day_folder(path, day),
        day_layout,
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last full write and all subsequent merges and day overwrites completed."""
    replaced_days = storage.list_names(spark, storage.join_path(path, _REPLACED_DAYS))
    directories = [path, *[storage.day_folder(path, day) for day in replaced_days]]
    return all(
        storage.is_committed(spark, directory) for directory in directories
    ) and not list_unfinished_changes(spark, path)


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType = ENRICHED_ROLLUP_SCHEMA,
    day: str | None = None,
) -> DataFrame:
    """Read a fully committed table, or a single ``day`` partition without listing the others.

    Spark writes empty partition values to the null partition, so an empty region code is read back
    as null if the table is partitioned by region.
    """
    if not is_complete(spark, path):
        raise IncompleteTableError(f"there is no completely written table at {path}")
    reader = spark.read.format(file_format).schema(schema).option("basePath", path)
    if day is None:
        return reader.load(path).select(*schema.names)
    partition_path = storage.day_folder(path, day)
    df = reader.load(partition_path if storage.exists(spark, partition_path) else path)
    return df.filter(F.col("dt") == day).select(*schema.names)


def _resolve_save_mode(spark: SparkSession, path: str, mode: str) -> str:
    """Return the effective save mode, ensuring partial output at ``path`` is not treated as a valid table."""
    if mode == "overwrite" or is_complete(spark, path):
        return mode
    if storage.list_names(spark, path):
        raise IncompleteTableError(
            f"the last write to {path} did not finish; only mode overwrite can repair that"
        )
    return "append"


def _require_no_ledger(spark: SparkSession, path: str) -> None:
    if get_ledger_id(spark, path):
        raise TableOwnershipError(
            f"{path} is built from a ledger, whose next merge would drop rows written beside it"
        )
