"""Compaction of the small files that frequent loads create in a Parquet table partitioned by ``dt``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.functions.numbers import ceil_div
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import checkpointed
from edgetally.operators.ordered import preceding_rows_window
from edgetally.schemas import TEXT, struct_of
from edgetally.sources import storage
from edgetally.sources.table_notes import changing, list_unfinished_changes

_OPERATION_NAME = "compaction"
_OLD_FILE, _NEW_FILE = "_old_file", "_new_file"


@dataclass(frozen=True)
class Compaction:
    """Rewrites each closed partition under ``path`` into the fewest files of at most ``rows_per_file`` rows.

    Partitions from ``first_open_day`` onward still receive files. All others, including the null
    partition, are closed and must have no other writers.
    """

    path: str
    first_open_day: str
    rows_per_file: int = 1_000_000

    @property
    def copy_path(self) -> str:
        """Staging path that holds the most recently compacted partitions' rows until the next run."""
        return f"{self.path.rstrip('/')}.compacting"

    def is_closed(self, day: str | None) -> bool:
        """Return whether a day's partition no longer receives files."""
        return day is None or day < self.first_open_day

    def run(self, spark: SparkSession) -> None:
        """Compact the partitions that need it, leaving all other files untouched.

        Their rows are fully staged before any partition is overwritten. The table is then marked
        incomplete until the overwrite finishes, and a run that finds it incomplete recovers from staging first.
        """
        if _OPERATION_NAME in list_unfinished_changes(spark, self.path):
            self._replace_from_copy(spark)
        days = [
            day
            for day, file_count in self.file_counts(spark).items()
            if file_count and self.is_closed(day)
        ]
        if not days:
            return
        df = self._read(spark, days)
        files = checkpointed(self._files_to_merge(df))
        if not files.isEmpty():
            indexed = df.select(
                "*",
                F.col("_metadata.file_path").alias(_OLD_FILE),
                "_metadata.row_index",
            )
            file_id = F.call_function(
                "div",
                F.col("rows_before") + F.col("row_index"),
                F.lit(self.rows_per_file),
            )
            staged = join_materialized_lookup(indexed, files, [_OLD_FILE]).select(
                *df.columns, file_id.alias(_NEW_FILE)
            )
            staged.write.parquet(self.copy_path, mode="overwrite")
            self._replace_from_copy(spark)

    def file_counts(self, spark: SparkSession) -> dict[str | None, int]:
        """Return the number of data files in each day partition."""
        counts = {}
        for day in storage.list_days(spark, self.path):
            names = storage.list_names(spark, storage.day_folder(self.path, day))
            if any("=" in name for name in names):
                raise ValueError(f"{self.path} is partitioned by more than dt")
            counts[day] = sum(not name.startswith(("_", ".")) for name in names)
        return counts

    def _read(self, spark: SparkSession, days: list[str | None]) -> DataFrame:
        """Read the given partitions with schema merging, keeping ``dt`` as a string."""
        paths = [storage.day_folder(self.path, day) for day in days]
        merged_schema = (
            spark.read.options(basePath=self.path, mergeSchema=True)
            .parquet(*paths)
            .drop("dt")
            .schema
        )
        return (
            spark.read.option("basePath", self.path)
            .schema(struct_of(merged_schema, dt=TEXT))
            .parquet(*paths)
        )

    def _files_to_merge(self, df: DataFrame) -> DataFrame:
        """Return the files in partitions that need compaction, each with its row offset within the partition."""
        files = df.groupBy("dt", F.col("_metadata.file_path").alias(_OLD_FILE)).count()
        by_day = Window.partitionBy("dt")
        min_files = ceil_div(F.sum("count").over(by_day), F.lit(self.rows_per_file))
        needs_compaction = (F.count("*").over(by_day) > min_files) | (
            F.max("count").over(by_day) > self.rows_per_file
        )
        row_offset = F.zeroifnull(
            F.sum("count").over(preceding_rows_window(["dt"], [_OLD_FILE]))
        )
        return files.select(
            _OLD_FILE, F.when(needs_compaction, row_offset).alias("rows_before")
        ).dropna()

    def _replace_from_copy(self, spark: SparkSession) -> None:
        """Overwrite partitions from the staging copy.

        Only a day's last output file can be partial, so ``maxRecordsPerFile`` still splits
        correctly when one task receives the rows of several files.
        """
        staged = (
            spark.read.parquet(self.copy_path)
            .repartition("dt", _NEW_FILE)
            .drop(_NEW_FILE)
        )
        writer = staged.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=self.rows_per_file
        )
        with changing(spark, self.path, _OPERATION_NAME):
            writer.parquet(self.path, mode="overwrite", partitionBy="dt")
