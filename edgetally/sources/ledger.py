"""Idempotent incremental loads into a day-partitioned table."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.materialize import cached
from edgetally.sources import storage
from edgetally.sources.table_notes import (
    TableOwnershipError,
    changing,
    get_ledger_id,
    set_ledger_id,
)

# Directory prefixes within a day partition. Each is followed by a load id (for a digest, the last one it covers).
_LOAD_PREFIX = "load_id="
_COMPACTED_PREFIX = "digest_to="

# Holds a marker file per load, so only replayed loads need to scan all days for their previous entries.
_SEEN_LOADS_DIR = "_loads"


class _DayLoadHistory(NamedTuple):
    """Directories covering each of a day's loads exactly once, and the target path if compaction is due."""

    folders: list[str]
    next_digest: str | None


@dataclass(frozen=True)
class Ledger:
    """Stores the entries of every load at ``path``, partitioned by day and load id.

    Replaying a load overwrites its previous entries. ``condense`` compacts entries into a smaller,
    equivalent set with the same schema. Every ``loads_per_digest`` loads, a day is compacted into a
    snapshot (a digest), which limits read amplification for feeds that load as often as once
    a minute.
    """

    path: str
    condense: Callable[[DataFrame], DataFrame]
    loads_per_digest: int = 24

    def apply(
        self,
        entries: DataFrame,
        load_id: str,
        table_path: str,
        finish: Callable[[DataFrame], DataFrame],
    ) -> list[str | None]:
        """Write a load's ``entries``, rebuild the affected day partitions of the table and return those days.

        ``finish`` transforms the compacted entries for those days into table rows. The table's data is
        never read, so replaying the load recovers from an interrupted write. Until then, the table is
        marked incomplete. Replaying a load with different entries removes its contribution from any
        days it no longer covers.

        Raises ``TableOwnershipError`` before modifying any files if the table was not built from this ledger.
        """
        spark = entries.sparkSession
        storage.validate_path_component(load_id)
        ledger_id = get_ledger_id(spark, self.path)
        table_ledger_id = get_ledger_id(spark, table_path)
        owns_table = bool(table_ledger_id) and table_ledger_id == ledger_id
        if not owns_table and storage.has_data(spark, table_path):
            raise TableOwnershipError(
                f"{table_path} was not built from the ledger {self.path}; merge into a new table"
            )
        if not owns_table and storage.has_data(spark, self.path):
            raise TableOwnershipError(
                f"the ledger {self.path} belongs to another table than {table_path}"
            )

        with changing(spark, table_path, load_id):
            if not owns_table:
                ledger_id = uuid.uuid4().hex
                set_ledger_id(spark, self.path, ledger_id)
                set_ledger_id(spark, table_path, ledger_id)
            days, stale_days = self._file(entries, load_id)
            if days:
                overwrite_partitions(
                    finish(self._entries_of(days, load_id, entries)), table_path, "dt"
                )
            # These days may now be empty, and dynamic partition overwrite skips partitions with no rows.
            for day in stale_days:
                remaining_rows = finish(self._entries_of([day], load_id, entries)).drop(
                    "dt"
                )
                remaining_rows.write.parquet(
                    storage.day_folder(table_path, day), mode="overwrite"
                )
            # Partition overwrites do not create the table-level success marker that readers check for.
            storage.touch(spark, storage.join_path(table_path, storage.SUCCESS_MARKER))
        return [*days, *stale_days]

    def _file(
        self, entries: DataFrame, load_id: str
    ) -> tuple[list[str | None], list[str | None]]:
        """Write a load's entries, replacing any previous ones. Return the days it covers and no longer covers."""
        spark = entries.sparkSession
        marker = storage.join_path(self.path, _SEEN_LOADS_DIR, load_id)
        existing_days = (
            storage.list_days(spark, self.path, "day")
            if storage.exists(spark, marker)
            else []
        )
        storage.touch(spark, marker)
        partition_columns = {
            "day": F.nullif("dt", F.lit("")),
            "load_id": F.lit(load_id),
        }
        with cached(entries.withColumns(partition_columns)) as load_entries:
            overwrite_partitions(load_entries, self.path, *partition_columns)
            days = [row.day for row in load_entries.select("day").distinct().collect()]

        stale_days = []
        for day in existing_days:
            load_path = storage.join_path(
                storage.day_folder(self.path, day, "day"), _LOAD_PREFIX + load_id
            )
            if day not in days and storage.exists(spark, load_path):
                entries.limit(0).write.parquet(load_path, mode="overwrite")
                stale_days.append(day)
        return days, stale_days

    def _entries_of(
        self, days: Iterable[str | None], load_id: str, template_df: DataFrame
    ) -> DataFrame:
        """Run any pending compactions and return the compacted entries for ``days``."""
        spark = template_df.sparkSession
        read_paths = []
        compaction_targets = {}
        compaction_inputs = []

        def read_and_compact(paths: Iterable[str]) -> DataFrame:
            return self.condense(spark.read.schema(template_df.schema).parquet(*paths))

        for day in days:
            history = self._history(spark, day, load_id)
            if history.next_digest:
                compaction_targets[day] = history.next_digest
                compaction_inputs += history.folders
            read_paths += (
                [history.next_digest] if history.next_digest else history.folders
            )
        if compaction_targets:
            self._write_digests(read_and_compact(compaction_inputs), compaction_targets)
        return read_and_compact(read_paths)

    def _write_digests(
        self, entries: DataFrame, paths_by_day: Mapping[str | None, str]
    ) -> None:
        """Write each day's digest in a single job. A day may be empty only if it is the only one being written."""
        if len(paths_by_day) == 1:
            entries.write.parquet(*paths_by_day.values(), mode="overwrite")
            return
        days = [day or "" for day in paths_by_day]
        last_load_ids = [
            path.rpartition(_COMPACTED_PREFIX)[2] for path in paths_by_day.values()
        ]
        last_load_id = F.map_from_arrays(F.lit(days), F.lit(last_load_ids))[
            F.coalesce("dt", F.lit(""))
        ]
        partition_columns = {
            "day": F.nullif("dt", F.lit("")),
            "digest_to": last_load_id,
        }
        overwrite_partitions(
            entries.withColumns(partition_columns), self.path, *partition_columns
        )
        for digest_path in paths_by_day.values():
            storage.touch(
                entries.sparkSession,
                storage.join_path(digest_path, storage.SUCCESS_MARKER),
            )

    def _history(
        self, spark: SparkSession, day: str | None, load_id: str
    ) -> _DayLoadHistory:
        root = storage.day_folder(self.path, day, column="day")
        names = sorted({_LOAD_PREFIX + load_id, *storage.list_names(spark, root)})
        loads, digests = (
            {
                name.removeprefix(prefix): storage.join_path(root, name)
                for name in names
                if name.startswith(prefix)
            }
            for prefix in (_LOAD_PREFIX, _COMPACTED_PREFIX)
        )
        paths = list(loads.values())
        next_digest = storage.join_path(root, _COMPACTED_PREFIX + max(loads))
        if digests:
            last_compacted_id = max(digests)
            # A digest that already covers this load is stale, as it predates the load's new entries.
            if load_id <= last_compacted_id or not storage.is_committed(
                spark, digests[last_compacted_id]
            ):
                return _DayLoadHistory(paths, next_digest)
            paths = [
                digests[last_compacted_id],
                *[path for name, path in loads.items() if name > last_compacted_id],
            ]
        return _DayLoadHistory(
            paths, next_digest if len(paths) > self.loads_per_digest else None
        )


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the Parquet partitions present in ``rows``.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    writer = rows.hint("rebalance", *partition_columns).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_columns))
