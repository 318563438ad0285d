"""Incremental loads into the region-day table, including late-arriving rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.operators.normalize import normalize
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import REGION_DAY
from edgetally.operators.tally import (
    COUNTERS,
    finalize_partials,
    sum_columns,
    aggregate_partials,
)
from edgetally.schemas import ENRICHED_ROLLUP_SCHEMA, TEXT, struct_of
from edgetally.sources.ledger import Ledger
from edgetally.sources.rollup_table import IncompleteTableError
from edgetally.sources.storage import read_or_empty
from edgetally.sources.table_notes import list_unfinished_changes

_TABLE_SCHEMA = struct_of(ENRICHED_ROLLUP_SCHEMA, first_load=TEXT, last_load=TEXT)


@dataclass(frozen=True)
class IncrementalRollup:
    """Maintains a day-partitioned rollup at ``table_path``, with its partial aggregates at ``ledger_path``.

    Percentiles cannot be updated from the final rows, so each load stores its partial aggregates in
    the ledger. A merge reads only the new logs and the partials of the affected days, and produces
    the same metrics as a full rebuild.
    """

    table_path: str
    ledger_path: str
    rules: RequestRules = DEFAULT_RULES

    def merge(
        self, logs: DataFrame, load_id: str, dimension: DataFrame | None = None
    ) -> list[str | None]:
        """Merge a load of typed log rows and return the days that were rewritten.

        Load ids must sort in load order. Reusing a load id replaces that load's previous data.
        """
        partials = aggregate_partials(normalize(logs, self.rules), REGION_DAY)
        entries = partials.withColumns(
            dict.fromkeys(_load_range_aggregates(), F.lit(load_id))
        )

        def finalize_rollup(merged: DataFrame) -> DataFrame:
            return enrich(
                finalize_partials(merged, REGION_DAY, **_load_range_aggregates()),
                dimension,
            )

        return Ledger(self.ledger_path, _add_up).apply(
            entries, load_id, self.table_path, finalize_rollup
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table, with the ids of the first and last loads that contributed to each row."""
        if unfinished := list_unfinished_changes(spark, self.table_path):
            raise IncompleteTableError(
                f"the merge of {', '.join(unfinished)} into {self.table_path} has not finished"
            )
        return read_or_empty(spark, self.table_path, _TABLE_SCHEMA)

    def changes_since(self, spark: SparkSession, load_id: str) -> DataFrame:
        """Return the table with each row's ``merge_action`` since ``load_id``: inserted, updated or unchanged."""
        action = (
            F.when(F.col("first_load") > load_id, "inserted")
            .when(F.col("last_load") > load_id, "updated")
            .otherwise("unchanged")
        )
        return self.read(spark).withColumn("merge_action", action)


def _add_up(entries: DataFrame) -> DataFrame:
    load_range_columns = [
        aggregate.alias(name) for name, aggregate in _load_range_aggregates().items()
    ]
    return entries.groupBy(*REGION_DAY, "time_taken_ms").agg(
        *sum_columns(*COUNTERS), *load_range_columns
    )


def _load_range_aggregates() -> dict[str, Column]:
    return {"first_load": F.min("first_load"), "last_load": F.max("last_load")}
