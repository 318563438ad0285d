"""Quality gate that publishes a day's rollup only if its logs pass data quality checks."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions.numbers import sum_where
from edgetally.operators.health import aggregate_outcomes
from edgetally.operators.materialize import cached, checkpointed
from edgetally.operators.parsing import CORRUPT, KEPT
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import ROLLUP_INPUTS, rollup_from_partials
from edgetally.schemas import ENRICHED_ROLLUP_SCHEMA, TEXT, struct_of
from edgetally.settings import JobSettings, SettingsError, paths_overlap
from edgetally.sources import storage
from edgetally.sources.dimension import read_dimension
from edgetally.sources.logs import read_logs
from edgetally.sources.rollup_table import replace_day

PUBLISHED = "published"
HELD_SCHEMA = struct_of(ENRICHED_ROLLUP_SCHEMA, reason=TEXT)


class GateDecision(NamedTuple):
    """The quality gate's decision for one day and the metrics it was based on."""

    dt: str
    rows_read: int
    corrupt_rows: int
    baseline_rows: int | None
    decision: str


@dataclass(frozen=True)
class QualityGate:
    """Routes each ``dt=`` log partition's rollup to the output table or the quarantine table at ``held_path``.

    A day is quarantined if its corrupt line ratio exceeds ``max_corrupt``, or if its request count is zero
    or below ``min_volume`` times the median of the preceding ``baseline_days`` partitions.
    """

    settings: JobSettings
    held_path: str
    max_corrupt: Fraction = Fraction(1, 20)
    min_volume: Fraction = Fraction(1, 2)
    baseline_days: int = 7

    def __post_init__(self) -> None:
        for path in (self.settings.input_path, self.settings.output_path):
            if paths_overlap(self.held_path, path):
                raise SettingsError(
                    f"held days need a folder of their own, apart from {path}"
                )

    def run(self, spark: SparkSession) -> list[GateDecision]:
        """Evaluate all days, then write each. Quarantining a day does not remove its previously published data."""
        settings = self.settings
        parsed = read_logs(
            spark, settings.input_path, settings.input_format, ROLLUP_INPUTS
        )
        with cached(aggregate_outcomes(parsed, settings.rules)) as partials:
            decisions = self._decide(partials)
            rollup = rollup_from_partials(partials.filter(F.col("outcome") == KEPT))
            table = checkpointed(
                enrich(rollup, read_dimension(spark, settings.dimension_path))
            )

        previously_quarantined = storage.list_days(spark, self.held_path)
        for day, *_, decision in decisions:
            is_quarantined = decision != PUBLISHED
            if not is_quarantined:
                replace_day(table, settings.output_path, day, settings.layout)
            if is_quarantined or day in previously_quarantined:
                quarantined = table.filter(F.lit(is_quarantined)).withColumn(
                    "reason", F.lit(decision)
                )
                replace_day(quarantined, self.held_path, day, settings.layout)
        return decisions

    def stored_days(self, spark: SparkSession) -> DataFrame:
        """Return daily counts of published rows, published requests and quarantined requests."""
        published, quarantined = (
            storage.read_or_empty(
                spark, path, HELD_SCHEMA, self.settings.layout.file_format
            )
            for path in (self.settings.output_path, self.held_path)
        )
        is_quarantined = F.col("reason").isNotNull()
        request_count = F.col("request_count")
        return (
            published.union(quarantined)
            .groupBy("dt")
            .agg(
                F.count_if(~is_quarantined).alias("published_rows"),
                sum_where(~is_quarantined, request_count).alias("published_requests"),
                sum_where(is_quarantined, request_count).alias("held_requests"),
            )
        )

    def _decide(self, partials: DataFrame) -> list[GateDecision]:
        days = storage.list_days(partials.sparkSession, self.settings.input_path)
        line_counts = defaultdict(Counter)
        for day, outcome, count in (
            partials.groupBy("dt", "outcome").agg(F.sum("request_count")).collect()
        ):
            line_counts[day][outcome] = count
        if None in days or line_counts.keys() - days:
            raise SettingsError(
                f"{self.settings.input_path} must be the folder right above the logs' dt= folders"
            )

        decisions: list[GateDecision] = []
        for day in days:
            history = [
                previous.rows_read for previous in decisions[-self.baseline_days :]
            ]
            metrics = (
                line_counts[day][KEPT],
                line_counts[day][CORRUPT],
                median_low(history) if history else None,
            )
            decisions.append(GateDecision(day, *metrics, self._verdict(*metrics)))
        return decisions

    def _verdict(
        self, rows_read: int, corrupt_rows: int, baseline_rows: int | None
    ) -> str:
        if corrupt_rows > self.max_corrupt * (rows_read + corrupt_rows):
            return "held_corrupt"
        if not rows_read or rows_read < self.min_volume * (baseline_rows or 0):
            return "held_volume"
        return PUBLISHED
