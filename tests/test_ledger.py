"""Tests for the ledger that backs incremental tables, using a table of running totals per day."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgetally.sources.ledger import Ledger
from edgetally.sources.rollup_table import is_complete
from edgetally.sources.table_notes import TableOwnershipError
from tests.comparison import rows
from tests.samples import make_dataframe

DAY = "2024-06-01"


class TotalsLedgerHarness:
    """Applies amounts to a ledger that compacts its entries into a digest after every two loads."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.folders_read = set()
        self.reads = 0

    def apply(
        self, load_id: str, amount: int, day: str | None = DAY, finish=lambda df: df
    ) -> dict:
        return self.apply_all(load_id, [(day, amount)], finish)

    def apply_all(
        self, load_id: str, amounts: list[tuple], finish=lambda df: df
    ) -> dict:
        table_path = str(self.root / "table")
        entries_df = make_dataframe(self.spark, amounts, "dt string, amount long")
        self.folders_read, self.reads = set(), 0
        Ledger(str(self.root / "ledger"), self._add_up, 2).apply(
            entries_df, load_id, table_path, finish
        )
        return dict(
            rows(
                self.spark.read.schema(entries_df.schema).parquet(table_path),
                "dt",
                "amount",
            )
        )

    def _add_up(self, entries_df):
        self.reads += 1
        self.folders_read |= {
            Path(file).parent.name for file in entries_df.inputFiles()
        }
        return entries_df.groupBy("dt").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def totals(spark, tmp_path) -> TotalsLedgerHarness:
    harness = TotalsLedgerHarness(spark, tmp_path)
    assert [
        harness.apply(load_id, amount)[DAY] for load_id, amount in zip("bdf", [1, 2, 4])
    ] == [1, 3, 7]
    return harness


def test_load_reads_digest_instead_of_compacted_loads(totals):
    assert totals.apply("g", 8) == {DAY: 15}
    assert totals.folders_read == {"digest_to=f", "load_id=g"}


def test_corrected_and_out_of_order_loads_apply_after_compaction(totals):
    loads = [("g", 8), ("d", 20), ("g", 8), ("a", 100), ("h", 1000)]
    assert [totals.apply(load_id, amount)[DAY] for load_id, amount in loads] == [
        15,
        33,
        33,
        133,
        1133,
    ]
    assert totals.folders_read == {"digest_to=g", "load_id=h"}


def test_multiple_days_are_compacted_in_one_pass(totals):
    days = [DAY, "2024-06-02", None]
    for load_id in "ghi":
        totals.apply_all(load_id, list(zip(days, [1, 10, 100])))
    assert totals.reads == 2
    assert totals.apply("j", 1000) == dict(zip(days, [1010, 30, 300]))
    assert totals.apply_all("h", list(zip(days, [2, 20, 200]))) == dict(
        zip(days, [1011, 40, 400])
    )
    assert totals.apply_all("k", list(zip(days, [1, 1, 1]))) == dict(
        zip(days, [1012, 41, 401])
    )
    assert totals.folders_read == {"digest_to=i", "digest_to=j", "load_id=k"}


def test_partially_written_digest_is_ignored(totals):
    for file in (totals.root / "ledger" / f"day={DAY}" / "digest_to=f").iterdir():
        file.unlink()
    assert totals.apply("g", 8) == {DAY: 15}


def test_entries_with_null_day_get_their_own_partition(totals):
    totals.apply("g", 8, day=None)
    assert totals.apply("h", 16, day=None) == {DAY: 7, None: 24}


def test_corrected_load_is_removed_from_its_previous_partitions(totals):
    assert totals.apply("g", 8, day="2024-06-02") == {DAY: 7, "2024-06-02": 8}
    assert totals.apply("g", 8, day=None) == {DAY: 7, None: 8}
    assert totals.apply("d", 2, day=None) == {DAY: 5, None: 10}
    assert totals.apply("h", 1, day="2024-06-02") == {DAY: 5, None: 10, "2024-06-02": 1}


def test_table_is_incomplete_until_failed_load_is_retried(spark, totals):
    def interrupt(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        totals.apply("g", 8, finish=interrupt)
    totals.apply("h", 16, day=None)
    assert not is_complete(spark, str(totals.root / "table"))
    assert totals.apply("g", 8) == {DAY: 15, None: 16}
    assert is_complete(spark, str(totals.root / "table"))


@pytest.mark.parametrize("ledger, table", [("new", "table"), ("ledger", "new")])
def test_mismatched_table_and_ledger_raise_ownership_error(
    spark, totals, ledger, table
):
    entries_df = make_dataframe(spark, [(DAY, 1)], "dt string, amount long")
    paths_before = sorted(totals.root.rglob("*"))
    with pytest.raises(TableOwnershipError):
        Ledger(str(totals.root / ledger), lambda df: df).apply(
            entries_df, "x", str(totals.root / table), None
        )
    assert sorted(totals.root.rglob("*")) == paths_before
