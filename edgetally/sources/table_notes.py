"""Sidecar metadata files that track a table's unfinished changes and source ledger."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from edgetally.sources import storage

_UNFINISHED = "_unfinished"
_LEDGER_ID = "_ledger_id"


class TableOwnershipError(RuntimeError):
    """Raised when a write would cause data loss in a table managed by another type of job."""


def list_unfinished_changes(spark: SparkSession, table: str) -> list[str]:
    """Return the names of changes that are in progress, or were interrupted and not retried."""
    return storage.read_text_file(
        spark, storage.join_path(table, _UNFINISHED)
    ).splitlines()


@contextmanager
def changing(spark: SparkSession, table: str, name: str) -> Iterator[None]:
    """Mark a table as incomplete until a block with this ``name`` completes successfully."""
    metadata_path = storage.join_path(table, _UNFINISHED)
    other_changes = [
        change for change in list_unfinished_changes(spark, table) if change != name
    ]
    storage.write_text_file(spark, metadata_path, "\n".join([*other_changes, name]))
    yield
    storage.write_text_file(spark, metadata_path, "\n".join(other_changes))


def get_ledger_id(spark: SparkSession, directory: str) -> str:
    """Return the id shared by a ledger and its table, or an empty string for any other directory."""
    return storage.read_text_file(spark, storage.join_path(directory, _LEDGER_ID))


def set_ledger_id(spark: SparkSession, directory: str, ledger_id: str) -> None:
    """Write the id that marks a directory as a ledger or as the table built from it."""
    storage.write_text_file(spark, storage.join_path(directory, _LEDGER_ID), ledger_id)
