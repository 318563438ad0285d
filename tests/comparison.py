"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import io
import math
import re
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from edgetally.plans.statements import prepend_views
from edgetally.sources.warehouse import TABLES, table_path

_STDOUT_LOCK = threading.Lock()


def connect(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(table_path(warehouse, name))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query(warehouse: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the shared views."""
    with connect(warehouse) as connection:
        return _to_tuples(pa.table(connection.sql(prepend_views(sql))))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to naive UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual_rows = sorted(
        map(tuple, rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_is_close, one, other)
        ), f"found {one}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, warehouse: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query in column names, types and rows."""
    with connect(warehouse) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and base types, omitting time zones and list item names, which differ by engine."""
    return [
        (field.name, re.match(r"(?:large_)?(\w+)", str(field.type))[1])
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*[map(_to_naive_utc, column.to_pylist()) for column in table.columns])
    )


def _to_naive_utc(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
