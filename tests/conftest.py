"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.local_spark import start_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="module")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory) -> str:
    return odd_tables.write_warehouse(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return odd_tables.write_warehouse(tmp_path_factory.mktemp("empty"), {})
