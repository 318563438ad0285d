"""Shared Spark session and corpus fixtures for the LLM tests."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from edgetally.sources.warehouse import table_path
from tests.event_log import event_log_settings
from tests.llm.corpus import TABLES
from tests.local_spark import start_session


@pytest.fixture(scope="package")
def event_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="package")
def spark(tmp_path_factory, event_folder) -> Iterator[SparkSession]:
    """A session whose Python workers cannot import the library, simulating a cluster without it installed."""
    worker_settings = {
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
    }
    session = start_session({**worker_settings, **event_log_settings(event_folder)})
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    # Use small Arrow batches so that groups and records span batch boundaries.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def empty_corpus(small_warehouse, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(small_warehouse, name)).empty_table(),
            table_path(corpus_dir, name),
        )
    return corpus_dir


@pytest.fixture(scope="session")
def corpus_with_copies(small_warehouse, tmp_path_factory) -> str:
    """The small sample plus some duplicate rows and two null rows, with ids reassigned sequentially."""
    corpus_dir = str(tmp_path_factory.mktemp("copies"))
    for name in TABLES:
        sample = pq.read_table(table_path(small_warehouse, name))
        extended = sample.take([*range(len(sample)), *range(20), *range(5), None, None])
        reindexed = extended.set_column(
            0, extended.column_names[0], pa.array(range(len(extended)))
        )
        pq.write_table(reindexed, table_path(corpus_dir, name))
    return corpus_dir
