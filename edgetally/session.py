"""SparkSession management for the CLI. Library callers supply their own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

# Clean up checkpoints once they are unreferenced. The other settings reduce query planning time:
# generated code is loaded without session artifact lookups and is cached for reuse, and PySpark
# does not capture the call site of each column expression.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def job_session(
    app_name: str, shuffle_partitions: int | None = None
) -> Iterator[SparkSession]:
    """Yield a session for one job. An existing session is reused and left running with its config restored.

    Storage credentials and connectors are supplied by the platform through ``spark-submit``.
    """
    existing_session = _get_active_session()
    spark = (
        existing_session
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    overrides = (
        {"spark.sql.shuffle.partitions": shuffle_partitions}
        if shuffle_partitions
        else {}
    )
    try:
        with session_settings(spark, overrides):
            yield spark
    finally:
        if existing_session is None:
            spark.stop()


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_active_session() -> SparkSession | None:
    """Return this thread's active session, falling back to the default session, or ``None`` if neither exists."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return None
