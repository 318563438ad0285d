"""Local SparkSession tuned for running many small queries."""

from pyspark.sql import SparkSession

from edgetally.session import SESSION_SETTINGS

# Small queries finish before the optimising JIT compiler pays off, so stop at tier 1. Use vfork
# because Hadoop spawns a chmod process for every local file it writes, including checksum files.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"

_SETTINGS = {
    **SESSION_SETTINGS,
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Set explicitly because the first session's overrides would otherwise persist in the JVM.
    "spark.sql.adaptive.enabled": "true",
    "spark.eventLog.enabled": "false",
    # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


def start_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start a SparkSession on all local cores."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map={**_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
