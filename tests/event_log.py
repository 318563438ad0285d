"""Per-task shuffle read metrics from the Spark event log."""

import json
import time
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(event_log_dir: Path) -> dict[str, str]:
    """Return the Spark settings for writing a single uncompressed event log to ``event_log_dir``."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }


def max_task_shuffle_rows(
    spark: SparkSession, event_log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle records read by any task."""
    return max(shuffle_rows_per_task(spark, event_log_dir, action))


def shuffle_rows_per_task(
    spark: SparkSession, event_log_dir: Path, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records read by each task."""
    [log_path] = event_log_dir.iterdir()
    start_offset = log_path.stat().st_size
    marker = f"done-{time.monotonic_ns()}"
    action()
    spark.range(1).selectExpr(f"'{marker}'").collect()
    for _ in range(300):
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            text = log_file.read().decode()
        if marker in text:
            lines = text.partition(marker)[0].splitlines()
            task_end_events = [
                json.loads(line)
                for line in lines
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ]
            return [
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                for event in task_end_events
            ]
        time.sleep(0.1)
    raise TimeoutError("the event log did not catch up")
