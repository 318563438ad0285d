"""Filesystem helpers for paths, marker files and the shared directory for intermediate results."""

import re
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# The name Spark uses in partition directories for null or empty values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def join_path(root: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def validate_path_component(name: str) -> str:
    """Validate an id for use in a directory name and return it."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"the id {name!r} must consist of letters, digits, dots and dashes"
        )
    return name


def day_folder(root: str, day: str | None, column: str = "dt") -> str:
    """Return the partition path for ``day`` in a table whose first partition column is ``column``."""
    return join_path(root, f"{column}={day or _NULL_PARTITION}")


def list_days(spark: SparkSession, root: str, column: str = "dt") -> list[str | None]:
    """Return the day partition values under ``root``, sorted with null last."""
    values = sorted(
        name.partition("=")[2]
        for name in list_names(spark, root)
        if name.startswith(f"{column}=")
    )
    return [None if value == _NULL_PARTITION else value for value in values]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the last Spark write to ``directory`` committed successfully."""
    return exists(
        spark, join_path(directory, SUCCESS_MARKER)
    ) and not has_pending_write(spark, directory)


def has_pending_write(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to ``directory`` is in progress or was killed before cleanup."""
    return exists(spark, join_path(directory, "_temporary"))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything besides the markers and hidden files that Spark ignores."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read ``path``, or return an empty DataFrame with ``schema`` if it does not exist yet."""
    if not exists(spark, path):
        return spark.range(0).select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return spark.read.load(path, file_format, schema, **options).select(*schema.names)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="edgetally-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
