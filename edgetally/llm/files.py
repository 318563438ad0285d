"""Executor-side I/O for file formats that Spark cannot write natively.

Each task attempt writes to unique file names. Successful attempts record their files in the
directory's ``manifest``, a Parquet table that Spark commits as a whole. Readers use the manifest,
so orphaned files from lost executors or speculative tasks are never read.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Callable
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm.tasks import Batches

_MANIFEST = "manifest"
_BUFFER_BYTES = 4 * 1024 * 1024


def write_files_with_manifest(
    df: DataFrame, writer: Callable[[Batches], Batches], schema: str, directory: str
) -> None:
    """Run ``writer`` on each partition and save the rows it yields, one per ``file``, as the manifest.

    Fails before writing anything if the directory already has a manifest.
    """
    df.mapInArrow(writer, schema).write.parquet(posixpath.join(directory, _MANIFEST))


def read_manifest(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read a directory's manifest and add each file's full ``path``."""
    manifest = spark.read.schema(schema).parquet(posixpath.join(directory, _MANIFEST))
    return manifest.withColumn(
        "path", F.concat(F.lit(posixpath.join(directory, "")), "file")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing so that each task reads roughly one file."""
    return files.repartition(max(1, files.count()))


def create_file(
    directory: str, file_index: int, extension: str
) -> tuple[str, pa.NativeFile]:
    """Create a file for the current task and return its name and stream. Names sort by partition id and file index."""
    name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}{extension}"
    file_system, path = _resolve_filesystem(posixpath.join(directory, name))
    file_system.create_dir(posixpath.dirname(path))
    return name, file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(path: str, read_ahead: bool = True) -> BinaryIO:
    """Open a local path or URI for random-access reads. Read-ahead reduces object store requests."""
    file_system, resolved_path = _resolve_filesystem(path)
    buffer_bytes = _BUFFER_BYTES if read_ahead else io.DEFAULT_BUFFER_SIZE
    return io.BufferedReader(file_system.open_input_file(resolved_path), buffer_bytes)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    local_path = re.sub(r"^file:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
