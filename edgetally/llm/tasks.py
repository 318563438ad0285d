"""Helpers for running NumPy and Arrow code on executors, processing each partition in bounded batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgetally.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    iter_bounded_slices,
)
from edgetally.session import session_settings

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array]
Value = TypeVar("Value")

# Intermediate arrays use roughly 20x the memory of the input text.
TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024


def sanitize_text(col_name: str = "text") -> Column:
    """Return a column aliased as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias("text")


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each row's full ``text``, returning the ``keep`` columns followed by the results.

    ``func`` maps a batch of texts to the columns in ``schema``. These replace ``keep`` columns of the same name.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    inputs = docs.select(
        *[
            F.col(f"`{name}`").alias(f"kept_{i}")
            for i, name in enumerate(passthrough_cols)
        ],
        sanitize_text(),
    )
    passthrough_aliases = inputs.columns[:-1]
    result_cols = result_schema.names

    def map_partition(batches: Batches) -> Batches:
        for batch in iter_text_batches(batches):
            results = func(batch["text"])
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_aliases}
                | {name: results[name] for name in result_cols}
            )

    return inputs.mapInArrow(
        map_partition, StructType(inputs.schema.fields[:-1] + result_schema.fields)
    ).toDF(*passthrough_cols, *result_cols)


def iter_text_batches(batches: Batches) -> Batches:
    """Split batches so each has at most ``TEXT_BYTES_PER_BATCH`` bytes of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()),
            TEXT_BYTES_PER_BATCH,
        ):
            yield batch[row_slice]


def split_batches_by_key(batches: Batches, *keys: str) -> Batches:
    """Split sorted batches so that all rows in each output batch have the same values for ``keys``."""
    for batch in filter(len, batches):
        for start, stop in pairwise(
            find_run_offsets(*[np.asarray(batch[key]) for key in keys])
        ):
            yield batch[start:stop]


def iter_build_probe_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, Batches]]:
    """Yield each group's build side as a single batch, with an iterator over its probe-side batches.

    Rows must be sorted by ``keys`` and then ``is_visitor``, which marks probe rows. Only the build side
    is held in memory. Groups missing either side are skipped.
    """
    build_key, build_batch = None, None
    sort_keys = [*keys, "is_visitor"]
    groups = groupby(
        split_batches_by_key(batches, *sort_keys),
        lambda batch: [batch[name][0].as_py() for name in sort_keys],
    )
    for (*group_key, is_probe), group_batches in groups:
        if not is_probe:
            build_key = group_key
            build_batch = pa.concat_batches(list(group_batches))
        elif group_key == build_key:
            yield build_batch, group_batches


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch sorted rows so that no group spans multiple batches. Groups must be of bounded size."""
    pending_group = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending_group, batch])
        last_group_start = find_run_offsets(np.asarray(combined[key]))[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending_group = [combined[last_group_start:]]
    yield from pending_group


class WorkerSingleton(Generic[Value]):
    """A callable for use in tasks that runs ``build`` once per Python worker and caches the result.

    ``build`` is broadcast along with everything it references, so its closure must be of bounded size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Value]) -> None:
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def __call__(self) -> Value:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]

    def close(self) -> None:
        """Destroy the broadcast variable without waiting for garbage collection."""
        self._shared.destroy()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of rows that executors can read without starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python, reducing buffer memory in the JVM and in Python."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 3 * TEXT_BYTES_PER_BATCH}
    )
