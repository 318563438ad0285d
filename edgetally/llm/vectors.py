"""Validation and batching helpers for embedding vectors."""

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgetally.llm.tasks import Batches, split_batches_by_key

_VECTORS_PER_BATCH = 1024


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, contains only finite numbers and has at least one nonzero component."""
    # Spark orders NaN above infinity, so checking the maximum catches both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.coalesce(
        ~F.exists(vector, F.isnull) & (max_abs > 0) & (max_abs < float("inf")),
        F.lit(False),
    )


def iter_vector_batches(batches: Batches) -> Batches:
    """Yield batches of at most ``_VECTORS_PER_BATCH`` rows, each with a single value of ``dimensions``."""
    sorted_batches = (
        batch.take(pc.sort_indices(batch["dimensions"])) for batch in batches
    )
    for group in split_batches_by_key(sorted_batches, "dimensions"):
        for start in range(0, len(group), _VECTORS_PER_BATCH):
            yield group[start : start + _VECTORS_PER_BATCH]
