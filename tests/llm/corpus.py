"""Helpers for building small, synthetic test tables of documents, pages and embeddings."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = ("documents", "labels", "pages", "embeddings")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count score size copies node component fingerprint ids host path leaf word lane pattern draw toxic"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  Ünï ÇODE\u00a0stays\u3000 \u2003whole\x85 \x1c 😀👍🏽 e\u0301 \u0301x  ",
    "It's 1234.5,\r\n\r\n\tisn't it?  \n<|endoftext|> \x00 end\n",
    "x" * 5000,
    " ".join(f"w{number % 977}" for number in range(60_000)),
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("-inf")] + [1.0] * 15,
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns to test for column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS.split()
        if name not in arrow_schema.names
    }
    return df.repartition(num_partitions).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string", num_partitions)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[4],
        (first_id + 4, "the same id again"),
        (None, "no id at all"),
        (None, None),
    ]


def generate_words(
    rng: random.Random, length: int, vocabulary_size: int = 400
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocabulary_size ** rng.random())}" for _ in range(length)]


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def is_valid_vector(vector: list | None) -> bool:
    """Return whether a vector is non-empty, non-zero and free of null or non-finite values."""
    return (
        bool(vector)
        and None not in vector
        and bool(np.isfinite(vector).all() and np.any(vector))
    )


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum id in each row's connected component, given an adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        labels
        != (
            min_labels := np.where(adjacency, labels, labels[:, None])
            .min(axis=1)
            .clip(max=labels)
        )
    ).any():
        labels = min_labels
    components = (
        [ids[row] for row in np.flatnonzero(labels == label) if ids[row] is not None]
        for label in labels
    )
    return [min(component, default=None) for component in components]
