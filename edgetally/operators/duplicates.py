"""Deduplication of redelivered requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.requests import is_non_empty
from edgetally.operators.bloom import with_possible_match
from edgetally.operators.normalize import require_region

# The same id in another region is the next hop of the request, not a duplicate.
_DEDUP_KEYS = ("request_id", "edge_region")


def deduplicate_requests(logs: DataFrame) -> DataFrame:
    """Keep the earliest delivered record of each request, dropping rows with a null region.

    Ties on delivery time are broken by the remaining columns, ascending with nulls last, so the
    result is deterministic. Rows without a request id cannot be distinguished from legitimate
    repeat requests, so they are all kept.
    """
    flagged = flag_possible_duplicates(logs)
    return (
        flagged.filter(~F.col("may_repeat"))
        .select(logs.columns)
        .unionByName(deduplicate_flagged(flagged))
    )


def flag_possible_duplicates(logs: DataFrame) -> DataFrame:
    """Drop rows with a null region and add ``may_repeat``, true for all duplicates and a few false positives.

    Duplicate keys are found by shuffling only their hashes, and then looked up in a Bloom filter.
    """
    has_id = is_non_empty(F.col("request_id"))
    hashed = require_region(logs).withColumn("_identity", F.xxhash64(*_DEDUP_KEYS))
    duplicate_hashes = (
        hashed.filter(has_id).groupBy("_identity").count().filter(F.col("count") > 1)
    )
    flagged = with_possible_match(hashed, duplicate_hashes, "_identity", "may_repeat")
    return flagged.withColumn("may_repeat", has_id & F.col("may_repeat")).drop(
        "_identity"
    )


def deduplicate_flagged(flagged: DataFrame) -> DataFrame:
    """Return the earliest record of each request flagged ``may_repeat``. Only these rows are shuffled in full."""
    candidates = flagged.filter("may_repeat").drop("may_repeat")
    order_cols = [
        "delivered_at",
        *[
            name
            for name in candidates.columns
            if name not in (*_DEDUP_KEYS, "delivered_at")
        ],
    ]
    sort_key = F.struct(
        *[
            part
            for name in order_cols
            for part in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        ]
    )
    earliest = candidates.groupBy(*_DEDUP_KEYS).agg(F.min(sort_key).alias("first"))
    return earliest.select(*_DEDUP_KEYS, *[f"first.{name}" for name in order_cols])
