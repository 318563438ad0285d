"""The region dimension: deriving it, deduplicating it, backfilling it and joining it to measures."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.regions import default_display_name, default_tier
from edgetally.operators.lookups import make_lookup_joiner
from edgetally.operators.materialize import measure
from edgetally.operators.normalize import require_region
from edgetally.schemas import DIMENSION_SCHEMA, REGION_ATTRIBUTES

JoinStrategy = Literal["auto", "broadcast", "shuffle"]


def derive_dimension(logs: DataFrame) -> DataFrame:
    """Return one row per region in ``logs``, with the tier and display name derived from its code."""
    code = F.col("edge_region")
    codes = require_region(logs).select(code).distinct()
    return codes.withColumns(
        {
            "region_tier": default_tier(code),
            "region_display_name": default_display_name(code),
        }
    )


def dedupe_dimension(dimension: DataFrame) -> DataFrame:
    """Keep one row per region code: the maximum by tier, then name, so that the result is deterministic."""
    return (
        require_region(dimension)
        .groupBy("edge_region")
        .agg(F.max(F.struct(*REGION_ATTRIBUTES.names)).alias("entry"))
        .select("edge_region", "entry.*")
    )


def dimension_conflicts(dimension: DataFrame) -> DataFrame:
    """Return the rows of ``dedupe_dimension`` with each code's entry count, variant count and conflict flag."""
    variants = require_region(dimension).groupBy(*DIMENSION_SCHEMA.names).count()
    return (
        variants.groupBy("edge_region")
        .agg(
            F.max(F.struct(*REGION_ATTRIBUTES.names)).alias("entry"),
            F.sum("count").alias("entry_count"),
            F.count("*").alias("variant_count"),
        )
        .select("edge_region", "entry.*", "entry_count", "variant_count")
        .withColumn("conflicting", F.col("variant_count") > 1)
    )


def complete_dimension(dimension: DataFrame, logs: DataFrame) -> DataFrame:
    """Upsert the regions in ``logs`` into a dimension, inserting missing codes and filling null attributes.

    Curated values are never overwritten. ``merge_action`` marks each code as inserted, updated or unchanged.
    """
    attributes = REGION_ATTRIBUTES.names
    curated = dedupe_dimension(dimension).select(
        "edge_region", F.struct(*attributes).alias("curated")
    )
    derived = derive_dimension(logs).select(
        "edge_region", F.struct(*attributes).alias("derived")
    )
    filled = F.struct(
        *[
            F.coalesce(f"curated.{name}", f"derived.{name}").alias(name)
            for name in attributes
        ]
    )
    merge_action = (
        F.when(F.col("curated").isNull(), "inserted")
        .when(F.col("curated") == F.col("filled"), "unchanged")
        .otherwise("updated")
    )
    return (
        curated.join(derived, "edge_region", "full")
        .withColumn("filled", filled)
        .select("edge_region", "filled.*", merge_action.alias("merge_action"))
    )


def enrich(
    measures: DataFrame, dimension: DataFrame | None, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Left-join each region's tier and display name onto ``measures``, preserving the row count.

    Unmatched regions, and all regions if there is no dimension, get nulls.
    The strategy never changes the result. ``auto`` leaves the choice to Spark, which uses runtime
    size statistics. ``broadcast`` measures the dimension and broadcasts it unless it is
    too large. ``shuffle`` always partitions both sides by region.
    """
    if dimension is None:
        return measures.withColumns(
            {
                field.name: F.lit(None).cast(field.dataType)
                for field in REGION_ATTRIBUTES
            }
        )
    lookup = dedupe_dimension(dimension)
    if strategy == "auto":
        joined = measures.join(lookup, "edge_region", "left")
    elif strategy == "broadcast":
        # The raw dimension's size is an upper bound for the deduplicated one, and needs no materialization.
        size = measure(dimension.select(*DIMENSION_SCHEMA.names))
        joined = make_lookup_joiner(measures, ["edge_region"], size, "left")(lookup)
    elif strategy == "shuffle":
        joined = measures.join(lookup.hint("merge"), "edge_region", "left")
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return joined.select(*measures.columns, *REGION_ATTRIBUTES.names)
