"""Infer route templates from request paths.

Pattern matching alone turns ``/vod/t29/720p/seg_00012.ts`` into ``/vod/t{n}/{n}p/seg_{n}.ts``. Slugs
such as the one in ``/site/gardening/p3.html`` cannot be detected that way. They become ``{*}`` when
the logs contain enough paths that differ only in that segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.uris import uri_path
from edgetally.operators.lookups import join_lookup, join_materialized_lookup
from edgetally.operators.materialize import checkpointed, materialize_to_parquet
from edgetally.operators.tally import (
    merge_partials,
    finalize_partials,
    aggregate_partials,
)
from edgetally.schemas import ROLLUP_SCHEMA

WILDCARD = "{*}"

# UUIDs, and long hex strings that contain at least one digit and one letter.
_UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_HEX_RUN = r"(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{8,}"
_IDENTIFIER = rf"(?i)(?<![0-9a-z])(?:{_UUID}|{_HEX_RUN})(?![0-9a-z])"
# A file extension. Its digits (m3u8, woff2) must not be masked.
_EXTENSION = r"\.[A-Za-z][A-Za-z0-9]{0,5}\z"
# A number, excluding API versions such as /v2/ or /v1.4/ and percent-encoded bytes such as %C3.
_NUMBER = r"(?<![\d%])(?<!%[A-Fa-f])(?<!/v)(?<!/v\d\.)\d+|(?<=/v)\d{3,}"


def path_shape(path: Column) -> Column:
    """Replace identifiers in a path with ``{id}`` and numbers with ``{n}``."""
    stem = F.regexp_replace(path, _EXTENSION, "")
    masked = F.regexp_replace(
        F.regexp_replace(stem, _IDENTIFIER, "{id}"), _NUMBER, "{n}"
    )
    return F.concat(masked, F.regexp_extract(path, _EXTENSION, 0))


def learn_templates(shapes: DataFrame, min_variants: int = 12) -> DataFrame:
    """Map each distinct ``shape`` to its ``template``.

    A segment becomes a wildcard if at least ``min_variants`` shapes differ only in that segment. Two are
    enough under a path prefix that is already followed by a wildcard. Each new wildcard can make more
    shapes match, so the process repeats until convergence.
    """
    mapping = materialize_to_parquet(
        shapes.select("shape")
        .dropna()
        .distinct()
        .withColumn("template", F.col("shape"))
    )
    while not (
        wildcard_contexts := checkpointed(
            _find_wildcard_contexts(mapping, min_variants)
        )
    ).isEmpty():
        best_position = F.max(
            F.when(F.col("variants").isNotNull(), F.struct("variants", "position"))
        )["position"]
        mapping = materialize_to_parquet(
            join_materialized_lookup(
                _segment_contexts(mapping), wildcard_contexts, ["context"], "left"
            )
            .groupBy("shape", "template")
            .agg(best_position.alias("position"))
            .select(
                "shape",
                _mask_segment(F.col("template"), F.col("position")).alias("template"),
            )
        )
    return mapping


def uri_template_health(requests: DataFrame, min_variants: int = 12) -> DataFrame:
    """Compute the rollup metrics per inferred template. Requests without a URI have a null template."""
    partials = checkpointed(
        aggregate_partials(requests, [path_shape(uri_path("uri")).alias("shape")])
    )
    templated = join_lookup(
        partials, learn_templates(partials, min_variants), ["shape"], "left"
    )
    return finalize_partials(
        merge_partials(templated, ["template"]), ["template"]
    ).select("template", *ROLLUP_SCHEMA.names[2:])


def _find_wildcard_contexts(mapping: DataFrame, min_variants: int) -> DataFrame:
    """Return each ``context`` whose segment should become a wildcard, with its number of ``variants``."""
    position = F.col("position")
    variants = F.col("variants")
    # Clients request arbitrary top-level paths, so a wildcard there only lowers the threshold for its own context.
    prefix_hash = F.when(
        position > 1, F.xxhash64(F.slice(F.split("template", "/"), 1, position))
    )
    segments = _segment_contexts(mapping.select("template").distinct())
    segments = segments.withColumn("folder", F.coalesce(prefix_hash, "context"))
    thresholds = (
        segments.filter(F.col("segment") == WILDCARD)
        .select("folder", F.lit(2).alias("enough"))
        .distinct()
    )
    return (
        segments.groupBy("folder", "context")
        .agg(F.count("*").alias("variants"))
        .filter(variants > 1)
        .transform(join_lookup, thresholds, ["folder"], "left")
        .filter(variants >= F.coalesce("enough", F.lit(min_variants)))
        .select("context", variants)
    )


def _segment_contexts(templates: DataFrame) -> DataFrame:
    """Return one row per segment with its ``context``: a hash of its position and the rest of the template."""
    segments = templates.select(
        "*", F.posexplode(F.split("template", "/")).alias("position", "segment")
    )
    return segments.withColumn(
        "context",
        F.xxhash64("position", _mask_segment(F.col("template"), F.col("position"))),
    )


def _mask_segment(template: Column, position: Column) -> Column:
    """Replace the segment at ``position`` with a wildcard. A null position leaves the template unchanged."""
    segments = F.split(template, "/")
    return F.array_join(
        F.transform(
            segments, lambda seg, i: F.when(i == position, WILDCARD).otherwise(seg)
        ),
        "/",
    )
