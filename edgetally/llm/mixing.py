"""Mix possibly overlapping sources to target weights while minimizing repetition.

Documents are aggregated by source membership pattern, and ``source_flow`` allocates a word quota to each
pattern. A quota is filled by full passes over the pattern's documents plus one partial pass, which samples
them in seeded hash (``draw``) order. Finding that pass's cutoff needs no sort, and no text is shuffled.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.arrays import find_run_offsets
from edgetally.llm.quotas import validate_convex_costs
from edgetally.llm.source_flow import Weights, compute_routes, with_targets
from edgetally.llm.tasks import Batches, align_batches_to_groups, sanitize_text
from edgetally.llm.words import WORD_PATTERN
from edgetally.operators.lookups import join_materialized_lookup
from edgetally.operators.materialize import materialize_to_parquet
from edgetally.operators.ordered import select_row_at_rank, with_prefix_sums

_SAMPLING_KEYS = ["pattern", "draw"]
_SAMPLE_HASH_BITS = 60
_BITS_PER_STEP = 10

# Approximate number of documents past the cutoff that are considered for topping up the partial pass.
_TOP_UP_CANDIDATES = 256


class Mixture(NamedTuple):
    """A sampling plan for a data mixture.

    ``sources`` lists each ``source`` with its ``source_size``, ``target`` and ``routed`` word count, which is
    below target only if overlapping sources cannot all be satisfied. ``routes`` breaks down the routed
    words by membership ``pattern``.
    """

    sources: DataFrame
    routes: DataFrame
    measured: DataFrame
    keys: Sequence[Column]
    passes: DataFrame
    top_ups: DataFrame

    @property
    def cost(self) -> float:
        """The total cost of all passes. Triggers a Spark job."""
        return self.passes.agg(F.zeroifnull(F.sum("cost"))).first()[0]

    def selection(self) -> DataFrame:
        """Return each planned row's ``doc_id``, ``sources``, ``size``, number of ``copies`` and words ``taken``."""
        copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
        return self._with_copies(self.measured).select(
            "doc_id",
            F.from_json("pattern", "array<string>").alias("sources"),
            "size",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated the planned number of times."""
        rows = docs.filter(sanitize_text().rlike(WORD_PATTERN)).select(
            F.struct("*").alias("row"), *self.keys
        )
        repeated = self._with_copies(rows).select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
        return repeated.select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        with_passes = join_materialized_lookup(rows, self.passes, ["pattern"])
        with_top_ups = join_materialized_lookup(
            with_passes, self.top_ups, _SAMPLING_KEYS, "left"
        ).withColumn("equals_before", F.lit(0))
        # Number rows that share a hash when only some of them are needed. They are duplicates, so order is irrelevant.
        is_partial_group = (F.col("topped_up") < F.col("equals")).eqNullSafe(True)
        if not self.top_ups.filter(is_partial_group).isEmpty():
            duplicates = with_top_ups.filter(is_partial_group).drop("equals_before")
            duplicates = materialize_to_parquet(
                duplicates.withColumns(
                    {"origin": F.spark_partition_id(), "equals": F.lit(1)}
                )
            )
            numbered = with_prefix_sums(
                duplicates, _SAMPLING_KEYS, ["origin"], ["origin"], ["equals"]
            )
            with_top_ups = with_top_ups.filter(~is_partial_group).union(
                numbered.select(with_top_ups.columns)
            )
        is_sampled = (F.col("draw") < F.col("cutoff")) | (
            F.col("equals_before") < F.zeroifnull("topped_up")
        )
        return with_top_ups.withColumn(
            "copies", (F.col("whole_passes") + is_sampled.cast("int")).cast("int")
        )


def plan_mixture(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    budget_share: float = 1.0,
    pass_costs: Sequence[float] = (1, 3, 5),
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the total words in ``text``, given each row's array of ``sources``.

    ``weights`` maps sources to weights, or is an expression over ``source``, ``source_size`` and ``position``
    (the source's zero-based index in code point order, nulls last). ``pass_costs`` gives the cost of a
    word's first, second and later uses, and each document is sampled at most ``len(pass_costs)`` times.
    Targets are therefore capped at that multiple of the source size, and the excess goes to other sources.
    Documents are never split, and the result is deterministic for a given seed, regardless of partitioning.

    Null is a valid source. Rows with no words, no sources or no weighted source are never sampled. Duplicate
    rows are each counted, and their copy counts may differ by one. The number of sources is unlimited, but
    sources that overlap each other may form at most ``max_patterns`` membership patterns.
    """
    validate_convex_costs(pass_costs)
    memberships = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    keys = [F.to_json(memberships).alias("pattern"), sample_hash.alias("draw")]
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize_to_parquet(
        docs.select("doc_id", *keys, word_count.alias("size"))
    )

    totals = F.sum("size").alias("words"), F.approx_count_distinct("draw").alias(
        "draws"
    )
    patterns = materialize_to_parquet(doc_sizes.groupBy("pattern").agg(*totals))
    pattern_sources = patterns.select(
        "words", F.explode(F.from_json("pattern", "array<string>")).alias("source")
    )
    source_sizes = pattern_sources.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    budget = budget_share * patterns.agg(F.zeroifnull(F.sum("words"))).first()[0]
    targets = with_targets(source_sizes, weights, budget, len(pass_costs))
    routes = compute_routes(patterns, targets, pass_costs, max_patterns)

    passes = _with_cutoffs(doc_sizes, _compute_passes(patterns, routes, pass_costs))
    routed_totals = routes.groupBy("position").agg(F.sum("routed").alias("routed"))
    summary = (
        targets.join(routed_totals, "position", "left")
        .fillna(0)
        .select("source", "source_size", "target", "routed")
    )
    named_routes = join_materialized_lookup(routes, targets, ["position"]).select(
        "pattern", "source", "routed"
    )
    return Mixture(
        summary,
        named_routes,
        doc_sizes,
        keys,
        passes,
        materialize_to_parquet(_select_top_ups(doc_sizes, passes)),
    )


def _compute_passes(
    patterns: DataFrame, routes: DataFrame, costs: Sequence[float]
) -> DataFrame:
    """Split each pattern's word quota into ``whole_passes`` and a remainder (``rest``), and compute its ``cost``."""
    quota = F.zeroifnull("given")
    pass_size = F.greatest("words", F.lit(1))
    words_by_pass = [
        F.greatest(F.least(quota - i * pass_size, pass_size), F.lit(0))
        for i in range(len(costs))
    ]
    return patterns.join(
        routes.groupBy("pattern").agg(F.sum("routed").alias("given")), "pattern", "left"
    ).select(
        "pattern",
        "draws",
        F.call_function("div", quota, pass_size).alias("whole_passes"),
        (quota % pass_size).alias("rest"),
        sum(
            (cost * num_words for cost, num_words in zip(costs, words_by_pass)),
            F.lit(0.0),
        ).alias("cost"),
    )


def _with_cutoffs(doc_sizes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add each pattern's hash ``cutoff`` and the ``gap`` by which the documents below it fall short of ``rest`` words.

    Uses radix selection: each step sums sizes by ten more hash bits, within the bucket where ``rest`` is reached,
    until that bucket holds few documents. No task has to sort a pattern's documents, however many there are.
    """
    cutoff_buckets = patterns.filter(F.col("rest") > 0).select(
        "pattern", F.lit(0).alias("prefix"), F.col("rest").alias("rank")
    )
    for remaining_bits in range(
        _SAMPLE_HASH_BITS - _BITS_PER_STEP, -1, -_BITS_PER_STEP
    ):
        rows = doc_sizes.withColumn(
            "prefix", F.shiftright("draw", remaining_bits + _BITS_PER_STEP)
        )
        buckets = (
            join_materialized_lookup(
                rows,
                cutoff_buckets.select("pattern", "prefix", "rank"),
                ["pattern", "prefix"],
            )
            .groupBy(
                "pattern", "rank", F.shiftright("draw", remaining_bits).alias("prefix")
            )
            .agg(F.sum("size").alias("count"), F.count("*").alias("documents"))
        )
        cutoff_buckets = materialize_to_parquet(
            select_row_at_rank(buckets, ["pattern"], "prefix")
        )
        if cutoff_buckets.filter(
            F.col("documents") > _TOP_UP_CANDIDATES // 2
        ).isEmpty():
            break
    cutoffs = cutoff_buckets.select(
        "pattern",
        F.shiftleft("prefix", remaining_bits).alias("cutoff"),
        F.col("rank").alias("gap"),
    )
    return materialize_to_parquet(
        patterns.join(cutoffs, "pattern", "left").fillna(0).drop("rest")
    )


def _select_top_ups(doc_sizes: DataFrame, passes: DataFrame) -> DataFrame:
    """Select hashes at or above the cutoff to fill each pattern's gap, sampling ``topped_up`` of their ``equals`` rows.

    Hashes are uniformly distributed, so the range that holds the next few candidates is known in advance.
    """
    in_candidate_range = (F.col("draw") - F.col("cutoff")).between(
        0, 2.0**_SAMPLE_HASH_BITS * _TOP_UP_CANDIDATES / F.col("draws")
    )
    candidates = (
        join_materialized_lookup(doc_sizes, passes, ["pattern"])
        .filter(in_candidate_range & F.col("size").between(1, 2 * F.col("gap")))
        .groupBy(*_SAMPLING_KEYS, "gap")
        .agg(F.max("size").alias("size"), F.count("*").alias("equals"))
    )
    sorted_candidates = candidates.repartition("pattern").sortWithinPartitions(
        *_SAMPLING_KEYS
    )
    return sorted_candidates.mapInArrow(
        _fill_quota_gaps, "pattern string, draw long, equals long, topped_up long"
    )


def _fill_quota_gaps(batches: Batches) -> Batches:
    for candidates in align_batches_to_groups(batches, "pattern"):
        gaps, sizes, duplicate_counts = (
            candidates[name].to_numpy().tolist() for name in ("gap", "size", "equals")
        )
        selected_counts = []
        for start, stop in pairwise(
            find_run_offsets(np.asarray(candidates["pattern"])).tolist()
        ):
            selected_counts += _fill_quota_gap(
                gaps[start], sizes[start:stop], duplicate_counts[start:stop]
            )
        yield candidates.select([*_SAMPLING_KEYS, "equals"]).append_column(
            "topped_up", pa.array(selected_counts)
        ).filter(np.array(selected_counts) > 0)


def _fill_quota_gap(gap: int, sizes: Sequence[int], equals: Sequence[int]) -> list[int]:
    """Greedily select documents that fit the gap, then add the smallest skipped one if that gets closer to the target."""
    selected_counts, skipped = [], []
    for i, (size, available) in enumerate(zip(sizes, equals)):
        selected_counts.append(min(available, gap // size))
        gap -= size * selected_counts[i]
        if selected_counts[i] < available:
            skipped.append((size, i))
    if skipped and min(skipped)[0] < 2 * gap:
        selected_counts[min(skipped)[1]] += 1
    return selected_counts
