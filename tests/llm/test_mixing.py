"""Test the min-cost flow solver against brute force, and source mixtures against their targets."""

import json
import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgetally.llm import mixing
from edgetally.llm.mixing import plan_mixture
from edgetally.llm.quotas import solve_min_cost_flow
from edgetally.llm.source_flow import with_targets
from edgetally.session import session_settings
from tests.comparison import assert_rows, rows
from tests.llm.corpus import make_edge_case_rows, table, tokenize

SCHEMA = "doc_id long, text string, tags array<string>"
PATTERNS = [pattern for length in (1, 2, 3) for pattern in combinations("abc", length)]
COSTS = (1, 3, 5)


def brute_force_optimum(sizes: dict, quotas: dict) -> tuple[int, int]:
    """Return the maximum flow and its negated minimum cost by enumerating all per-pattern allocations.

    By Hall's theorem, an allocation is feasible if no subset of patterns exceeds its sources' combined quotas.
    """
    subsets = [
        subset
        for length in range(1, len(sizes) + 1)
        for subset in combinations(sizes, length)
    ]
    capacity = {
        subset: sum(quotas[source] for source in set().union(*subset))
        for subset in subsets
    }
    candidates = []
    for amounts in product(*[range(len(COSTS) * size + 1) for size in sizes.values()]):
        allocation = dict(zip(sizes, amounts))
        if all(
            sum(map(allocation.get, subset)) <= capacity[subset] for subset in subsets
        ):
            cost = sum(
                COSTS[i // sizes[pattern]]
                for pattern in sizes
                for i in range(allocation[pattern])
            )
            candidates.append((sum(amounts), -cost))
    return max(candidates)


def make_tagged_documents(counts: dict[tuple, int]) -> list[tuple]:
    rng = random.Random(1)
    patterns = [
        list(pattern) for pattern, count in counts.items() for _ in range(count)
    ]
    return [
        (doc_id, "w " * rng.randrange(1, 60), tags)
        for doc_id, tags in enumerate(patterns)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 2), max_size=4),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 7))),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    solution = solve_min_cost_flow(sizes, quotas, COSTS)
    words_by_source = {
        source: sum(allocation.values())
        for source, allocation in solution.drawn.items()
    }
    assert (sum(words_by_source.values()), -solution.cost) == brute_force_optimum(
        sizes, quotas
    )
    assert all(
        word_count <= quotas[source] for source, word_count in words_by_source.items()
    )
    for source, allocation in solution.drawn.items():
        assert all(
            source in pattern and word_count >= 0
            for pattern, word_count in allocation.items()
        )


def test_rejects_non_convex_costs():
    with pytest.raises(ValueError, match="later pass"):
        solve_min_cost_flow({}, {}, (2, 1))


def test_excess_over_cap_is_redistributed_iteratively(spark):
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    caps = {"a": 10, "b": 30, "c": 900, None: 900, "unweighted": 50}
    sources_df = table(spark, caps.items(), "source string, source_size long")

    def compute_targets(budget: int) -> dict:
        return dict(
            rows(
                with_targets(sources_df, weights, budget, most_passes=1),
                "source",
                "target",
            )
        )

    assert compute_targets(100) == {
        "a": 10,
        "b": 30,
        "c": 30,
        None: 30,
        "unweighted": 0,
    }
    assert compute_targets(10**6) == {**caps, "unweighted": 0}


def test_disjoint_sources_are_indexed_by_code_point_and_exempt_from_pattern_limit(
    spark,
):
    names = [
        *sorted([*map(str, range(300)), "", '"', "null", "Z", "a\x00", "\uffff", "😀"]),
        None,
    ]
    docs_df = table(
        spark, [(doc_id, "w", [name]) for doc_id, name in enumerate(names)], SCHEMA
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        mixture = plan_mixture(
            docs_df, F.col("tags"), F.col("position") % 2, max_patterns=1
        )
    assert_rows(
        mixture.selection().select("doc_id", "copies"),
        [(n, 2 * (n % 2)) for n in range(len(names))],
    )


def test_solving_connected_components_separately_matches_global_optimum(spark):
    rng = random.Random(3)
    component_patterns = [
        tuple(f"{name}{i}" for name in pattern)
        for i in range(40)
        for pattern in PATTERNS
    ]
    data = make_tagged_documents(
        {pattern: rng.randrange(3) for pattern in component_patterns}
    )
    mixture = plan_mixture(
        table(spark, data, SCHEMA),
        F.col("tags"),
        1 + F.col("position") % 7,
        budget_share=2,
    )
    sizes, allocation = Counter(), Counter()
    for _, text, tags in data:
        sizes[tuple(tags)] += len(text.split())
    for pattern, source, word_count in rows(mixture.routes):
        assert source in json.loads(pattern)
        allocation[tuple(json.loads(pattern))] += word_count
    quotas = {
        source: round(target)
        for source, target in rows(mixture.sources, "source", "target")
    }
    optimum = solve_min_cost_flow(sizes, quotas, COSTS)
    assert (allocation.total(), mixture.cost) == (
        sum(sum(flows.values()) for flows in optimum.drawn.values()),
        optimum.cost,
    )
    assert all(
        word_count <= len(COSTS) * sizes[pattern]
        for pattern, word_count in allocation.items()
    )


@pytest.mark.parametrize("bits_per_step", [10, 1])
def test_sources_reach_targets_with_even_repetition(spark, monkeypatch, bits_per_step):
    monkeypatch.setattr(mixing, "_BITS_PER_STEP", bits_per_step)
    docs_df = table(
        spark,
        make_tagged_documents(
            {("hot",): 1500, ("mid",): 500, ("tiny",): 20, (None,): 300}
        ),
        SCHEMA,
    )
    mixture = plan_mixture(
        docs_df, F.col("tags"), {"hot": 1, "mid": 2, "tiny": 5, None: 1}
    )
    selection = rows(mixture.selection())
    for source, size, target, routed in rows(mixture.sources):
        source_rows = [row for row in selection if row[1] == [source]]
        assert (
            sum(row[2] for row in source_rows) == size
            and routed == round(target) <= 3 * size
        )
        assert abs(sum(row[4] for row in source_rows) - target) <= 2
        assert {row[3] for row in source_rows} <= {
            routed // size,
            min(routed // size + 1, 3),
        }
    assert Counter(row[0] for row in rows(mixture.apply(docs_df))) == Counter(
        {row[0]: row[3] for row in selection}
    )


def test_shared_documents_are_allocated_to_avoid_repetition(spark):
    memberships = [["a"]] * 30 + [["b", "a", "b"]] * 20 + [["b"]] * 10
    data = [(doc_id, "w " * 10, tags) for doc_id, tags in enumerate(memberships)]
    mixture = plan_mixture(table(spark, data, SCHEMA), F.col("tags"), {"a": 1, "b": 1})
    assert_rows(mixture.sources, [("a", 500, 300.0, 300), ("b", 300, 300.0, 300)])
    assert set(rows(mixture.selection(), "copies")) == {(1,)} and mixture.cost == 600


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_doc_ids(num_partitions: int, seed: int) -> set:
        docs_df = table(
            spark, make_tagged_documents({("a",): 300}), SCHEMA, num_partitions
        )
        return set(
            rows(
                plan_mixture(docs_df, F.col("tags"), {"a": 1}, 0.5, seed=seed).apply(
                    docs_df
                ),
                "doc_id",
            )
        )

    assert (
        sample_doc_ids(1, seed=0)
        == sample_doc_ids(5, seed=0)
        != sample_doc_ids(5, seed=1)
    )


def test_edge_case_rows_are_sampled_only_with_words_and_weighted_source(spark):
    data = [
        *[(*row, ["a"]) for row in make_edge_case_rows()],
        (1, "x", None),
        (2, "x", []),
        (3, "x", ["unweighted"]),
    ]
    docs_df = table(spark, data, SCHEMA)
    mixture = plan_mixture(docs_df, F.col("tags"), {"a": 1}, budget_share=9)
    copies = [3 * bool(tokenize(text) and tags == ["a"]) for _, text, tags in data]
    expected = [
        (row[0], len(tokenize(row[1])), count) for row, count in zip(data, copies)
    ]
    assert_rows(mixture.selection().select("doc_id", "size", "copies"), expected)
    assert mixture.apply(docs_df).dtypes == docs_df.dtypes and mixture.apply(
        docs_df
    ).count() == sum(copies)


def test_target_is_met_with_duplicate_rows(spark):
    docs_df = table(
        spark,
        [(None, "the same row", ["a"])] * 1000 + [(1, "one other row", ["a"])],
        SCHEMA,
    )
    mixture = plan_mixture(docs_df, F.col("tags"), {"a": 1}, budget_share=1.3)
    assert Counter(rows(mixture.selection(), "copies")) == {(1,): 701, (2,): 300}
    assert mixture.apply(docs_df).count() == 1301


def test_empty_input_returns_empty_mixture(spark):
    docs_df = table(spark, [], SCHEMA)
    mixture = plan_mixture(docs_df, F.col("tags"), {"a": 1})
    assert (
        mixture.selection().isEmpty()
        and mixture.sources.isEmpty()
        and mixture.apply(docs_df).isEmpty()
    )


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2"):
        plan_mixture(
            table(spark, make_tagged_documents(dict.fromkeys(PATTERNS, 1)), SCHEMA),
            F.col("tags"),
            {},
            max_patterns=2,
        )
