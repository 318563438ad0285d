"""Allocate words from overlapping sources to per-source quotas using minimum-cost flow.

The network has one node per source and one per membership pattern (the set of sources a document
belongs to). Each pass over a pattern's documents is an edge into that pattern, with their total size as
its capacity and a per-word cost that rises with each pass. Edges from a pattern to its sources have
zero cost and unlimited capacity, and each source has a demand equal to its quota.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

Source = Hashable
Pattern = tuple[Source, ...]


class Routing(NamedTuple):
    """The number of words allocated to each source from each pattern, and the total cost of all passes."""

    drawn: dict[Source, dict[Pattern, int]]
    cost: float


def validate_convex_costs(costs: Sequence[float]) -> None:
    """Raise ``ValueError`` unless the per-pass costs are non-decreasing."""
    if any(later < earlier for earlier, later in pairwise(costs)):
        raise ValueError("a later pass must not cost less than an earlier one")


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], costs: Sequence[float]
) -> Routing:
    """Return a minimum-cost maximum flow, computed by successive shortest paths.

    Only the first edge of a path has a cost, so the shortest path starts with the cheapest pass that has
    residual capacity and can still reach an unmet quota. ``costs`` must be non-decreasing, so that the
    cost of repetition is convex.
    """
    validate_convex_costs(costs)
    flow = defaultdict(dict)
    remaining_quotas = dict(quotas)
    total_cost = 0.0
    # Once a source cannot reach an unmet quota it never will, so later searches skip it.
    exhausted: set[Source] = set()
    for cost in costs:
        for pattern, capacity in sizes.items():
            while capacity and (
                path := _find_augmenting_path(
                    pattern, flow, remaining_quotas, exhausted
                )
            ):
                reverse_edges = [
                    (source, edge_pattern)
                    for (_, source), (edge_pattern, _) in pairwise(path)
                ]
                bottleneck = min(
                    capacity,
                    remaining_quotas[path[-1][1]],
                    *[
                        flow[source][edge_pattern]
                        for source, edge_pattern in reverse_edges
                    ],
                )
                for edge_pattern, source in path:
                    flow[source][edge_pattern] = (
                        flow[source].get(edge_pattern, 0) + bottleneck
                    )
                for source, edge_pattern in reverse_edges:
                    flow[source][edge_pattern] -= bottleneck
                remaining_quotas[path[-1][1]] -= bottleneck
                capacity = capacity - bottleneck
                total_cost = total_cost + cost * bottleneck
    return Routing(dict(flow), total_cost)


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    remaining_quotas: Mapping[Source, int],
    exhausted: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Search breadth-first for a path from ``start`` to an unmet quota, and return its edges or an empty list.

    The path can pass through a saturated source by rerouting some of its flow to another source of the
    same pattern.
    """
    paths, queue = {}, deque([([], [start])])
    while queue:
        path, patterns = queue.popleft()
        for pattern in patterns:
            for source in pattern:
                if source not in paths and source not in exhausted:
                    paths[source] = [*path, (pattern, source)]
                    if remaining_quotas[source]:
                        return paths[source]
                    queue.append(
                        (paths[source], filter(flow[source].get, flow[source]))
                    )
    exhausted.update(paths)
    return []
