"""Brute-force reference implementations of algorithms that plain SQL cannot express."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from statistics import fmean


def nearest_rank(sorted_values: Sequence[float], quantile: Fraction) -> float:
    """Return the value at rank ``ceil(quantile * n)``."""
    return sorted_values[
        min(max(math.ceil(quantile * len(sorted_values)), 1), len(sorted_values)) - 1
    ]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(
    weights: Mapping[tuple[str, str], int], iterations: int = 10
) -> list[tuple[str, int, int, float]]:
    """Return each node with its incoming weight, outgoing weight and PageRank score."""
    nodes = {node for edge in weights for node in edge}
    incoming, outgoing = Counter(), Counter()
    for (source, target), weight in weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not outgoing[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / outgoing[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, incoming[node], outgoing[node], scores[node]) for node in nodes]


def region_effects(
    requests: Sequence[tuple[str, bool, str, int]], iterations: int = 10
) -> list[tuple]:
    """Backfit (path, hit, region, latency) rows and return each region's count, raw factor and adjusted factor."""
    global_mean = fmean(math.log1p(row[3]) for row in requests)
    centered_values = [math.log1p(row[3]) - global_mean for row in requests]
    effects = [defaultdict(float) for _ in range(3)]
    for factor in [0, 1, 2] * iterations:
        residuals = defaultdict(list)
        for row, value in zip(requests, centered_values):
            residuals[row[factor]].append(
                value
                - sum(effects[other][row[other]] for other in {0, 1, 2} - {factor})
            )
        effects[factor] = {
            level: fmean(level_residuals)
            for level, level_residuals in residuals.items()
        }
    by_region = defaultdict(list)
    for row, value in zip(requests, centered_values):
        by_region[row[2]].append(value)
    return [
        (region, len(values), math.exp(fmean(values)), math.exp(effects[2][region]))
        for region, values in by_region.items()
    ]


def steady_periods(
    points: Sequence[tuple], min_points: int, min_shift: float = 0.3
) -> list[tuple]:
    """Apply binary segmentation to (hour, level) points and return each segment's start, end, count and level."""
    levels = [level for _, level in points]

    def squared_error(segment: Sequence[float]) -> float:
        mean = fmean(segment)
        return sum((level - mean) ** 2 for level in segment)

    splits = range(min_points, len(points) - min_points + 1)
    split = min(
        splits,
        key=lambda i: round(squared_error(levels[:i]) + squared_error(levels[i:]), 9),
        default=None,
    )
    if split is None or abs(fmean(levels[:split]) - fmean(levels[split:])) < min_shift:
        return [(points[0][0], points[-1][0], len(points), math.expm1(fmean(levels)))]
    return steady_periods(points[:split], min_points, min_shift) + steady_periods(
        points[split:], min_points, min_shift
    )
