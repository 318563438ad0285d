"""Group near duplicates into the connected components of their similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.graphs import connected_components
from edgetally.operators.lookups import join_lookup
from edgetally.operators.materialize import materialize_to_parquet


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return the smallest index in each node's component.

    Emitting roots instead of edges lets a task shuffle one row per node, regardless of component density.
    """
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_linked``, ``component`` and ``component_id`` columns for each ``node``.

    ``component`` is the connected component's representative node and ``component_id`` is its smallest ``first_id``.
    ``nodes`` is read twice, so it should be materialized.
    """
    linked_nodes = materialize_to_parquet(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_lookup(linked_nodes.drop("first_id"), component_ids, ["component"])
    return nodes.join(labels, "node", "left").withColumns(
        {
            "is_linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
