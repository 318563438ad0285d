"""Helpers to avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(
    expression: Column, transform: Callable[[Column], Column] | None = None
) -> Column:
    """Wrap an expression so that neither a downstream filter nor ``transform`` re-evaluates it.

    Predicate pushdown inlines a projected expression into the filter, which doubles the cost of
    parsing. Spark does not push down filters on a generator's output.
    """
    singleton_array = F.array(expression)
    return F.explode(
        F.transform(singleton_array, transform) if transform else singleton_array
    )
