"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgetally.plans import cleaning, models, monitoring, rollups, stored, traffic
from edgetally.sources.warehouse import Warehouse

Plan = Callable[[SparkSession, Warehouse], DataFrame]

PLANS: dict[str, Plan] = {
    name: member
    for module in (cleaning, rollups, stored, monitoring, traffic, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
