"""Analytics on the HTTP access logs of edge caches, built on Spark DataFrames."""

from edgetally.functions.requests import RequestRules
from edgetally.jobs.daily import DailyJob
from edgetally.operators.normalize import normalize, with_valid_time
from edgetally.operators.regions import enrich
from edgetally.operators.rollup import region_day_rollup
from edgetally.settings import JobSettings, load_settings
from edgetally.sources.logs import read_logs
from edgetally.sources.rollup_table import TableLayout

__version__ = "0.1.0"

__all__ = [
    "DailyJob",
    "JobSettings",
    "RequestRules",
    "TableLayout",
    "enrich",
    "load_settings",
    "normalize",
    "read_logs",
    "region_day_rollup",
    "with_valid_time",
]
