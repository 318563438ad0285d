"""Request URI parsing. Values are not URL-decoded, because caches compare raw URIs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def uri_path(uri: Column | str) -> Column:
    """Return the URI without its query string."""
    return F.substring_index(uri, "?", 1)


def file_type(path: Column) -> Column:
    """Return the lowercase file extension of a path, or null if it has none."""
    return F.lower(
        F.substr(F.regexp_substr(path, F.lit(r"\.[A-Za-z0-9]+\z")), F.lit(2))
    )


def query_parameter(uri: Column | str, name: str) -> Column:
    """Return the first value of a query parameter, or an empty string if it is absent."""
    return F.regexp_extract(uri, rf"(?s)^[^?]*\?(?:.*?&)??{re.escape(name)}=([^&]*)", 1)
