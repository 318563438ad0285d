"""Request classification (cache hit, error, success) and client subnet extraction."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cache statuses for requests served from the edge without contacting the origin.
DEFAULT_HIT_VALUES = ("HIT", "TCP_HIT", "TCP_MEM_HIT")
# The lowest HTTP status code that counts as an error.
DEFAULT_ERROR_THRESHOLD = 400

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^(?:{_OCTET}\.){{3}}{_OCTET}\z"


@dataclass(frozen=True)
class RequestRules:
    """Error and cache hit classification rules, which vary by cache vendor and team."""

    error_threshold: int = DEFAULT_ERROR_THRESHOLD
    hit_values: tuple[str, ...] = DEFAULT_HIT_VALUES


DEFAULT_RULES = RequestRules()


def is_cache_hit(
    cache_status: Column, hit_values: Iterable[str] = DEFAULT_HIT_VALUES
) -> Column:
    """Test for a full match against ``hit_values``, ignoring case and spaces around the status."""
    normalized_values = sorted({value.upper() for value in hit_values})
    return F.coalesce(
        F.upper(F.trim(cache_status)).isin(normalized_values), F.lit(False)
    )


def is_error(status: Column, threshold: int = DEFAULT_ERROR_THRESHOLD) -> Column:
    """Test for a status at or above ``threshold``. A null status is not an error."""
    return F.coalesce(status >= threshold, F.lit(False))


def is_success(status: Column) -> Column:
    """Test for a 2xx or 3xx status. A null or invalid status is not a success."""
    return F.coalesce(status.between(200, 399), F.lit(False))


def is_non_empty(text: Column) -> Column:
    """Test for a string that is neither null nor empty."""
    return text.isNotNull() & (text != "")


def ipv4_network(client_ip: Column) -> Column:
    """Return the /24 subnet of a dotted-decimal IPv4 address, or null for any other input."""
    return F.when(
        client_ip.rlike(_IPV4),
        F.concat(F.substring_index(client_ip, ".", 3), F.lit(".0/24")),
    )
