"""Default attributes derived from the region code, for regions without curated dimension values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region codes containing this substring belong to the primary tier.
PRIMARY_REGION_MARKER = "us-"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def default_tier(code: Column) -> Column:
    """Return ``primary`` for a code that contains ``PRIMARY_REGION_MARKER``, else ``secondary``."""
    return F.when(code.contains(PRIMARY_REGION_MARKER), "primary").otherwise(
        "secondary"
    )


def default_display_name(code: Column) -> Column:
    """Convert a region code to title case, e.g. ``eu-delta-1a`` to ``Eu Delta 1A``.

    Every sequence of letters is capitalized, whereas ``initcap`` only splits words on spaces.
    """
    segments = F.regexp_extract_all(
        F.translate(code, "-", " "), F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0
    )
    return F.array_join(F.transform(segments, _capitalize), "")


def _capitalize(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))
