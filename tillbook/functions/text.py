"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Apply Unicode lowercasing and trim spaces, preserving tabs and non-breaking spaces."""
    return F.trim(F.lower(text))


def match_key(text: Column | str) -> Column:
    """Normalize text for matching. Blanks become null, since they are not valid keys."""
    return F.nullif(normalize_text(text), F.lit(""))
