"""Incremental updates for small aggregate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.store import Version


def merge_totals(
    version: Version, name: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals, if any, plus `deltas`, summing each non-key column by `keys`."""
    sums = (
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in deltas.drop(*keys).dtypes
    )
    return version.read(name, like=deltas).unionByName(deltas).groupBy(*keys).agg(*sums)
