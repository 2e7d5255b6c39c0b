"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128

# Cells per unit of the natural logarithm, so that all bigints fall into fewer than 23,000 cells.
LOG_CELLS = 256

# Each refinement pass splits the current key ranges into about this many cells.
FINER_CELLS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join_condition(
    left: str, right: str, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition between two aliased tables."""
    return [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys]


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key. As in `groupBy`, null is a valid key.

    This replaces a window over the key, which would send all rows of a hot key to one task.
    Adaptive execution splits a skewed key across tasks, but only if both sides of the join come
    directly from a shuffle. A plain join would reuse the aggregate's partitioning and prevent that;
    a null-safe join forces a new shuffle. Spark broadcasts the aggregate if it is small enough.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in `other_df`. Handles skew on either side."""
    return join_aggregate(df, other_df.select(key).distinct(), [key], "left_semi")


def filter_by_key_bounds(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is between the minimum and maximum key in `other_df`.

    This does not change which rows match in a join. The bounds are pushed down to the scan, so
    when ids are assigned chronologically, most files of a long history are skipped.
    """
    min_key, max_key = (
        other_df.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max)
    )
    return df.where(F.col(key).between(min_key, max_key))


def covering_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate on an integer `key` that matches all rows of `df` and few others.

    Unlike `filter_by_key_bounds`, it uses up to `MAX_RANGES` ranges, so an outlier key costs only
    the Parquet pages around it. The ranges come from the finest grid on which the keys occupy at
    most that many cells.
    """
    key_ranges, has_null = _key_ranges(df, key)
    shift = _min_grid_shift(key_ranges)

    merged_ranges = []
    for lower, upper in key_ranges:
        if merged_ranges and (lower >> shift) - (merged_ranges[-1][1] >> shift) <= 1:
            lower = merged_ranges.pop()[0]
        merged_ranges.append((lower, upper))
    conditions = [
        f"`{key}` BETWEEN {lower} AND {upper}" for lower, upper in merged_ranges
    ]
    conditions += [f"`{key}` IS NULL"] if has_null else []
    return F.expr(" OR ".join(conditions) or "false")


def with_parent_exists_flag(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if the row's `key` matches a primary key in `parent_df`."""
    parent_keys = parent_df.select(key, F.lit(True).alias(flag_col))
    return df.join(parent_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _key_ranges(df: DataFrame, key: str) -> tuple[list[tuple[int, int]], bool]:
    """Return the sorted (min, max) key ranges of non-empty cells, and whether any key is null.

    The initial cells are logarithmic, which bounds their number for any key distribution.
    One pass is enough for sequential ids. Only wide, sparse ranges need another.
    """
    value = F.col(key).cast("bigint")
    cell = F.floor(F.signum(value) * F.log1p(F.abs(value.cast("double"))) * LOG_CELLS)
    while True:
        cell_stats = (
            df.groupBy(cell).agg(F.min(key), F.max(key), F.count(key)).collect()
        )
        ranges = sorted(
            (lower, upper) for _, lower, upper, key_count in cell_stats if key_count
        )
        widths = [upper - lower for lower, upper in ranges]
        is_dense = sum(widths) <= 2 * sum(key_count for *_, key_count in cell_stats)
        if is_dense or max(widths) < 2 ** _min_grid_shift(ranges):
            return ranges, len(ranges) < len(cell_stats)
        cell = F.shiftright(value, (sum(widths) // FINER_CELLS).bit_length())


def _min_grid_shift(ranges: Sequence[tuple[int, int]]) -> int:
    """Return how many low bits to drop so the range bounds occupy at most `MAX_RANGES` cells."""
    bounds = [bound for key_range in ranges for bound in key_range]
    shifts = range(0, 64, 4)
    return next(
        bits
        for bits in shifts
        if len({bound >> bits for bound in bounds}) <= MAX_RANGES
    )
