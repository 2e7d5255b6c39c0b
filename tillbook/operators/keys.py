"""Key uniqueness checks and duplicate key detection."""

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Number of counters in the frequent-items sketch. Its count error is under 0.03% of all rows.
TRACKED_KEYS = 10_000


def is_primary_key(df: DataFrame, key: str) -> bool:
    """Return whether `key` is a primary key: non-null and unique."""
    counts = key_counts(df, key).first()
    return counts.row_count == counts.distinct_keys


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count` and the exact number of non-null `distinct_keys`.

    Integer keys are shuffled as bitmasks of 64 consecutive values, which makes dense ids cheap.
    """
    if isinstance(df.schema[key].dataType, IntegralType):
        group_expr = f"`{key}` >> 6"
        distinct_count_expr = f"bit_count(bit_or(1L << int(`{key}` & 63)))"
    else:
        group_expr = f"`{key}`"
        distinct_count_expr = f"least(count(`{key}`), 1)"
    return (
        df.groupBy(F.expr(group_expr))
        .agg(F.count("*").alias("_rows"), F.expr(distinct_count_expr).alias("_keys"))
        .agg(F.sum("_rows").alias("row_count"), F.sum("_keys").alias("distinct_keys"))
        .fillna(0)
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per null or duplicate key, with `row_count`, `distinct_rows` and `problem`."""
    violation_type = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("distinct_rows") > 1, "conflict")
        .when(F.col("row_count") > 1, "repeated_row")
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("problem", violation_type)
        .dropna(subset="problem")
    )


def heavy_keys(
    df: DataFrame, key: str, min_share: float, counts: DataFrame | None = None
) -> DataFrame:
    """Find heavy hitters: keys estimated to cover at least `min_share` of rows with a non-null key.

    Returns `key_id`, `estimated_rows` and the exact `total_rows`. Runs in one pass, in which each
    task emits a fixed-size sketch. If the `count` per key is already available, supply it as
    `counts` to skip that pass.
    """
    has_key = F.col(key).isNotNull()
    if counts is None:
        max_keys = math.ceil(1 / min_share)
        sketch = F.call_function(
            "approx_top_k", F.col(key), F.lit(max_keys), F.lit(TRACKED_KEYS)
        )
        candidates = (
            df.where(has_key)
            .agg(sketch.alias("top"), F.count("*").alias("total_rows"))
            .select(F.inline("top").alias("key_id", "estimated_rows"), "total_rows")
        )
    else:
        frequencies = (
            counts.where(has_key).select(key, "count").toDF("key_id", "estimated_rows")
        )
        candidates = frequencies.withColumn(
            "total_rows", frequencies.agg(F.sum("estimated_rows")).scalar()
        )
    return candidates.where(F.col("estimated_rows") >= F.col("total_rows") * min_share)


def find_unused_ids(df: DataFrame, key: str, count: int) -> range:
    """Return `count` consecutive unused bigint ids, preferably just above the maximum key.

    Summarizes the keys as at most 256 ranges and searches the gaps between them.
    """
    key_ranges = (
        df.groupBy(F.shiftright(key, 56)).agg(F.min(key), F.max(key)).dropna().collect()
    )
    bounds = [
        -(2**63) - 1,
        *(bound for _, *bounds in sorted(key_ranges) for bound in bounds),
        2**63,
    ]
    for lower, upper in reversed(list(batched(bounds, 2))):
        if upper - lower > count:
            return range(lower + 1, lower + 1 + count)
    raise ValueError(f"Found no {count} consecutive unused values of {key}.")
