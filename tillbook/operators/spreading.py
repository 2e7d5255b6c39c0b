"""Repartitioning and join helpers that keep tasks small on large tables.

Adaptive execution coalesces partitions and splits skewed ones by compressed size. Ids and amounts
take about 20 times that space in sorts and hash tables, so a task that appears small can hold
gigabytes. These helpers set the partitioning explicitly. They never change query results.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.operators.keys import heavy_keys
from tillbook.sources.folders import input_bytes

# Target input file bytes per task. Tables that fit in one task are left to adaptive execution.
BYTES_PER_TASK = 32 * 2**20

# A key with at least this fraction of the rows is hot, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001

# A bitmap block covers 4,096 consecutive ids in 64 64-bit masks, so this many blocks take 64 MB.
MAX_ID_BLOCKS = 2**17


def spread(
    rows: DataFrame, key: str, like: DataFrame | None = None, growth: int = 1
) -> DataFrame:
    """Repartition by a non-skewed `key` into partitions that adaptive execution won't coalesce.

    A table later joined on the key gets the same partitioning, but an aggregate only after it is
    computed; see `repartition_for_sum`. The partition count is based on the input file size of
    `like` (default: `rows`) multiplied by `growth`.
    """
    num_partitions = partitions_for(rows if like is None else like, growth)
    return rows.repartition(num_partitions, key) if num_partitions else rows


def partitions_for(rows: DataFrame, growth: int = 1) -> int | None:
    """Return the partition count for the input size times `growth`, or None if one is enough."""
    num_tasks = _estimate_task_count(rows, growth)
    if num_tasks <= 1:
        return None
    return max(
        num_tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_by_key(rows: DataFrame, key: str, growth: int = 1) -> DataFrame:
    """Repartition like `spread`, even for small tables, so per-key steps share one shuffle."""
    return spread(rows.repartition(key), key, growth=growth)


def repartition_for_sum(
    rows: DataFrame,
    keys: list[str],
    growth: int = 1,
    max_cols: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition by the first key for a `groupBy` on `keys` that sums all other bigint columns.

    Spark only runs a partial aggregation before a shuffle if it chooses the partitioning. Each
    batch is therefore pre-aggregated here, which keeps the shuffle small and reduces a hot group
    to one row per batch. `max_cols` lists the columns the `groupBy` aggregates with max instead.
    """
    like = rows if like is None else like
    if _estimate_task_count(like, growth) <= 1:
        return rows
    columns = rows.columns
    agg_funcs = {
        name: "max" if name in max_cols else "sum"
        for name in columns
        if name not in keys
    }
    result_cols = [
        name if name in keys else f"{name}_{agg_funcs[name]}" for name in columns
    ]
    aggregates = list(agg_funcs.items())

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch).group_by(keys, use_threads=False).aggregate(aggregates)
            )
            yield from groups.select(result_cols).rename_columns(columns).to_batches()

    return spread(
        rows.mapInArrow(aggregate_batches, rows.schema), keys[0], like, growth
    )


def hot_keys(rows: DataFrame, key: str, counts: DataFrame | None = None) -> list | None:
    """Return keys with roughly `HOT_SHARE` of the rows or more; None if the table fits one task."""
    if input_bytes(rows) <= BYTES_PER_TASK:
        return None
    return [row.key_id for row in heavy_keys(rows, key, HOT_SHARE, counts).collect()]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per `key`; `how` is inner, left, left_semi or left_anti.

    Rows with a hot or null key are not shuffled, because their few lookup matches are broadcast.
    """
    return lookup_join_with_hot_keys(hot_keys(rows, key), rows, lookup_df, key, how)


def lookup_join_with_hot_keys(
    hot: list | None,
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Run `lookup_join` with precomputed `hot_keys`, or a plain join if `hot` is None."""
    if hot is None:
        return rows.join(lookup_df, key, how)
    is_hot_or_null = F.isnull(key) | F.col(key).isin(hot)
    broadcast_joined = rows.where(is_hot_or_null).join(
        F.broadcast(lookup_df.where(F.col(key).isin(hot))), key, how
    )
    # Repartition the lookup table, since Spark would push a semi join below a shuffle of `rows`.
    return broadcast_joined.unionByName(
        rows.where(~is_hot_or_null).join(spread(lookup_df, key, like=rows), key, how)
    )


def bitmap_semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` occurs in `other_df`, exactly as in a semi join.

    Sequential ids are broadcast as a bitmap, so `rows` is not shuffled. Falls back to a lookup
    join if the ids are too numerous or too sparse to fit in `MAX_ID_BLOCKS`.
    """
    has_integer_keys = all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (rows, other_df)
    )
    if not has_integer_keys or input_bytes(rows) <= BYTES_PER_TASK:
        return rows.join(other_df, key, "left_semi")
    key_expr = f"bigint(`{key}`)"
    if (
        other_df.selectExpr(f"approx_count_distinct({key_expr} >> 12)").first()[0]
        > MAX_ID_BLOCKS
    ):
        return lookup_join(rows, other_df.select(key), key, "left_semi")
    bitmap_blocks = (
        other_df.dropna(subset=key)
        .groupBy(F.expr(f"{key_expr} >> 6").alias("word"))
        .agg(F.expr(f"bit_or(1L << int({key_expr} & 63))").alias("mask"))
        .groupBy(F.expr("word >> 6").alias("_block"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(word & 63, mask)))").alias(
                "masks"
            )
        )
        .selectExpr(
            "_block", "transform(sequence(0L, 63L), at -> nvl(masks[at], 0L)) AS _masks"
        )
    )
    is_bit_set = f"getbit(_masks[int({key_expr} >> 6 & 63)], int({key_expr} & 63)) = 1"
    condition = F.expr(f"{key_expr} >> 12 = _block AND {is_bit_set}")
    return rows.join(F.broadcast(bitmap_blocks), condition, "left_semi")


def _estimate_task_count(rows: DataFrame, growth: int) -> int:
    return math.ceil(growth * input_bytes(rows) / BYTES_PER_TASK)
