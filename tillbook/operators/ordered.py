"""Ordered windows over groups too large for one task, or over a whole table.

Rows are range-partitioned into blocks by sort order, so a skewed group spans many blocks. One
window runs within each block, a second runs over one summary row per block, and the two
results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import null_safe_join_condition
from tillbook.operators.spreading import partitions_for
from tillbook.sources.scratch import materialize

BLOCK = "_block"
ROW = "_row"


@dataclass(frozen=True)
class Scan:
    """A window function split into a within-block step and a cross-block step."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Build a cumulative sum that includes the current row; null until the first non-null value."""
    return _cumulative_scan(
        F.sum, value, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_max(value: Column) -> Scan:
    """Build a cumulative maximum that includes the current row."""
    return _cumulative_scan(F.max, value, F.greatest)


def lag_struct(*cols: str) -> Scan:
    """Build a scan for the previous row's `cols` as a struct; null in a group's first row."""
    return _offset_scan(F.lag, F.max_by, F.struct(*cols))


def lead_struct(*cols: str) -> Scan:
    """Build a scan for the next row's `cols` as a struct; null in a group's last row."""
    return _offset_scan(F.lead, F.min_by, F.struct(*cols))


@dataclass(frozen=True)
class Ordered:
    """Sorted blocks from `split_ordered_blocks`. Add columns with `scan`, then read `rows`."""

    blocks: DataFrame
    keys: Sequence[str]
    partitions: int | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self.blocks.drop(BLOCK, ROW)

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows. Later scans see only the matching rows."""
        return replace(self, blocks=self.blocks.where(condition))

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one column per scan."""
        block_window = Window.partitionBy(*self.keys, BLOCK).orderBy(ROW)
        partitioned = self.blocks
        if self.partitions:
            partitioned = partitioned.repartition(self.partitions, *self.keys, BLOCK)
        local_df = partitioned.withColumns(
            {name: scan.inside(block_window) for name, scan in scans.items()}
        )
        # Safe to broadcast: only a block's first and last groups span blocks, so two rows each.
        carry_df = F.broadcast(self._carried(scans).alias("carried"))
        joined = local_df.alias("local").join(
            carry_df,
            null_safe_join_condition("local", "carried", [*self.keys, BLOCK]),
            "left",
        )
        scan_cols = (
            scan.combine(F.col(f"local.{name}"), F.col(f"carried.{name}")).alias(name)
            for name, scan in scans.items()
        )
        input_cols = (f"local.{name}" for name in self.blocks.columns)
        return replace(self, blocks=joined.select(*input_cols, *scan_cols))

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        cross_block_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        return (
            self.blocks.groupBy(*self.keys, BLOCK)
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    name: scan.across(name, cross_block_window)
                    for name, scan in scans.items()
                }
            )
            .dropna(how="all", subset=list(scans))
        )


def split_ordered_blocks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    growth: int = 1,
) -> Ordered:
    """Range-partition rows into blocks. `order_by` must have no ties within a group of `keys`.

    The number of blocks, and of the tasks that scan them, is based on the input file size
    multiplied by `growth`.
    """
    num_partitions = partitions_for(df, growth)
    return Ordered(
        _materialize_blocks(df, [*keys, *order_by], num_partitions),
        keys,
        num_partitions,
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by `order_by`. Unlike a scan, this shuffles the rows once."""
    blocks = _materialize_blocks(df, order_by)
    block_sizes = blocks.groupBy(BLOCK).agg(
        F.count("*").alias("size"), F.max(ROW).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(BLOCK)) - F.col("last")
    # Safe to broadcast: one row per block, so at most one per shuffle partition.
    offsets = F.broadcast(block_sizes.select(BLOCK, offset.alias(output_col)))
    return (
        blocks.join(offsets, BLOCK)
        .withColumn(output_col, F.col(output_col) + F.col(ROW))
        .drop(BLOCK, ROW)
    )


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the first row of each run of consecutive equal values per key.

    Adds a 1-based `run_number` and `next_run`, a struct of the value and ordering columns at the
    start of the key's next run.
    """
    previous = F.col("_before")
    is_run_start = previous.isNull() | ~previous[value_col].eqNullSafe(F.col(value_col))
    return (
        split_ordered_blocks(df, order_by, [key])
        .scan(_before=lag_struct(value_col))
        .where(is_run_start)
        .scan(
            run_number=running_sum(F.lit(1)), next_run=lead_struct(value_col, *order_by)
        )
        .rows.drop("_before")
    )


def _materialize_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Materialize sorted blocks, since range bounds are sampled and must match across readers."""
    if num_partitions:
        df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        df = df.orderBy(*order_by)
    position_cols = {
        BLOCK: F.spark_partition_id(),
        ROW: F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(position_cols), "ordered")


def _cumulative_scan(agg_func: Callable, value: Column, combine: Callable) -> Scan:
    start = Window.unboundedPreceding
    return Scan(
        inside=lambda window: agg_func(value).over(window.rowsBetween(start, 0)),
        summary=agg_func(value),
        across=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine,
    )


def _offset_scan(offset_func: Callable, boundary_func: Callable, value: Column) -> Scan:
    return Scan(
        inside=lambda window: offset_func(value).over(window),
        summary=boundary_func(value, ROW),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=F.coalesce,
    )
