"""Partitioned and bucketed table layouts that take the place of database indexes."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import format_month
from tillbook.operators.joins import with_parent_exists_flag
from tillbook.sources.store import Draft, Version

MONTH_PARTITION_COLUMN = "stored_month"

ROWS_PER_BUCKET = 10_000_000


@dataclass(frozen=True)
class KeyLayout:
    """A table bucketed by a non-unique key. Each row is in either `bucketed` or `overflow`.

    Each bucket is read by a single task, so null keys and skewed keys that would fill a whole
    bucket are stored in `overflow`, a regular splittable table. `hot_keys` lists the skewed keys.
    Their number cannot exceed the bucket count, so they are safe to broadcast.
    """

    bucketed: DataFrame
    overflow: DataFrame
    key: str
    hot_keys: DataFrame

    @property
    def parts(self) -> tuple[DataFrame, DataFrame]:
        """The bucketed and overflow parts. Process each before unioning, which loses bucketing."""
        return self.bucketed, self.overflow

    def join(self, parent: DataFrame) -> DataFrame:
        """Inner join without a shuffle. `key` must be the parent's primary key and bucket key."""
        hot_parents = F.broadcast(
            parent.join(F.broadcast(self.hot_keys), self.key, "left_semi")
        )
        return self.bucketed.join(parent, self.key).union(
            self.overflow.join(hot_parents, self.key)
        )


def files_fingerprint(rows: DataFrame) -> int | None:
    """Hash input file paths, sizes and modification times. Return None if there are no files."""
    paths = [unquote(path) for path in rows.inputFiles()]
    if not paths:
        return None
    files = rows.sparkSession.read.load(paths, "binaryFile")
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_by_date(
    draft: Draft,
    name: str,
    rows: DataFrame,
    date_column: str,
    sort_by: Sequence[str] = (),
) -> None:
    """Write rows partitioned by month and sorted within each file to enable data skipping.

    Rebalancing splits large partitions, including the null-date partition, across multiple writers.
    """
    sorted_df = (
        rows.withColumn(MONTH_PARTITION_COLUMN, format_month(date_column))
        .hint("rebalance", MONTH_PARTITION_COLUMN)
        .sortWithinPartitions(MONTH_PARTITION_COLUMN, *sort_by, date_column)
    )
    sorted_df.write.partitionBy(MONTH_PARTITION_COLUMN).parquet(
        draft.reserve(name, sorted_df.schema)
    )


def read_date_range(
    version: Version, name: str, date_column: str, start: date, end: date
) -> DataFrame:
    """Read rows dated `start` to `end` inclusive, pruning month partitions outside the range."""
    partition_filter = F.col(MONTH_PARTITION_COLUMN).between(
        format_month(F.lit(start)), format_month(F.lit(end))
    )
    return (
        version.read(name)
        .where(partition_filter & F.col(date_column).between(start, end))
        .drop(MONTH_PARTITION_COLUMN)
    )


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count that uses all cores and keeps each bucket small.

    The count is rounded up to a power of two, so it only changes when the table doubles in size.
    """
    spark = rows.sparkSession
    min_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_BUCKET)
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(1 << (min_buckets - 1).bit_length(), max_buckets)


def write_buckets(
    draft: Draft, name: str, rows: DataFrame, key: str, buckets: int
) -> None:
    """Write rows bucketed and sorted by a non-skewed key, such as a primary key.

    Tables with the same bucket count can be joined and grouped on that key without a shuffle.
    """
    path = draft.reserve(name, rows.schema)
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(_catalog_name(path), format="parquet", path=path)
    draft.notes[f"{name} buckets"] = [key, buckets]


def read_buckets(version: Version, name: str) -> DataFrame:
    """Register and read a `write_buckets` table, as Spark only tracks bucketing in the catalog."""
    key, buckets = version.notes[f"{name} buckets"]
    (path,) = version.paths(name)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    version.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({version.schema(name).toDDL()})
            USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS
            LOCATION '{location}'"""
    )
    return version.spark.table(_catalog_name(path))


def write_by_key(
    draft: Draft, name: str, rows: DataFrame, key: str, buckets: int
) -> None:
    """Write rows as a `KeyLayout`, routing null and hot keys to the overflow table."""
    key_counts = rows.dropna(subset=key).groupBy(key).count()
    is_hot_key = F.col("count") > rows.count() / buckets
    draft.replace(f"{name}_hot_keys", key_counts.where(is_hot_key).select(key))
    hot_keys = F.broadcast(draft.read(f"{name}_hot_keys"))
    flagged = with_parent_exists_flag(rows, hot_keys, key, "_is_hot")
    is_overflow = F.isnull(key) | F.col("_is_hot")
    write_buckets(
        draft, name, flagged.where(~is_overflow).select(rows.columns), key, buckets
    )
    overflow = flagged.where(is_overflow).select(rows.columns)
    draft.replace(f"{name}_overflow", overflow.hint("rebalance"))


def read_by_key(version: Version, name: str) -> KeyLayout:
    """Read a table written by `write_by_key`."""
    overflow, hot_keys = (
        version.read(f"{name}_{part}") for part in ("overflow", "hot_keys")
    )
    return KeyLayout(
        read_buckets(version, name), overflow, hot_keys.columns[0], hot_keys
    )


def stored_bucket_count(version: Version, name: str) -> int:
    """Return a stored table's bucket count, or 0 if it is not bucketed."""
    return version.notes.get(f"{name} buckets", [None, 0])[1]


def _catalog_name(path: str) -> str:
    return f"tillbook_{hashlib.sha256(path.encode()).hexdigest()[:20]}"
