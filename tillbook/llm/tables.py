"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import BATCH_BYTES, rebatch_by_size
from tillbook.operators.joins import join_aggregate
from tillbook.session import settings
from tillbook.sources.scratch import materialize

LOW_DISK_WRITE_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never reread once the table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
SAMPLED_IDS_PER_RANGE = 100


def materialize_compressed(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back, keeping disk usage low."""
    with settings(df.sparkSession, LOW_DISK_WRITE_CONFIG):
        return materialize(df, label)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(
    df: DataFrame, group_col: str, min_partitions: int
) -> GroupedData:
    """Group by consecutive integer ids, assigned round-robin to `min_partitions` or more partitions.

    Hash partitioning would give some tasks twice their share of the groups. Adds a `task` column.
    """
    num_partitions = max(min_partitions, shuffle_partitions(df.sparkSession))
    assigned = df.withColumn(
        "task", F.pmod(group_col, F.lit(num_partitions)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "task").groupBy("task", group_col)


def range_sort_by_id(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort `df` by its unique bigint `key`.

    `repartitionByRange` reads whole rows to choose its bounds, and so would read every text twice.
    Here the bounds are sampled from the id column alone, and are deterministic.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sample = sample_at_most(df.select(key), num_partitions * SAMPLED_IDS_PER_RANGE, key)
    ids = sample.toArrow()[key].sort().to_numpy()
    lower_bounds = ", ".join(
        str(ids[len(ids) * i // num_partitions])
        for i in range(num_partitions)
        if len(ids)
    )
    step_sizes = ", ".join(
        str(1 << power) for power in reversed(range(num_partitions.bit_length()))
    )
    binary_search = F.expr(f"""aggregate(array({step_sizes}), 0, (task, step) ->
                if(get(cast(array({lower_bounds}) AS array<bigint>), task + step) <= `{key}`,
                   task + step, task))""")
    return df.repartitionById(num_partitions, binary_search).sortWithinPartitions(key)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate a two-column DataFrame on its first column, the id.

    Rows with a null id are dropped, and duplicate ids keep the smallest non-null value. Only the
    duplicated rows are aggregated, so a table whose ids are already unique is not shuffled.
    """
    key, value = df.columns
    df = df.where(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return df
    deduplicated = (
        join_aggregate(df, duplicate_ids, [key], "left_semi")
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )
    return join_aggregate(df, duplicate_ids, [key], "left_anti").unionByName(
        deduplicated
    )


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` after `deduplicate_by_id`, with null texts as empty strings."""
    typed = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return deduplicate_by_id(typed).fillna({"text": ""})


def join_documents(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join the full rows selected by `texts_by_id` to a DataFrame with one row per `doc_id`."""
    window_spec = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    row_num_col = unique_column_name(documents, "turn")
    df = documents.where(F.col("doc_id").isNotNull())
    df = df.withColumn(row_num_col, F.row_number().over(window_spec)).where(
        F.col(row_num_col) == 1
    )
    return df.drop(row_num_col).join(lookup_df, "doc_id", how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    columns_ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in `columns_ddl` by applying `compute` to each Arrow batch.

    Requires a `text` column. All rows are preserved, and new columns replace any of the same name.
    """
    df = df.withColumn("text", F.col("text").cast("string"))
    new_fields = StructType.fromDDL(columns_ddl)
    types = to_arrow_schema(new_fields).types
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in new_fields.names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *new_fields])

    def append_columns(batches):
        for batch in rebatch_by_size(batches, "text", batch_bytes):
            computed = (
                pa.array(values, dtype) for values, dtype in zip(compute(batch), types)
            )
            yield pa.record_batch(
                [*(batch[i] for i in passthrough_indices), *computed], schema.names
            )

    return df.mapInArrow(append_columns, schema)


def sample_approx(df: DataFrame, size: int, key: Column | str) -> DataFrame:
    """Deterministically sample about `size` rows by the hash of `key`, or all if there are fewer."""
    return df.where(F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1))) < size)


def sample_at_most(df: DataFrame, size: int, key: Column | str) -> DataFrame:
    """Sample like `sample_approx`, but cap the result at `size` rows so it is safe to collect."""
    return sample_approx(df, size, key).orderBy(F.hash(key), key).limit(size)
