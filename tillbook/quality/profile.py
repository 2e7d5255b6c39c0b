"""Column-level data profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.session import summary_frame


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of the given tables, with exact statistics on its raw values.

    `top_count` is the frequency of the most common non-null value, which indicates skew. String
    columns also get `blank_count` and `max_length`.
    """
    non_null_count = F.when(~F.col("is_null"), F.col("rows")).otherwise(0)
    blank_count = F.sum(F.when(F.col("is_blank"), F.col("rows")).otherwise(0))
    return (
        union_all(_value_counts(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - non_null_count).alias("null_count"),
            F.count_if(non_null_count > 0).alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
            F.when(F.bool_or("is_text"), blank_count).alias("blank_count"),
            F.max("length").alias("max_length"),
        )
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and distinct value, adding a zero-count row so every column appears.

    Each column is aggregated separately. Column pruning means a columnar file is still read only
    once in total, and each shuffled row holds a single value.
    """
    dtypes = dict(df.dtypes)

    def count_values(column: str) -> DataFrame:
        text_expr = "value" if dtypes[column] == "string" else "cast(NULL AS string)"
        return (
            df.groupBy(df[column].alias("value"))
            .count()
            .selectExpr(
                "count AS rows",
                "value IS NULL AS is_null",
                f"trim({text_expr}) = '' AS is_blank",
                f"length({text_expr}) AS length",
            )
            .withColumn("column_name", F.lit(column))
        )

    placeholders = summary_frame(
        df.sparkSession,
        [(column, dtype == "string", 0) for column, dtype in dtypes.items()],
        "column_name string, is_text boolean, rows bigint",
    )
    counts = union_all(map(count_values, dtypes)).unionByName(
        placeholders, allowMissingColumns=True
    )
    return counts.withColumn("table_name", F.lit(table_name))
