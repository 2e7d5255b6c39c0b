"""Top-N rows and exact quantiles per group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only `n`
    rows per task. This holds for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def histogram_with_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: Fraction
) -> DataFrame:
    """Return one row per group and distinct value, with its `frequency` and the group's quantiles.

    The quantile for probability p is the value at position ceil(p * n) in ascending order,
    without interpolation. Only distinct values are sorted, so this suits counts of days or items.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn(
            "_reached", F.sum("frequency").over(group_window.orderBy(value_col))
        )
        .withColumn("_size", F.max("_reached").over(group_window))
    )

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            F.col("_reached") * probability.denominator
            >= F.col("_size") * probability.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col))).over(group_window)

    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return histogram.withColumns(quantiles).drop("_reached", "_size")
