"""Daily or monthly time series. With one row per period, they are small enough for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(series: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Add a row of zeros for each `unit`, 'day' or 'month', that is missing between two rows."""
    step = F.expr(f"INTERVAL 1 {unit}")
    start = F.col(period_col)
    gap_end = (F.lead(period_col).over(Window.orderBy(period_col)) - step).cast("date")
    measures = (
        F.when(F.col("_period") == start, F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name != period_col
    )
    return (
        series.withColumn("_last", F.coalesce(gap_end, start))
        .withColumn("_period", F.explode(F.sequence(start, F.col("_last"), step)))
        .select(F.col("_period").alias(period_col), *measures)
    )
