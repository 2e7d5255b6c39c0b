"""Reporting queries that read a folder of tables and return monetary values as doubles."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.reporting import cube
from tillbook.sources.shop import open_shop


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of revenue, order counts and customer counts by month, city and category."""
    return cast_decimals_to_double(cube.sales_cube(*open_shop(spark, folder).database))
