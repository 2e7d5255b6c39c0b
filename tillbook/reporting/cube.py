"""Cube of completed sales by month, city and category, including all subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import COMPLETED
from tillbook.functions.dates import format_month, truncate_to_month
from tillbook.functions.money import line_amount, coalesce_zero, subtotal, total
from tillbook.operators.spreading import repartition_by_key, hot_keys
from tillbook.reporting.fact import lines_with_product, tidied_customers

DIMENSIONS = ("month", "city", "category")


def sales_cube(
    customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts for every grouping set.

    A built-in cube with two distinct counts would expand every line 24 times. Since each order has
    one month and each customer one city, the counts are additive if the dimensions are rolled up
    in stages: category per order, month per customer, then city. Subtotal rows are generated after
    repartitioning by order or customer, which keeps them out of that shuffle. The number of partial
    aggregates per key is bounded by the number of months and categories.
    """
    by_category = (
        lines_with_product(products, lines, hot_keys(lines, "product_id"))
        .groupBy("order_id", "category")
        .agg(subtotal(line_amount()).alias("amount"))
    )
    per_order = (
        _with_subtotal_rows(repartition_by_key(by_category, "order_id"), "category")
        .groupBy("order_id", *_grouping_columns("category"))
        .agg(subtotal("amount").alias("amount"))
    )
    completed_orders = orders.where(F.col("status") == COMPLETED).withColumn(
        "month", truncate_to_month("order_date")
    )
    by_month = (
        per_order.join(completed_orders, "order_id")
        .groupBy("customer_id", "month", *_grouping_columns("category"))
        .agg(subtotal("amount").alias("amount"), F.count("*").alias("orders"))
    )
    per_customer = (
        _with_subtotal_rows(repartition_by_key(by_month, "customer_id"), "month")
        .groupBy("customer_id", *_grouping_columns("month", "category"))
        .agg(subtotal("amount").alias("amount"), F.sum("orders").alias("orders"))
        .join(tidied_customers(customers), "customer_id")
    )
    per_city = per_customer.groupBy(
        "city", *_grouping_columns("month", "category")
    ).agg(
        subtotal("amount").alias("amount"),
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
    )
    grain_label = F.concat_ws(
        "+", *(F.when(F.col(f"by_{name}"), name) for name in DIMENSIONS)
    )
    return (
        _with_subtotal_rows(per_city, "city")
        .groupBy(*_grouping_columns(*DIMENSIONS))
        .agg(
            coalesce_zero(total("amount")).alias("revenue"),
            F.sum("orders").alias("order_count"),
            F.sum("customers").alias("customer_count"),
        )
        .withColumn("grain", F.when(grain_label == "", "total").otherwise(grain_label))
        .withColumn("month", format_month("month"))
        .select("grain", *DIMENSIONS, "revenue", "order_count", "customer_count")
    )


def _with_subtotal_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Add a subtotal copy of each row, with a null dimension and `by_<dimension>` set to false."""
    expanded = df.withColumn(f"by_{dimension}", F.explode(F.lit([True, False])))
    return expanded.withColumn(
        dimension, F.when(F.col(f"by_{dimension}"), F.col(dimension))
    )


def _grouping_columns(*dimensions: str) -> list[str]:
    return [*dimensions, *(f"by_{name}" for name in dimensions)]
