"""Shared filters and aggregations for orders and order lines.

Revenue is always quantity times the price charged, but the analyses intentionally differ in which
invalid rows they exclude. `quality.impact.revenue_reconciliation` reconciles the differences.

A *sale* is a line of a completed order with a non-null price and a positive quantity.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import COMPLETED
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import DIGITS, line_amount, subtotal
from tillbook.operators.spreading import spread, repartition_for_sum

# Copies of each row held in hash tables and sort buffers by a task that aggregates and then joins.
GROUPING_EXPANSION_FACTOR = 4


def completed(orders: DataFrame, until: date | None = None) -> DataFrame:
    """Return completed orders, optionally limited to those dated on or before `until`."""
    completed_orders = orders.where(F.col("status") == COMPLETED)
    return (
        completed_orders.where(F.col("order_date") <= until)
        if until
        else completed_orders
    )


def filter_positive_quantity(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity, including those with a null price."""
    return lines.where("quantity > 0")


def filter_sale_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and a non-null price, regardless of order status."""
    return lines.where("quantity > 0 AND price_cents IS NOT NULL")


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows whose `customer_id` exists in `customers`."""
    return df.join(customers, "customer_id", "left_semi")


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Compute `line_count` and `amount` per `order_id`.

    Aggregating before the join to orders shrinks the shuffle and reduces a huge order to one row.
    """
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), subtotal(line_amount()).alias("amount")
    )


def with_order_totals(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `line_count` and `amount` to orders, scaling the partition count with `lines`."""
    line_count = F.lit(1).cast("bigint")
    amounts = lines.select(
        "order_id", line_count.alias("line_count"), line_amount().alias("amount")
    )
    amount_digits = amounts.select("order_id", "line_count", "amount.*")
    totals = (
        repartition_for_sum(amount_digits, ["order_id"], GROUPING_EXPANSION_FACTOR)
        .groupBy("order_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            subtotal(F.struct(*DIGITS)).alias("amount"),
        )
    )
    partitioned_orders = spread(orders, "order_id", lines, GROUPING_EXPANSION_FACTOR)
    return partitioned_orders.join(totals.hint("merge"), "order_id", how)


def join_order_totals(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to their totals like `with_order_totals`, without explicit repartitioning.

    Both tables grow at a similar rate, so neither is broadcast.
    """
    return orders.join(compute_order_totals(lines).hint("merge"), "order_id", how)


def purchase_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the customer, date, `line_count` and `amount` of each completed order.

    Only lines with a positive quantity count, and orders without any are excluded.
    """
    totals = with_order_totals(completed(orders), filter_positive_quantity(lines))
    return totals.select("customer_id", "order_date", "line_count", "amount")


def get_orders_with_sales(
    orders: DataFrame, lines: DataFrame, until: date | None = None
) -> DataFrame:
    """Return orders that have at least one sale, with their total sales `amount`."""
    return with_order_totals(completed(orders, until), filter_sale_lines(lines))


def aggregate_monthly_product_sales(
    orders: DataFrame, lines: DataFrame, until: date
) -> DataFrame:
    """Aggregate sales `units` and `amount` by `product_id` and `month`."""
    order_months = completed(orders, until).select(
        "order_id", truncate_to_month("order_date").alias("month")
    )
    return (
        filter_sale_lines(lines)
        .join(order_months, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"), subtotal(line_amount()).alias("amount"))
    )
