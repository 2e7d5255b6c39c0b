"""Audits for order issues not covered by the standard checks."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import STATUSES
from tillbook.operators.joins import join_aggregate
from tillbook.operators.multisets import find_duplicate_multisets
from tillbook.operators.ranking import histogram_with_quantiles
from tillbook.quality import checks

# Tukey's outer fence lies this many interquartile ranges above the upper quartile.
OUTER_FENCE = 3


def order_consistency(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find orders and lines that analytics silently drop, with one row per `issue` and record."""
    conditions = {
        "order_without_lines": F.isnull("has_lines"),
        "undated_order": F.isnull("order_date"),
        "order_before_signup": F.col("order_date") < F.col("signup_date"),
        "unknown_status": F.isnull("status") | ~F.col("status").isin(*STATUSES),
    }
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in conditions.items())
    )
    orders_with_lines = (
        lines.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    )
    invalid_orders = (
        orders.join(orders_with_lines, "order_id", "left")
        .join(customers, "customer_id", "left")
        .select(F.explode(issues).alias("issue"), F.col("order_id").alias("row_id"))
        .dropna(subset="issue")
    )
    orphaned_lines = lines.join(orders, "order_id", "left_anti")
    return invalid_orders.union(
        orphaned_lines.select(F.lit("line_without_order"), "order_item_id")
    )


def duplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with the same customer, date and lines as an earlier order."""
    dedup_keys = ["customer_id", "order_date"]
    candidates = checks.duplicate_rows(orders.dropna(subset=dedup_keys), dedup_keys)
    duplicates = find_duplicate_multisets(
        join_aggregate(lines, candidates, ["order_id"]),
        owner="order_id",
        elements=[*dedup_keys, "product_id", "quantity", "price_cents"],
    )
    return duplicates.toDF("order_id", "original_order_id", "line_count")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line in the same order, such as items scanned twice.

    Product, quantity and price are compared with null-safe equality.
    """
    dedup_keys = ["order_id", "product_id", "quantity", "price_cents"]
    return checks.duplicates_after_first(
        lines.dropna(subset="order_id"), dedup_keys, "order_item_id"
    ).selectExpr(
        "order_item_id",
        "original_id",
        "order_id",
        "quantity * unit_price AS line_total",
    )


def quantity_outliers(lines: DataFrame) -> DataFrame:
    """Return lines whose quantity exceeds Tukey's upper outer fence for their product."""
    q1, q3 = F.col("q1"), F.col("q3")
    valid_lines = lines.where("quantity > 0 AND product_id IS NOT NULL")
    outliers = histogram_with_quantiles(
        valid_lines, ["product_id"], "quantity", q1=Fraction(1, 4), q3=Fraction(3, 4)
    ).where(F.col("quantity") > q3 + OUTER_FENCE * (q3 - q1).cast("bigint"))
    return valid_lines.join(outliers, ["product_id", "quantity"]).select(
        "order_item_id", "product_id", "quantity", "q1", "q3"
    )
