"""Product performance analytics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.conventions import CLOSING_DATE
from tillbook.functions.dates import format_month
from tillbook.functions.money import (
    MONEY_TYPE,
    PRICE_TYPE,
    line_amount,
    coalesce_zero,
    total,
    to_money,
)
from tillbook.functions.ratios import rounded_ratio


def idle_products(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    min_idle_days: int = 90,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Return products never sold or unsold for at least `min_idle_days`, with lifetime revenue."""
    sales_history = (
        sales.filter_sale_lines(lines)
        .join(sales.completed(orders, as_of), "order_id")
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sale_date"),
            total(line_amount()).alias("revenue"),
        )
    )
    return (
        products.join(sales_history, "product_id", "left")
        .select(
            "product_id",
            "last_sale_date",
            F.datediff(F.lit(as_of), "last_sale_date").alias("idle_days"),
            coalesce_zero("revenue").alias("lifetime_revenue"),
        )
        .where(F.isnull("idle_days") | (F.col("idle_days") >= min_idle_days))
    )


def revenue_bridge(
    orders: DataFrame, lines: DataFrame, until: date = CLOSING_DATE
) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, price and product range effects.

    For a product sold in both calendar months, `volume_effect` is its change in units at the prior
    month's mean price, rounded to the cent, and `price_effect` is the residual. `range_effect`
    covers products sold in only one of the months, and lines with a null product ID, which cannot
    be matched across months. The three effects sum to the total change.
    """
    # Emit each product-month twice: as the current period and as the next month's prior period.
    stack_expr = """stack(2, month, units, revenue, NULL, NULL,
                        add_months(month, 1), NULL, NULL, units, revenue)
               AS (month, units, revenue, units_before, revenue_before)"""
    measures = ("units", "revenue", "units_before", "revenue_before")
    month_over_month = (
        sales.aggregate_monthly_product_sales(orders, lines, until)
        .withColumn("revenue", to_money("amount"))
        .selectExpr("product_id", stack_expr)
        .where(F.col("month") <= until)
        .groupBy("product_id", "month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    units_delta = F.when(
        F.isnotnull("product_id"), F.col("units") - F.col("units_before")
    )
    revenue_delta = coalesce_zero("revenue") - coalesce_zero("revenue_before")
    volume_effect = _revenue_at_mean_price(
        units_delta, coalesce_zero("revenue_before"), F.col("units_before")
    )
    effects = {
        "revenue_before": F.col("revenue_before"),
        "volume_effect": volume_effect,
        "price_effect": revenue_delta - volume_effect,
        "range_effect": F.when(units_delta.isNull(), revenue_delta),
        "revenue": F.col("revenue"),
    }
    return (
        month_over_month.groupBy("month")
        .agg(
            *(
                coalesce_zero(F.sum(effect)).alias(name)
                for name, effect in effects.items()
            )
        )
        .withColumn("month", format_month("month"))
    )


def _revenue_at_mean_price(
    units: Column, revenue: Column, sold_units: Column
) -> Column:
    """Compute `units * revenue / sold_units` to the cent, in two parts to avoid overflow."""
    remainder = revenue % sold_units
    quotient = ((revenue - remainder) / sold_units).cast(PRICE_TYPE)
    return (units * quotient + rounded_ratio(units * remainder, sold_units, 2)).cast(
        MONEY_TYPE
    )
