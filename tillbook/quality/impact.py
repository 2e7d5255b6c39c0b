"""Impact of data quality defects on reported metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.sales import completed
from tillbook.conventions import CLOSING_DATE
from tillbook.functions.dates import format_month, truncate_to_month
from tillbook.functions.money import line_amount, coalesce_zero, subtotal, total
from tillbook.operators.joins import with_parent_exists_flag
from tillbook.quality import standard

DEFECTS = ("quantity", "date", "customer", "product")

# Defects that exclude a line from each report, in the order of `DEFECTS`.
EXCLUDED_BY_REPORT = {
    "monthly_revenue_growth": ("quantity", "date"),
    "top_customers": ("quantity", "customer"),
    "category_pareto": ("quantity", "product"),
    "monthly_summary": ("customer", "product"),
}


def revenue_reconciliation(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    until: date = CLOSING_DATE,
) -> DataFrame:
    """Reconcile the gross revenue of completed orders with the revenue shown in each report.

    A line is deducted once, under the first of its defects that the report excludes.
    """
    order_subtotals = (
        with_parent_exists_flag(lines, products, "product_id", "product_ok")
        .groupBy(
            "order_id",
            "product_ok",
            F.expr("(quantity > 0) IS TRUE").alias("quantity_ok"),
        )
        .agg(subtotal(line_amount()).alias("amount"))
    )
    flagged_orders = with_parent_exists_flag(
        completed(orders), customers, "customer_id", "customer_ok"
    ).withColumn("date_ok", (F.col("order_date") <= until).eqNullSafe(True))
    return (
        order_subtotals.join(flagged_orders, "order_id")
        .groupBy(*(f"{defect}_ok" for defect in DEFECTS))
        .agg(total("amount").alias("revenue"))
        .select(F.inline(F.array(*map(_reconciliation_struct, EXCLUDED_BY_REPORT))))
    )


def monthly_defect_trend(
    customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the count, share and amount of affected lines per order month and defect."""
    rules = standard.line_rules()
    line_defects = {
        "orphan_product": rules[standard.ORPHANED_LINE],
        "negative_quantity": rules[standard.NEGATIVE_QUANTITY],
        "price_mismatch": rules[standard.PRICE_MISMATCH],
    }
    abs_values = {
        "quantity": F.expr("abs(bigint(quantity))"),
        "price_cents": F.abs("price_cents"),
    }
    order_subtotals = (
        standard.with_catalogue(lines, products)
        .withColumns(line_defects | abs_values)
        .groupBy("order_id", *line_defects)
        .agg(F.count("*").alias("lines"), subtotal(line_amount()).alias("amount"))
    )
    flagged_orders = with_parent_exists_flag(
        orders, customers, "customer_id", "has_customer"
    ).withColumn("orphan_customer", ~F.col("has_customer"))
    impacts = F.array(*map(_impact_struct, ["orphan_customer", *line_defects]))
    return (
        order_subtotals.join(flagged_orders, "order_id")
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(F.sum("lines").alias("checked_lines"), impacts.alias("impacts"))
        .select("month", "checked_lines", F.inline("impacts"))
        .select(
            format_month("month").alias("month"),
            "defect",
            "checked_lines",
            "affected_lines",
            (F.col("affected_lines") / F.col("checked_lines")).alias("affected_share"),
            "affected_amount",
        )
    )


def _reconciliation_struct(report: str) -> Column:
    exclusions = (
        F.when(~F.col(f"{defect}_ok"), defect) for defect in EXCLUDED_BY_REPORT[report]
    )
    category = F.coalesce(*exclusions, F.lit("reported"))
    revenue = F.col("revenue")

    def sum_revenue_for(name: str) -> Column:
        return coalesce_zero(F.sum(F.when(category == name, revenue)))

    return F.struct(
        F.lit(report).alias("report"),
        coalesce_zero(F.sum(revenue)).alias("gross"),
        *(sum_revenue_for(defect).alias(f"less_{defect}") for defect in DEFECTS),
        sum_revenue_for("reported").alias("reported"),
    )


def _impact_struct(defect: str) -> Column:
    is_affected = F.col(defect)
    return F.struct(
        F.lit(defect).alias("defect"),
        F.sum(F.when(is_affected, F.col("lines")).otherwise(0)).alias("affected_lines"),
        coalesce_zero(total(F.when(is_affected, F.col("amount")))).alias(
            "affected_amount"
        ),
    )
