"""Incremental restatement of stored monthly revenue when historical orders change."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.conventions import CLOSING_DATE
from tillbook.functions.dates import format_month, truncate_to_month
from tillbook.functions.money import coalesce_zero, total
from tillbook.ingest.order_feed import order_movements, record_changes
from tillbook.operators.joins import semi_join
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import ORDERS
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Draft, Store

# Monthly revenue and count of orders with sales, both original and restated.
MONTHLY_REVENUE_TABLE = KeyedTable("restated_revenue", "month")
APPLIED_CHANGES_TABLE = KeyedTable("restated_changes", "order_id")


def restate_monthly_revenue(
    store: Store,
    orders: DataFrame,
    lines: DataFrame,
    feed: DataFrame,
    until: date = CLOSING_DATE,
) -> DataFrame:
    """Apply the change feed to stored monthly revenue and return original and restated values.

    `orders` is the snapshot before any changes; the first run stores its revenue as the baseline.
    After that, only the lines of changed orders are aggregated and only the affected months are
    upserted. Previously applied changes are skipped, so reruns are idempotent.
    """
    if MONTHLY_REVENUE_TABLE.name not in store.latest().names:
        with store.publish() as draft:
            baseline = _aggregate_monthly_deltas(
                orders.withColumn("sign", F.lit(1)), lines, until
            )
            baseline_exprs = "revenue AS revenue_before", "orders AS orders_before"
            MONTHLY_REVENUE_TABLE.update(
                draft, baseline.selectExpr("*", *baseline_exprs)
            )
    with store.publish() as draft:
        new_changes = record_changes(draft, feed, APPLIED_CHANGES_TABLE)
        order_deltas = materialize(
            _build_order_deltas(orders, new_changes), "movements"
        )
        affected_lines = semi_join(lines, order_deltas, "order_id")
        _apply_monthly_deltas(
            draft, _aggregate_monthly_deltas(order_deltas, affected_lines, until)
        )
    return (
        MONTHLY_REVENUE_TABLE.read(draft)
        .where("orders_before > 0 OR orders > 0")
        .selectExpr(
            "month",
            "revenue_before",
            "revenue AS revenue_after",
            "revenue - revenue_before AS difference",
        )
    )


def _build_order_deltas(orders: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Build signed rows that add new order versions and retract superseded ones.

    An order's first change supersedes the stored order; later ones supersede a previous change.
    """
    original_orders = orders.join(
        new_changes.where(F.isnull("replaced")), "order_id", "left_semi"
    )
    return ORDERS.typed(order_movements(new_changes)).unionByName(
        original_orders.select(*ORDERS.columns, F.lit(-1).alias("sign"))
    )


def _aggregate_monthly_deltas(
    orders: DataFrame, lines: DataFrame, until: date
) -> DataFrame:
    def sum_for_sign(sign: int):
        return coalesce_zero(total(F.when(F.col("sign") == sign, F.col("amount"))))

    return (
        sales.get_orders_with_sales(orders, lines, until)
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(
            coalesce_zero(sum_for_sign(1) - sum_for_sign(-1)).alias("revenue"),
            F.sum("sign").alias("orders"),
        )
        .withColumn("month", format_month("month"))
    )


def _apply_monthly_deltas(draft: Draft, monthly_deltas: DataFrame) -> None:
    restated = (
        monthly_deltas.toDF("month", "more_revenue", "more_orders")
        .join(MONTHLY_REVENUE_TABLE.read(draft), "month", "left")
        .fillna(0)
        .withColumn("revenue", coalesce_zero(F.col("revenue") + F.col("more_revenue")))
        .withColumn("orders", F.col("orders") + F.col("more_orders"))
    )
    MONTHLY_REVENUE_TABLE.update(draft, restated.drop("more_revenue", "more_orders"))
