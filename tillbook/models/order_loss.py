"""Predict the risk that an order is cancelled or refunded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.sales import with_order_totals
from tillbook.conventions import COMPLETED, SETTLED_STATUSES, TRAINING_CUTOFF
from tillbook.functions.money import to_money
from tillbook.models.training import HELD_OUT_MONTHS, months_after, train_and_evaluate
from tillbook.operators.joins import join_aggregate, with_parent_exists_flag
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

# The pseudocounts smooth short histories towards the typical loss rate of one in eight orders.
FEATURES = (
    "ln(0.5 + lost_before)",
    "ln(3.5 + kept_before)",
    "log1p(line_count)",
    "log1p(abs(order_value))",
    "int(is_registered)",
)


def build_order_features(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and the `lost` label for settled orders up to a quarter after `cutoff`.

    Customer history features count only orders from earlier days, and none after `cutoff`.
    """
    settled = (
        orders.where(F.col("status").isin(*SETTLED_STATUSES))
        .where(F.col("order_date") <= months_after(cutoff, HELD_OUT_MONTHS))
        .withColumn("lost", (F.col("status") != COMPLETED).cast("int"))
    )
    with_history = join_aggregate(
        settled,
        _prior_order_outcomes(settled, cutoff),
        ["customer_id", "order_date"],
        "left",
    )
    headers = with_parent_exists_flag(
        with_history, customers, "customer_id", "is_registered"
    )
    return (
        with_order_totals(headers, lines, "left")
        .withColumn("order_value", to_money("amount").cast("double"))
        .drop("customer_id", "status", "amount")
        .fillna(0)
    )


def predict_order_losses(
    store: Store,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders up to `cutoff` and predict the `risk` of each order in the next quarter."""
    examples = materialize(
        build_order_features(customers, orders, lines, cutoff), "orders"
    )
    is_training = F.col("order_date") <= cutoff
    predictions = train_and_evaluate(
        store,
        examples.where(is_training),
        examples.where(~is_training),
        FEATURES,
        "lost",
    )
    return predictions.selectExpr("order_id", "lost", "probability AS risk")


def _prior_order_outcomes(settled: DataFrame, cutoff: date) -> DataFrame:
    """Count prior outcomes per customer and order date. Windows hold at most one row per day."""
    outcome = F.when(F.col("order_date") <= cutoff, F.col("lost"))
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    prior_days = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        settled.dropna(subset="customer_id")
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(outcome).alias("lost_before"), F.sum(1 - outcome).alias("kept_before")
        )
        .withColumns(
            {
                name: F.sum(name).over(prior_days)
                for name in ("lost_before", "kept_before")
            }
        )
    )
