"""Predict the probability that a buyer orders again in the next quarter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.conventions import TRAINING_CUTOFF
from tillbook.models.training import HELD_OUT_MONTHS, months_after, train_and_evaluate
from tillbook.sources.store import Store

FEATURES = (
    "ln(past_orders)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
    "log1p(orders_last_quarter)",
    "log1p(orders_last_year)",
)


def build_buyer_features(
    customers: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Build buyer features at `as_of_date`, with a `bought_again` label for the next quarter."""
    days_ago = F.datediff(F.lit(as_of_date), "order_date")
    order_age = F.when(days_ago >= 0, days_ago)
    features = (
        sales.completed(orders, until=months_after(as_of_date, HELD_OUT_MONTHS))
        .groupBy("customer_id")
        .agg(
            F.count(order_age).alias("past_orders"),
            F.min(order_age).alias("days_since_last"),
            F.max(order_age).alias("days_since_first"),
            F.count_if(order_age < 91).alias("orders_last_quarter"),
            F.count_if(order_age < 365).alias("orders_last_year"),
            F.bool_or(days_ago < 0).cast("int").alias("bought_again"),
        )
    )
    return sales.filter_known_customers(features.where("past_orders > 0"), customers)


def predict_repeat_purchases(
    store: Store,
    customers: DataFrame,
    orders: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the quarter ending at `cutoff` and predict repeat purchases in the next quarter."""
    past_orders = orders.where(F.col("order_date") <= cutoff)
    training = build_buyer_features(
        customers, past_orders, months_after(cutoff, -HELD_OUT_MONTHS)
    )
    held_out = build_buyer_features(customers, orders, cutoff)
    predictions = train_and_evaluate(
        store, training, held_out, FEATURES, "bought_again"
    )
    return predictions.select(
        "customer_id", "past_orders", "bought_again", "probability"
    )
