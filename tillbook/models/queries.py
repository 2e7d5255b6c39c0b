"""Run the models on a folder of tables. Models and their metrics are saved to `out`, if given."""

from pyspark.sql import DataFrame, SparkSession
from tillbook.functions.money import cast_decimals_to_double
from tillbook.models.categories import train_category_model
from tillbook.models.forecast import forecast_category_revenue
from tillbook.models.order_loss import predict_order_losses
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import train_segment_model
from tillbook.sources.scratch import output_store, releasing_tables
from tillbook.sources.shop import open_shop


def repeat_purchase_model(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return each buyer's probability of ordering in the last quarter, with the actual outcome."""
    shop = open_shop(spark, folder)
    return predict_repeat_purchases(
        output_store(spark, out), shop.customers, shop.orders
    )


def order_loss_risk(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return the cancellation or refund risk and actual outcome of each last-quarter order."""
    shop = open_shop(spark, folder)
    return predict_order_losses(
        output_store(spark, out), shop.customers, shop.orders, shop.lines
    )


def product_category_model(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Predict categories from product names, to fill missing values and detect mislabelling."""
    return train_category_model(
        output_store(spark, out), open_shop(spark, folder).products
    )


def product_recommendations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Recommend ten products that each buyer has not purchased yet."""
    with releasing_tables(spark):
        return recommend_products(
            output_store(spark, out), *open_shop(spark, folder).database
        )


def category_revenue_forecast(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return each category's forecast and actual revenue for the last quarter."""
    shop = open_shop(spark, folder)
    store = output_store(spark, out)
    return cast_decimals_to_double(
        forecast_category_revenue(store, shop.products, shop.orders, shop.lines)
    )
