"""Analytics queries over a folder of tables. Monetary values are returned as doubles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import baskets, estimates, products
from tillbook.conventions import CLOSING_DATE, PERIOD_END, PERIOD_START
from tillbook.functions.money import cast_decimals_to_double
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import open_shop


def revenue_bridge(
    spark: SparkSession, folder: str, until: date = CLOSING_DATE
) -> DataFrame:
    """Decompose monthly revenue growth into volume, price and product range effects."""
    shop = open_shop(spark, folder)
    return cast_decimals_to_double(
        products.revenue_bridge(shop.orders, shop.lines, until)
    )


def idle_products(spark: SparkSession, folder: str) -> DataFrame:
    """List products with no sales in the last 90 days as candidates for delisting."""
    shop = open_shop(spark, folder)
    return cast_decimals_to_double(
        products.idle_products(shop.products, shop.orders, shop.lines)
    )


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List co-purchased product pairs with their lift."""
    shop = open_shop(spark, folder)
    return baskets.basket_product_pairs(shop.products, shop.orders, shop.lines)


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    shop = open_shop(spark, folder)
    return baskets.find_frequent_itemsets(shop.products, shop.orders, shop.lines)


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    shop = open_shop(spark, folder)
    return baskets.compute_copurchase_rank(shop.products, shop.orders, shop.lines)


def approx_active_customers(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and use them to estimate daily and 30-day distinct buyers."""
    sketches = estimates.build_daily_buyer_sketches(open_shop(spark, folder).orders)
    with output_store(spark, out).publish() as draft:
        draft.replace("daily_buyers", sketches)
    return estimates.active_customers(draft.read("daily_buyers"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per month."""
    shop = open_shop(spark, folder)
    return estimates.estimate_order_value_quantiles(shop.orders, shop.lines)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot product and customer keys that cause data skew in other jobs."""
    shop = open_shop(spark, folder)
    return estimates.find_heavy_hitters(shop.orders, shop.lines)


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories."""
    shop = open_shop(spark, folder)
    return estimates.estimate_category_overlap(shop.products, shop.orders, shop.lines)
