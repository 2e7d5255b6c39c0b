"""Market basket analysis.

A *basket* is the set of catalog products with a positive quantity in one completed order.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.operators.centrality import basket_page_rank
from tillbook.operators.cooccurrence import (
    frequent_pairs,
    partner_counts,
    split_baskets,
)
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import join_aggregate
from tillbook.operators.keys import key_counts
from tillbook.operators.spreading import lookup_join
from tillbook.session import map_concurrently
from tillbook.sources.scratch import materialize, output_store, releasing_tables


def get_basket_lines(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return qualifying order lines as `basket` and `item`, with the customer and order date."""
    return (
        lookup_join(
            sales.filter_positive_quantity(lines), products, "product_id", "left_semi"
        )
        .join(sales.completed(orders), "order_id")
        .selectExpr(
            "order_id AS basket", "product_id AS item", "customer_id", "order_date"
        )
    )


def basket_product_pairs(
    products: DataFrame, orders: DataFrame, lines: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    basket_items = _materialize_basket_items(products, orders, lines)
    baskets = split_baskets(basket_items)
    total_baskets = key_counts(basket_items, "basket").select("distinct_keys").scalar()
    pairs = frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    pairs = join_aggregate(
        pairs, baskets.items.toDF("product_a", "a_baskets"), ["product_a"]
    )
    pairs = join_aggregate(
        pairs, baskets.items.toDF("product_b", "b_baskets"), ["product_b"]
    )
    return pairs.withColumn(
        "lift", F.expr("pair_baskets / a_baskets / b_baskets") * total_baskets
    )


def find_frequent_itemsets(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return all itemsets of two or more products that meet `min_support` and `min_baskets`."""
    basket_items = _materialize_basket_items(products, orders, lines)
    total_baskets = key_counts(basket_items, "basket").first().distinct_keys
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return frequent_itemsets(basket_items, min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def compute_copurchase_rank(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the co-purchase degree and PageRank of each product bought with another product."""
    spark = lines.sparkSession
    with releasing_tables(spark), output_store(spark, None).publish() as draft:
        baskets = split_baskets(_materialize_basket_items(products, orders, lines))
        degrees, scores = map_concurrently(
            spark,
            lambda metric_fn: materialize(metric_fn(baskets), "products"),
            [partner_counts, basket_page_rank],
        )
        draft.replace(
            "ranks",
            degrees.join(scores, "item").withColumnRenamed("item", "product_id"),
        )
    return draft.read("ranks")


def _materialize_basket_items(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    return materialize(
        get_basket_lines(products, orders, lines).select("basket", "item"), "baskets"
    )
