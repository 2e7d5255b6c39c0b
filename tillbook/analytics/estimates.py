"""Approximate aggregations using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.conventions import CLOSING_DATE
from tillbook.functions.dates import format_month, truncate_to_month
from tillbook.functions.money import to_money
from tillbook.functions.text import match_key
from tillbook.operators.joins import union_all
from tillbook.operators.keys import heavy_keys
from tillbook.operators.ordered import with_row_number
from tillbook.sources.scratch import materialize

# 2^14 hashes: at most 256 KB per sketch, with a standard error of 0.8%.
THETA_LOG_SIZE = 14

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_LOG_SIZE = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Allowing for sketch error, this reports every ID in at least 0.5% of rows and none below 0.4%.
HEAVY_HITTER_MIN_SHARE = 0.0045


def build_daily_buyer_sketches(
    orders: DataFrame, until: date = CLOSING_DATE
) -> DataFrame:
    """Build a daily order count and buyer sketch from completed orders with a customer ID.

    Theta sketches are used because, once merged, their estimates depend only on the set of
    customers, not on row order or row count.
    """
    return (
        sales.completed(orders, until)
        .dropna(subset="customer_id")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.theta_sketch_agg("customer_id", THETA_LOG_SIZE).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct buyers per day and over a trailing window of `days`, from sketches only."""
    is_same_day = F.col("days_later") == 0

    def estimate_distinct(sketch):
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, THETA_LOG_SIZE))

    return (
        sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("order_date", "days_later").alias("order_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("order_count"))).alias("order_count"),
            estimate_distinct(F.when(is_same_day, F.col("buyers"))).alias("buyers_1d"),
            estimate_distinct("buyers").alias(f"buyers_{days}d"),
        )
        .dropna(subset="order_count")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, lines: DataFrame, until: date = CLOSING_DATE
) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 order value for orders with sales."""
    probs = list(ORDER_VALUE_QUANTILES.values())
    quantiles = F.percentile_approx(
        to_money("amount").cast("double"), probs, QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    return (
        sales.get_orders_with_sales(orders, lines, until)
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(format_month("month").alias("month"), "order_count", *quantile_cols)
    )


def find_heavy_hitters(
    orders: DataFrame, lines: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy-hitter products in lines and customers in orders, such as catch-all accounts."""
    return union_all(
        heavy_keys(df, key_col, min_share).select(F.lit(key_col).alias("field"), "*")
        for key_col, df in {"product_id": lines, "customer_id": orders}.items()
    )


def estimate_category_overlap(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    sketches_per_block: int = 128,
) -> DataFrame:
    """Estimate buyer union and intersection sizes for each pair of normalized categories.

    The self-join uses only one sketch per category. Sketches are grouped into blocks, and each
    block is joined to itself and all earlier blocks, so a sketch is shuffled once per block rather
    than once per pair.
    """
    sketches = (
        sales.filter_positive_quantity(lines)
        .join(sales.completed(orders).dropna(subset="customer_id"), "order_id")
        .join(
            products.select("product_id", match_key("category").alias("category")),
            "product_id",
        )
        .dropna(subset="category")
        .groupBy("category")
        .agg(F.hll_sketch_agg("customer_id", HLL_LOG_SIZE).alias("sketch"))
        .withColumn("buyers", F.hll_sketch_estimate("sketch"))
    )
    blocks = materialize(
        with_row_number(sketches, ["category"], "number")
        .groupBy(F.expr(f"(number - 1) div {sketches_per_block}").alias("block"))
        .agg(F.collect_list(F.struct("category", "sketch", "buyers")).alias("members")),
        "sketches",
    )
    block_pairs = blocks.selectExpr(
        "block AS later", "explode(sequence(0, block)) AS earlier"
    )
    overlap = F.expr(
        "least(either_buyers, greatest(0, buyers_a + buyers_b - either_buyers))"
    )
    return (
        block_pairs.join(blocks.toDF("earlier", "ones").hint("merge"), "earlier")
        .join(blocks.toDF("later", "others").hint("merge"), "later")
        .selectExpr("inline(ones) AS (category_a, sketch_a, buyers_a)", "others")
        .selectExpr("*", "inline(others) AS (category_b, sketch_b, buyers_b)")
        .where("category_a < category_b")
        .withColumn(
            "either_buyers", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
        )
        .select(
            "category_a", "category_b", "either_buyers", overlap.alias("shared_buyers")
        )
    )
