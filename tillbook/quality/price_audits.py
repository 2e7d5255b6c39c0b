"""Audits of the prices charged on order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import DEFAULT_SEED
from tillbook.functions.draws import uniform
from tillbook.functions.money import PRICE_TYPE, from_cents
from tillbook.functions.text import normalize_text
from tillbook.ingest.price_history import filter_valid_entries
from tillbook.operators.as_of import join_as_of_day
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ranking import first_per_group, top_per_group
from tillbook.operators.spreading import hot_keys
from tillbook.quality import checks, standard
from tillbook.sources.scratch import materialize


def price_as_of_order(
    orders: DataFrame, lines: DataFrame, price_log: DataFrame
) -> DataFrame:
    """Compare each line's price with the catalogue price as of the end of its order date.

    Unlike the standard check, this does not report later price changes as mismatches.
    """
    entries = filter_valid_entries(price_log).withColumns(
        {"order_date": F.to_date("changed_at"), "logged_cents": F.col("price_cents")}
    )
    closing_prices = first_per_group(
        entries,
        ["product_id", "order_date"],
        [F.desc("changed_at"), F.desc("price_change_id")],
    )
    dated_lines = lines.join(
        orders.select("order_id", "order_date"), "order_id", "left"
    )
    is_mismatch = checks.differs(
        "price_cents", "logged_cents", standard.PRICE_TOLERANCE_CENTS
    )
    hot_product_ids = hot_keys(lines, "product_id")
    return join_as_of_day(
        dated_lines,
        closing_prices,
        "product_id",
        "order_date",
        "logged_cents",
        hot_product_ids,
    ).select(
        "order_item_id",
        from_cents(F.col("price_cents")).cast(PRICE_TYPE).alias("charged_price"),
        from_cents(F.col("logged_cents")).alias("logged_price"),
        F.when(is_mismatch, "mismatch")
        .when(~is_mismatch, "match")
        .otherwise("unknown")
        .alias("verdict"),
    )


def sample_price_mismatches(
    products: DataFrame,
    lines: DataFrame,
    per_category: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample price mismatches uniformly within each normalized category for manual review.

    Sampling is deterministic for a given seed. `group_size` is the category's total mismatch count.
    """
    products = products.withColumn("category", normalize_text("category"))
    mismatches = standard.mismatched_lines(products, lines)
    mismatches = materialize(
        mismatches["order_item_id", "category", "price_diff"], "mismatches"
    )
    random_order = [uniform(seed, "audit", "order_item_id"), "order_item_id"]
    sample = top_per_group(mismatches, ["category"], random_order, per_category)
    group_sizes = mismatches.groupBy("category").agg(F.count("*").alias("group_size"))
    return join_aggregate(sample.drop("place"), group_sizes, ["category"])
