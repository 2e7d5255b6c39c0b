"""Product recommendations for each customer.

The model is a set of pairwise association rules, mined from whole baskets of any size. A customer's
score for a product is the total confidence of the rules matched by their past purchases. Best
sellers break ties, and backfill the list when the rules yield too few candidates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.analytics.baskets import get_basket_lines
from tillbook.conventions import TRAINING_CUTOFF
from tillbook.models.training import (
    HELD_OUT_MONTHS,
    PREDICTIONS,
    months_after,
    report_quality,
)
from tillbook.operators.cooccurrence import (
    symmetrize_pairs,
    frequent_pairs,
    split_baskets,
)
from tillbook.operators.joins import join_aggregate, union_all
from tillbook.operators.ordered import split_ordered_blocks, running_sum
from tillbook.operators.ranking import top_per_group
from tillbook.operators.spreading import repartition_by_key
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

MIN_BASKETS = 3
MIN_CONFIDENCE = 0.05

# Pseudocount of baskets without the consequent, which down-weights the rules of rare products.
CONFIDENCE_SMOOTHING = 10

RANKS_PER_PAGE = 100

# Customers who bought more distinct products than this are hot keys, scored across multiple tasks.
OWNED_PER_TASK = 10_000

# Approximate size ratio of candidates to materialized purchases. Only used to size partitions.
CANDIDATE_GROWTH_FACTOR = 16


def recommend_products(
    store: Store,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    n: int = 10,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the top `n` unpurchased products for each buyer as of `cutoff`.

    The recommendations are also published, with the number of customers who bought one in the next
    quarter and the same count for a best-seller baseline.
    """
    orders_in_range = orders.where(
        F.col("order_date") <= months_after(cutoff, HELD_OUT_MONTHS)
    )
    purchases = get_basket_lines(
        products, sales.filter_known_customers(orders_in_range, customers), lines
    )
    purchases = materialize(purchases, "purchases")
    is_training = F.col("order_date") <= cutoff

    candidates = materialize(
        _top_candidates(purchases.where(is_training), n), "candidates"
    )
    recommendations = candidates.where(F.col("place") <= n).selectExpr(
        "customer_id", "place", "item AS product_id", "score"
    )
    best_sellers = candidates.where(F.col("seller_place") <= n)

    with store.publish() as draft:
        draft.replace(PREDICTIONS, recommendations)
        recommended_items = draft.read(PREDICTIONS).withColumnRenamed(
            "product_id", "item"
        )
        items_by_metric = {"hits": recommended_items, "baseline_hits": best_sellers}
        report_quality(
            draft, _count_hits(purchases.where(~is_training), items_by_metric)
        )
    return draft.read(PREDICTIONS)


def _top_candidates(purchases: DataFrame, n: int) -> DataFrame:
    """Return each customer's top `n` candidates by score (`place`) and popularity (`seller_place`).

    Except for hot keys, candidates are shuffled once, then scored and ranked within partitions.
    """
    purchased, rules = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(
            purchases.select("customer_id", "item").distinct(), "owned"
        ),
        lambda: materialize(_mine_association_rules(purchases), "rules"),
    )
    by_buyer_count = split_ordered_blocks(
        purchased.groupBy("item").count(), [F.desc("count"), "item"]
    )
    item_ranks = by_buyer_count.scan(rank=running_sum(F.lit(1))).rows.select(
        "rank", "item"
    )
    # Small enough to broadcast: at most one id per `OWNED_PER_TASK` purchases.
    hot_keys = (
        purchased.groupBy("customer_id").count().where(F.col("count") > OWNED_PER_TASK)
    )
    hot_keys = F.broadcast(materialize(hot_keys, "accounts"))
    hot_candidates, regular_candidates = (
        _generate_candidates(
            purchased.join(hot_keys, "customer_id", how), rules, item_ranks, n
        )
        for how in ("semi", "anti")
    )

    by_rank = [F.asc_nulls_last("rank"), "item"]
    sort_orders = {"place": [F.desc("score"), *by_rank], "seller_place": by_rank}
    window = Window.partitionBy("customer_id")
    rank_columns = {
        name: F.row_number().over(window.orderBy(*order))
        for name, order in sort_orders.items()
    }
    hot_scores = materialize(_score_candidates(hot_candidates), "candidates")
    hot_top_n = union_all(
        top_per_group(hot_scores, ["customer_id"], order, n)
        for order in sort_orders.values()
    )
    regular_scores = _score_candidates(
        repartition_by_key(regular_candidates, "customer_id", CANDIDATE_GROWTH_FACTOR)
    )
    ranked = union_all(
        df.withColumns(rank_columns)
        for df in (regular_scores, hot_top_n.drop("place").distinct())
    )
    return ranked.where(F.least(*rank_columns) <= n)


def _generate_candidates(
    purchased: DataFrame, rules: DataFrame, item_ranks: DataFrame, n: int
) -> DataFrame:
    """Return a row per matching rule, best seller and purchased product for each customer."""
    rule_matches = join_aggregate(purchased, rules, ["item"]).selectExpr(
        "customer_id", "partner AS item", "confidence AS score"
    )
    return (
        rule_matches.unionByName(
            _best_sellers(purchased, item_ranks, n), allowMissingColumns=True
        )
        .unionByName(
            purchased.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
        )
        .fillna({"score": 0.0, "is_owned": False})
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Return each customer's unpurchased products with rule `score` and best-seller `rank`."""
    return (
        candidates.groupBy("customer_id", "item")
        .agg(
            # Round so that floating-point summation order cannot break a tie.
            (F.rint(F.sum("score") * 1e9) / 1e9).alias("score"),
            F.min("rank").alias("rank"),
            F.bool_or("is_owned").alias("is_owned"),
        )
        .where("NOT is_owned")
    )


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    baskets = split_baskets(purchases)
    pairs = symmetrize_pairs(frequent_pairs(baskets, MIN_BASKETS))
    return (
        join_aggregate(pairs, baskets.items.toDF("item", "chances"), ["item"])
        .selectExpr(
            "item",
            "partner",
            f"baskets / (chances + {CONFIDENCE_SMOOTHING}) AS confidence",
        )
        .where(F.col("confidence") >= MIN_CONFIDENCE)
    )


def _best_sellers(purchased: DataFrame, item_ranks: DataFrame, n: int) -> DataFrame:
    """Return enough top products by buyer count to give each customer `n` unpurchased ones.

    A customer with k purchased products needs only the top k + n, so the work stays linear.
    Ranks are generated in pages, to spread customers who bought nearly everything across tasks.
    """
    end_of_page = f"least(page + {RANKS_PER_PAGE - 1}, count + {n})"
    return (
        purchased.groupBy("customer_id")
        .count()
        .selectExpr("*", f"explode(sequence(1, count + {n}, {RANKS_PER_PAGE})) AS page")
        .hint("rebalance")
        .selectExpr("customer_id", f"explode(sequence(page, {end_of_page})) AS rank")
        .join(item_ranks, "rank")
    )


def _count_hits(
    held_out: DataFrame, items_by_metric: dict[str, DataFrame]
) -> dict[str, int]:
    """For each recommendation set, count the customers who later bought a recommended product."""
    counts = union_all(
        recommended_items.join(held_out, ["customer_id", "item"], "left_semi").agg(
            F.lit(name).alias("name"), F.count_distinct("customer_id").alias("hits")
        )
        for name, recommended_items in items_by_metric.items()
    )
    return dict(counts.collect())
