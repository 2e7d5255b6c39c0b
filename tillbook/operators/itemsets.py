"""Level-wise frequent itemset mining (Apriori).

An itemset is stored as a `prefix` and its greatest `item`. It can only be frequent if it is the
union of two frequent itemsets with the same prefix, so each pass extends only the previous pass's
results (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).

Spark's FP-growth is not used because its trees are recursive: a single basket of a few thousand
frequent items crashes the executor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join, join_aggregate, union_all
from tillbook.sources.scratch import materialize, materialize_with_metrics


def frequent_itemsets(df: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted sets of two or more `items` with a `baskets` count of at least `min_baskets`.

    `df` has `basket` and `item`, and may contain duplicates. Only items in at least `min_baskets`
    rows are collected per basket, so no array is longer than the row count over `min_baskets`.
    """
    common_items = df.groupBy("item").count().where(F.col("count") >= min_baskets)
    occurrences = semi_join(df, common_items, "item").withColumn(
        "prefix", F.array_repeat("item", 0)
    )
    levels = []
    while True:
        candidates = _extend_prefixes(
            materialize(_group_by_prefix(occurrences), "siblings")
        )
        counts = candidates.groupBy("prefix", "item").agg(F.count("*").alias("baskets"))
        frequent, metrics = materialize_with_metrics(
            counts.where(F.col("baskets") >= min_baskets), "sets", sets=F.count("*")
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] < len(levels) + 2:
            return union_all(levels).selectExpr(
                "array_append(prefix, item) AS items", "baskets"
            )
        occurrences = join_aggregate(
            candidates, frequent, ["prefix", "item"], "left_semi"
        )


def _group_by_prefix(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .where("size(items) > 1")
    )


def _extend_prefixes(prefix_groups: DataFrame) -> DataFrame:
    return prefix_groups.selectExpr(
        "*", "posexplode(items) AS (position, item)"
    ).selectExpr(
        "basket",
        "array_append(prefix, item) AS prefix",
        "explode(slice(items, position + 2, size(items))) AS item",
    )
