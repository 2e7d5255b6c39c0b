"""Exact item co-occurrence counts across baskets.

A regular basket has at most `TILE_SIZE` items, so its pair count is a bounded multiple of its row
count. A bulk basket would produce quadratically many pairs, so it is never collected in one task.
Each item's largest bulk baskets are deferred and only probed for partners found elsewhere, and the
rest are split into tiles that are joined in parallel. No basket is truncated or skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.operators.multisets import find_duplicate_multisets
from tillbook.operators.ranking import top_per_group
from tillbook.sources.scratch import materialize, materialize_all

TILE_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Basket data prepared for co-occurrence counting by `split_baskets`.

    `pairs` has one row per `item` < `partner` with the number of regular `baskets` they share.
    `bulk` has one row per bulk `basket` and distinct `item`, with the basket's `size`.
    `items` has one row per `item` with its total number of `baskets`.
    """

    pairs: DataFrame
    bulk: DataFrame
    items: DataFrame
    tile_size: int


def split_baskets(df: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
    """Split (`basket`, `item`) rows by basket size. Allows duplicates; scans `df` repeatedly."""
    large_baskets = materialize(
        df.groupBy("basket").count().where(F.col("count") > tile_size), "large"
    )
    regular = (
        join_aggregate(df, large_baskets, ["basket"], "left_anti")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .drop("basket")
    )
    bulk_items = (
        join_aggregate(df, large_baskets, ["basket"])
        .select("basket", "item")
        .distinct()
    )
    bulk = join_aggregate(
        bulk_items,
        bulk_items.groupBy("basket").agg(F.count("*").alias("size")),
        ["basket"],
    )
    regular, bulk = materialize_all([regular, bulk], "baskets")

    pairs = (
        regular.selectExpr("items", "posexplode(items) AS (position, item)")
        .selectExpr(
            "item", "explode(slice(items, position + 2, size(items))) AS partner"
        )
        .groupBy("item", "partner")
    )
    items = (
        bulk.select("item").union(regular.selectExpr("explode(items)")).groupBy("item")
    )
    counts = (grouped.agg(F.count("*").alias("baskets")) for grouped in (pairs, items))
    pairs, items = materialize_all(counts, "counts")
    return Baskets(pairs, bulk, items, tile_size)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    return pairs.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "baskets"
    )


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the `item` < `partner` pairs that share at least `min_baskets`, with their counts.

    Such a pair shares a basket that is not among the `min_baskets - 1` largest of either item,
    so deferring those baskets loses no pairs (prefix filtering).
    """
    deferred = _largest_baskets(baskets.bulk, min_baskets - 1)
    remaining = baskets.bulk.join(deferred, ["basket", "item"], "left_anti")
    bulk_pairs = _expand_basket_pairs(remaining, remaining, baskets.tile_size).where(
        "item < partner"
    )
    partial_counts = _sum_pair_counts(
        baskets.pairs.union(bulk_pairs.withColumn("baskets", F.lit(1)))
    )
    candidates = materialize(
        _add_deferred_baskets(partial_counts, deferred, min_baskets), "pairs"
    )
    deferred_matches = (
        candidates.withColumn("basket", F.explode("aside"))
        .withColumn(
            "sought", F.expr("if(array_contains(of_item, basket), partner, item)")
        )
        .join(baskets.bulk.selectExpr("basket", "item AS sought"), ["basket", "sought"])
        .selectExpr("item", "partner", "1")
    )
    totals = _sum_pair_counts(
        candidates.select("item", "partner", "baskets").union(deferred_matches)
    )
    return totals.where(F.col("baskets") >= min_baskets)


def partner_counts(baskets: Baskets) -> DataFrame:
    """Return the exact number of distinct partners for each `item` that has any.

    Items in exactly the same bulk baskets have the same partners there, so one item represents
    the whole `group`. The partner count in a group's largest basket follows from that basket's
    size, so only its other baskets are expanded into pairs, at the group level.
    """
    groups = _group_equivalent_items(baskets.bulk)
    group_sizes = groups.groupBy(F.col("group").alias("partner")).agg(
        F.count("*").alias("partners")
    )
    bulk = join_aggregate(
        baskets.bulk, groups.where("item = group"), ["item"], "left_semi"
    )
    bulk = materialize(bulk, "bulk")
    largest = _largest_baskets(bulk, 1)

    def exclude_largest_basket_pairs(pairs: DataFrame) -> DataFrame:
        return join_aggregate(pairs, largest, ["item"], "left").join(
            bulk.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
            "left_anti",
        )

    remaining = bulk.join(largest, ["basket", "item"], "left_anti")
    extra_pairs = exclude_largest_basket_pairs(
        _expand_basket_pairs(remaining, bulk, baskets.tile_size).distinct()
    )
    extra_pairs = materialize(extra_pairs.select("item", "partner"), "partners")
    bulk_counts = (
        largest.selectExpr("item AS group", "size - 1 AS partners")
        .union(
            join_aggregate(extra_pairs, group_sizes, ["partner"]).select(
                "item", "partners"
            )
        )
        .groupBy("group")
        .agg(F.sum("partners").alias("partners"))
    )

    # Count a pair from a regular basket only if its items' groups share no bulk basket.
    pairs = baskets.pairs.selectExpr("item AS one", "partner AS other")
    pairs = pairs.join(groups.toDF("one", "item"), "one", "left")
    pairs = pairs.join(groups.toDF("other", "partner"), "other", "left")
    pairs = pairs.withColumns(
        {"item": F.coalesce("item", "one"), "partner": F.coalesce("partner", "other")}
    )
    regular_only_pairs = exclude_largest_basket_pairs(pairs).join(
        extra_pairs, ["item", "partner"], "left_anti"
    )
    return (
        join_aggregate(groups, bulk_counts, ["group"])
        .select("item", "partners")
        .union(regular_only_pairs.selectExpr("explode(array(one, other))", "1"))
        .groupBy("item")
        .agg(F.sum("partners").alias("partner_count"))
        .where("partner_count > 0")
    )


def _group_equivalent_items(bulk: DataFrame) -> DataFrame:
    """Map each bulk `item` to its `group`: the smallest item with the same set of bulk baskets."""
    duplicates = find_duplicate_multisets(bulk, "item", ["basket"]).selectExpr(
        "owner AS item", "original"
    )
    items = bulk.select("item").distinct().join(duplicates, "item", "left")
    return materialize(
        items.selectExpr("item", "coalesce(original, item) AS group"), "groups"
    )


def _expand_basket_pairs(
    probe_items: DataFrame, bulk: DataFrame, tile_size: int
) -> DataFrame:
    """Pair each `item` in `probe_items` with every other member of its basket, as `partner`."""
    num_tiles = f"ceil(size / {tile_size})"
    replicated = probe_items.selectExpr(
        "basket", "item", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    tiled = bulk.selectExpr(
        "basket", "item AS partner", f"pmod(xxhash64(item), {num_tiles}) AS tile"
    )
    joined = replicated.join(tiled.hint("merge"), ["basket", "tile"])
    return joined.where("item != partner").select("item", "partner")


def _largest_baskets(bulk: DataFrame, n: int) -> DataFrame:
    return top_per_group(bulk, ["item"], [F.desc("size"), "basket"], n).drop("place")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "partner").agg(F.sum("baskets").alias("baskets"))


def _add_deferred_baskets(
    partial_counts: DataFrame, deferred: DataFrame, min_baskets: int
) -> DataFrame:
    """Add both items' deferred baskets as `aside` and keep pairs that could reach `min_baskets`."""
    basket_lists = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("of_item")
    )
    joined = join_aggregate(partial_counts, basket_lists, ["item"], "left")
    joined = join_aggregate(
        joined, basket_lists.toDF("partner", "of_partner"), ["partner"], "left"
    )
    all_deferred = F.array_union(
        F.coalesce("of_item", F.array()), F.coalesce("of_partner", F.array())
    )
    return joined.withColumn("aside", all_deferred).where(
        f"baskets + size(aside) >= {min_baskets}"
    )
