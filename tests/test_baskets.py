"""Tests for frequent itemset mining on adversarial baskets."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

from tests.support import make_shop, collect_sorted_rows
from tillbook.analytics.baskets import find_frequent_itemsets


def collect_frequent_itemsets(spark, baskets, **thresholds):
    order_items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    shop = make_shop(
        spark,
        products=[(product, None, None, None) for product in set().union(*baskets)],
        orders=[(order, None, None, "Completed") for order in range(len(baskets))],
        lines=[(line_id, *item, 1, None) for line_id, item in enumerate(order_items)],
    )
    itemsets_df = find_frequent_itemsets(
        shop.products, shop.orders, shop.lines, **thresholds
    )
    return {ids: count for ids, _, count, _ in collect_sorted_rows(itemsets_df)}


def test_itemsets_of_all_sizes_match_brute_force(spark):
    rng = Random(8)
    baskets = [rng.choices(range(5, 15), k=rng.randint(1, 8)) for _ in range(94)]
    baskets += [range(7, 14)] * 6
    subset_counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets
        for size in range(2, 9)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = {ids: count for ids, count in subset_counts.items() if count >= 6}
    assert "7,8,9,10,11,12,13" in expected
    assert (
        collect_frequent_itemsets(spark, baskets, min_support=Fraction(6, 100))
        == expected
    )


def test_handles_basket_with_thousands_of_frequent_products(spark):
    pairs = [(first, first + 1) for first in range(0, 2000, 2)]
    actual = collect_frequent_itemsets(
        spark, [*pairs * 4, range(2000)], min_support=Fraction(1, 1000)
    )
    assert actual == {f"{first},{second}": 5 for first, second in pairs}
