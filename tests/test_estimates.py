"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_shop import make_edge_case_rows
from tests.support import connect_duckdb, collect_sorted_rows, write_shop
from tillbook import open_shop
from tillbook.analytics import estimates, queries
from tillbook.definitions import with_common_tables


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def folder(request, spark, medium_tables, tmp_path_factory):
    if request.param == "typical":
        return medium_tables
    rows = make_edge_case_rows() if request.param == "awkward" else {}
    return write_shop(spark, tmp_path_factory.mktemp("shop"), **rows)


def run_reference_sql(folder, sql):
    return connect_duckdb(folder).sql(with_common_tables(sql)).fetchall()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_active_customers(spark, folder):
    orders_sql = """SELECT order_date, customer_id FROM headers
                WHERE status = 'Completed' AND customer_id NOTNULL AND year(order_date) <= 2025"""
    buyers = group_by_key(run_reference_sql(folder, orders_sql))
    actual = collect_sorted_rows(queries.approx_active_customers(spark, folder))
    assert [row[0] for row in actual] == sorted(buyers)
    for day, order_count, buyers_1d, buyers_30d in actual:
        recent_buyers = set().union(
            *(
                ids
                for order_date, ids in buyers.items()
                if 0 <= (day - order_date).days < 30
            )
        )
        assert order_count == len(buyers[day])
        assert buyers_1d == pytest.approx(len(set(buyers[day])), rel=0.05, abs=2)
        assert buyers_30d == pytest.approx(len(recent_buyers), rel=0.05, abs=2)


def test_saturated_sketches_have_bounded_size_and_ignore_repeat_orders(spark):
    def estimate_buyers(orders_df):
        sketches_df = estimates.build_daily_buyer_sketches(orders_df)
        assert sketches_df.agg(F.max(F.length("buyers"))).first()[0] <= 256 * 1024
        return collect_sorted_rows(
            estimates.active_customers(sketches_df).select("buyers_1d", "buyers_30d")
        )

    orders_df = spark.range(400_000).selectExpr(
        "id AS customer_id",
        "DATE '2024-01-01' + int(id % 2) AS order_date",
        "'Completed' AS status",
    )
    baseline = estimate_buyers(orders_df)
    assert max(buyers_30d for _, buyers_30d in baseline) == pytest.approx(
        400_000, rel=0.05
    )
    assert (
        estimate_buyers(
            orders_df.union(orders_df.where("customer_id % 3 = 0")).repartition(3)
        )
        == baseline
    )


def test_order_value_quantiles(spark, folder):
    orders_sql = """SELECT month, sum(amount)::VARCHAR::DOUBLE AS value FROM sales
                WHERE year(order_date) <= 2025 GROUP BY month, order_id ORDER BY value"""
    values_by_month = group_by_key(run_reference_sql(folder, orders_sql))
    actual = collect_sorted_rows(queries.approx_order_value_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (month, len(v)) for month, v in values_by_month.items()
    )
    for month, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert quantile in values_by_month[month][max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitters(spark, folder):
    actual = collect_sorted_rows(queries.approx_heavy_keys(spark, folder))
    for column, table in {"product_id": "lines", "customer_id": "headers"}.items():
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY ALL"
        counts = Counter(dict(run_reference_sql(folder, sql)))
        row_count = counts.total()
        reported = {key: rest for name, key, *rest in actual if name == column}
        assert {
            key for key, count in counts.items() if count >= 0.005 * row_count
        } <= set(reported)
        for key, (estimate, total_rows) in reported.items():
            assert total_rows == row_count and counts[key] >= 0.004 * row_count
            assert abs(estimate - counts[key]) <= 0.001 * row_count


def test_finds_heavy_hitter_in_high_cardinality_column(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 ELSE id END"
    df = spark.range(1_000_000).selectExpr(
        f"{id_expr} AS product_id", "id AS customer_id"
    )
    assert collect_sorted_rows(estimates.find_heavy_hitters(df, df)) == [
        ("product_id", -1, pytest.approx(5000, abs=300), 1_000_000)
    ]


def test_category_overlap(spark, folder):
    purchases_sql = """SELECT category_key, customer_id FROM bought JOIN products USING (product_id)
                   WHERE category_key <> '' AND customer_id NOTNULL"""
    buyers = {
        category: set(ids)
        for category, ids in group_by_key(
            run_reference_sql(folder, purchases_sql)
        ).items()
    }
    actual = collect_sorted_rows(queries.approx_category_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for category_a, category_b, union_size, intersection_size in actual:
        tolerance = max(2, 0.05 * len(buyers[category_a] | buyers[category_b]))
        assert (
            abs(union_size - len(buyers[category_a] | buyers[category_b])) <= tolerance
        )
        assert (
            abs(intersection_size - len(buyers[category_a] & buyers[category_b]))
            <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_copurchase_rank(spark, folder):
    weights = brute_force.count_cooccurrences(
        run_reference_sql(folder, "SELECT order_id, product_id FROM baskets")
    )
    actual = collect_sorted_rows(queries.product_copurchase_rank(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        Counter(item for item, _ in weights).items()
    )
    expected_scores = brute_force.page_rank(weights) if weights else {}
    assert {item: score for item, _, score in actual} == pytest.approx(
        expected_scores, rel=1e-3
    )


def test_category_overlap_is_independent_of_block_size(spark, small_tables):
    shop = open_shop(spark, small_tables)
    single_block_rows, multi_block_rows = (
        collect_sorted_rows(
            estimates.estimate_category_overlap(
                shop.products, shop.orders, shop.lines, block_size
            )
        )
        for block_size in (1000, 4)
    )
    assert multi_block_rows == single_block_rows and len(single_block_rows) > 20
