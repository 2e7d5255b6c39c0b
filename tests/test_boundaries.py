"""Boundary tests with hand-computed results: ties, nulls, gaps and cutoff dates."""

from datetime import date, datetime

import pytest

from tests.support import collect_sorted_rows, write_shop
from tillbook.catalog import discover_queries

COMPLETED = "Completed"


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            discover_queries()[query_name](spark, write_shop(spark, tmp_path, **tables))
        )

    return run_query


def make_customers(*ids, signup_date="2025-01-01", city="Oslo"):
    return [
        (customer_id, f"Person {customer_id}", None, city, signup_date)
        for customer_id in ids
    ]


def make_products(*ids, category="Toys", price=1.0):
    return [(product_id, f"Thing {product_id}", category, price) for product_id in ids]


def make_sales(*rows):
    """Build a completed single-line order per (customer, day, product, quantity, price) row."""
    return {
        "orders": [
            (n, customer, day, COMPLETED) for n, (customer, day, *_) in enumerate(rows)
        ],
        "lines": [(n, n, *line) for n, (_, _, *line) in enumerate(rows)],
    }


def at(day, hour=0):
    return datetime(2025, 1, day, hour)


def test_product_pairs_require_three_distinct_baskets(answer):
    baskets = [[1, 2, 3, 3], [2, 1, 3], [1, 2, 9], [1], [9], [4]]
    order_items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    assert answer(
        "basket_product_pairs",
        products=make_products(1, 2, 3, 4),
        orders=[(order, None, None, COMPLETED) for order in range(6)],
        lines=[(n, *item, 1, None) for n, item in enumerate(order_items)],
    ) == [(1, 2, 3, 4, 3, 1.25)]


def test_sales_cube_counts_distinct_orders_and_keeps_null_dimensions(answer):
    cube = answer(
        "sales_cube",
        customers=make_customers(1, city=None),
        products=make_products(1, category=" A") + make_products(2, category="b"),
        orders=[(1, 1, None, COMPLETED)],
        lines=[(1, 1, 1, -1, 2.0), (2, 1, 2, 1, None)],
    )
    grains = "total", "month", "city", "month+city"
    rollup_rows = [(grain, None, None, None, -2, 1, 1) for grain in grains]
    category_rows = [
        (f"{grain_prefix}category", None, None, category, revenue, 1, 1)
        for grain_prefix in ("", "month+", "city+", "month+city+")
        for category, revenue in [("a", -2), ("b", 0)]
    ]
    assert set(cube) == {*rollup_rows, *category_rows} and len(cube) == 12


def test_monthly_trend_counts_multiple_defects_per_line_with_one_cent_tolerance(answer):
    assert answer(
        "dq_monthly_trend",
        customers=make_customers(1),
        products=make_products(1),
        orders=[(1, 1, "soon", None)],
        lines=[
            (1, 1, 1, -2, 1.02),
            (2, 1, 1, 1, 1.01),
            (3, 1, None, 1, None),
            (4, 1, 1, 0, 1.0),
            (5, 9, 9, -1, 1.0),
        ],
    ) == [
        (None, "negative_quantity", 4, 1, 0.25, 2.04),
        (None, "orphan_customer", 4, 0, 0, 0),
        (None, "orphan_product", 4, 1, 0.25, 0),
        (None, "price_mismatch", 4, 1, 0.25, 2.04),
    ]


def test_column_profile_distinguishes_null_from_blank(answer):
    values = [
        ("", 0.0),
        ("  ", -0.0),
        ("\t😀é", float("nan")),
        (None, float("nan")),
        ("", None),
    ]
    products = [(n, name, None, price) for n, (name, price) in enumerate(values)]
    profile = {
        row[:2]: row[2:] for row in answer("dq_column_profile", products=products)
    }
    assert len(profile) == 18
    assert profile["shop_products", "product_name"] == (5, 1, 3, 2, 3, 3)
    assert profile["shop_products", "category"] == (5, 5, 0, 0, 0, None)
    assert profile["shop_products", "unit_price"] == (5, 1, 2, 2, None, None)
    assert profile["shop_orders", "order_id"] == (0, 0, 0, 0, None, None)


def test_order_on_signup_date_is_valid(answer):
    assert answer(
        "dq_order_consistency",
        customers=make_customers(1),
        orders=[
            (1, 1, "2025-01-01", COMPLETED),
            (2, 1, "2024-12-31", "completed"),
            (3, 1, "2025-02-30", None),
        ],
        lines=[(7, 1, 1, 1, 1.0), (8, 2, 1, 1, 1.0), (9, None, 1, 1, 1.0)],
    ) == [
        ("line_without_order", 9),
        ("order_before_signup", 2),
        ("order_without_lines", 3),
        ("undated_order", 3),
        ("unknown_status", 2),
        ("unknown_status", 3),
    ]


def test_duplicate_orders_require_same_multiset_of_lines(answer):
    baskets = {
        1: [5, 5, None],
        2: [None, 5, 5],
        3: [5, None, None],
        4: [5, 5, None],
        5: [],
        6: [],
    }
    order_items = [(order, product) for order in baskets for product in baskets[order]]
    assert answer(
        "dq_duplicate_orders",
        orders=[(order, 1, f"2025-01-0{1 + (order == 4)}", None) for order in baskets],
        lines=[(n, *item, 1, None) for n, item in enumerate(order_items)],
    ) == [(2, 1, 3)]


def test_as_of_price_is_effective_for_entire_log_date(answer):
    prices_by_day = {
        "2025-01-01": 2.0,
        "2025-01-02": 2.01,
        "2025-01-03": 2.02,
        None: 2.0,
    }
    price_log = [(2, 1, 2.0, at(2, 23)), (1, 1, 9.0, at(2, 23)), (3, 1, None, at(3))]
    tables = make_sales(*((1, day, 1, 1, prices_by_day[day]) for day in prices_by_day))
    assert answer("dq_price_as_of_order", price_log=price_log, **tables) == [
        (0, 2.0, None, "unknown"),
        (1, 2.01, 2.0, "match"),
        (2, 2.02, 2.0, "mismatch"),
        (3, 2.0, None, "unknown"),
    ]


def test_quantity_at_iqr_threshold_is_not_an_outlier(answer):
    quantities = [1, 1, 1, 2, 2, 2, 5, 6, 0, -9, None]
    lines = [(n, 1, 7, quantity, 1.0) for n, quantity in enumerate(quantities)]
    assert answer("dq_quantity_outliers", lines=lines) == [(7, 7, 6, 1, 2)]


def test_product_becomes_idle_at_ninety_days(answer):
    tables = make_sales(
        (1, "2025-10-02", 1, 2, 3.0),
        (1, "2025-10-03", 2, 1, 1.0),
        (1, "2026-01-01", 3, 1, 1.0),
    )
    assert answer("idle_products", products=make_products(1, 2, 3), **tables) == [
        (1, date(2025, 10, 2), 90, 6),
        (3, None, None, 0),
    ]


def test_lines_with_null_product_id_have_no_price_effect(answer):
    tables = make_sales(
        (1, "2025-11-30", None, 1, 10.0),
        (1, "2025-12-01", None, 1, 500.0),
        (1, "2025-11-30", 1, 2, 5.0),
        (1, "2025-12-31", 1, 3, 6.0),
    )
    assert answer("revenue_bridge", **tables) == [
        ("2025-11", 0, 0, 0, 20, 20),
        ("2025-12", 20, 5, 3, 490, 518),
    ]


def test_duplicate_line_values_use_null_safe_equality(answer):
    line_values = [(1, None, 2, 1.0), (1, 5, None, None), (None, 5, 1, 1.0)] * 2 + [
        (2, None, 2, 1.0)
    ]
    lines = [(n, *values) for n, values in enumerate(line_values)]
    assert answer("dq_repeated_lines", lines=lines) == [(3, 0, 1, 2), (4, 1, 1, None)]


def test_duplicate_products_require_non_blank_name_and_same_price(answer):
    listings = [("Pen", 1.0), (" PEN ", 1.004), ("pen", 1.01), (" ", 1.0), ("", 1.0)]
    listings += [("Cup", None)] * 2
    products = [(n, name, None, price) for n, (name, price) in enumerate(listings)]
    assert answer("dq_duplicate_products", products=products) == [(1, 0, "pen", 1)]


def test_catalogue_drift_flags_null_price_even_without_log_entry(answer):
    products = make_products(1, 2, price=None) + make_products(3, 4, 5)
    price_log = [
        (1, 2, 3.0, at(1)),
        (2, 4, 1.0, at(2)),
        (3, 4, 9.0, at(1)),
        (4, 5, 1.01, at(1)),
    ]
    assert answer("dq_catalogue_drift", products=products, price_log=price_log) == [
        (1, None, None, None),
        (2, None, 3, at(1)),
        (5, 1, 1.01, at(1)),
    ]


def test_date_is_ambiguous_if_day_and_month_can_be_swapped(answer):
    raw_dates = [
        "2025-01-02",
        None,
        "02/01/2025",
        "13/01/2025",
        "2025-3-3",
        "30/02/2025",
    ]
    orders = [(n, 1, raw_date, COMPLETED) for n, raw_date in enumerate(raw_dates)]
    assert answer("recover_unreadable_dates", orders=orders) == [
        ("order_date", 2, "02/01/2025", date(2025, 1, 2), True),
        ("order_date", 3, "13/01/2025", date(2025, 1, 13), False),
        ("order_date", 4, "2025-3-3", date(2025, 3, 3), False),
        ("order_date", 5, "30/02/2025", None, None),
    ]
