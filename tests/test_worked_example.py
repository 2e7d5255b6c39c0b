"""Test the standard analyses, checks and reports against hand-calculated results."""

from datetime import date

import pytest

from tests.support import collect_rows, collect_sorted_rows
from tillbook import open_shop
from tillbook.catalog import discover_queries
from tillbook.quality import standard

QUERIES = discover_queries()

EXPECTED_ORDERED = {
    "dq_duplicate_customers": [
        ("DQ1_DUPLICATE_CUSTOMER", "HIGH", "ann lee", "ann@example.com", 2, "1,2")
    ],
    "dq_missing_values": [
        ("DQ2_MISSING_EMAIL", "MEDIUM", 2, 50.0),
        ("DQ2_MISSING_CITY", "LOW", 1, 25.0),
    ],
    "dq_orphaned_rows": [
        ("DQ4_ORPHANED_ORDER_CUSTOMER", "CRITICAL", 2),
        ("DQ4_ORPHANED_ORDERITEM_PRODUCT", "CRITICAL", 1),
    ],
    "dq_invalid_values": [
        ("DQ5_NEGATIVE_PRICE", "HIGH", 1),
        ("DQ5_NULL_PRICE", "MEDIUM", 1),
        ("DQ5_NEGATIVE_QUANTITY", "HIGH", 1),
    ],
    "dq_future_orders": [("DQ7_FUTURE_DATED_ORDER", "HIGH", 108, date(2031, 1, 1))],
    "dq_scorecard": [
        ("Duplicate customers", 1),
        ("Missing emails", 2),
        ("Orphaned order->customer", 2),
        ("Orphaned item->product", 1),
        ("Negative prices", 1),
        ("Negative quantities", 1),
        ("Future-dated orders", 1),
    ],
}

EXPECTED_UNORDERED = {
    "dq_inconsistent_spellings": [
        ("DQ3_INCONSISTENT_CATEGORY", "MEDIUM", "office", "Office,office", 2),
        ("DQ3_INCONSISTENT_CITY", "MEDIUM", "oslo", "Oslo,Oslo ,oslo", 3),
    ],
    "dq_price_mismatch": [
        ("DQ6_PRICE_MISMATCH", "MEDIUM", 4, 10, 12.0, 10.0, 2.0),
        ("DQ6_PRICE_MISMATCH", "MEDIUM", 10, 13, 0.0, -5.0, 5.0),
    ],
}


@pytest.fixture
def shop(spark, example):
    return open_shop(spark, example)


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_result(spark, example, name):
    assert collect_rows(QUERIES[name](spark, example)) == EXPECTED_ORDERED[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_result(spark, example, name):
    assert (
        collect_sorted_rows(QUERIES[name](spark, example)) == EXPECTED_UNORDERED[name]
    )
