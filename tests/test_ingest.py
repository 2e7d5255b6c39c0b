"""Tests for data written by imports and merges. All people and malformed rows are synthetic."""

from datetime import datetime

import pytest
from tests.example_shop import ROWS
from tests.support import make_raw_df
from tillbook import open_shop
from tillbook.functions.money import cast_decimals_to_double
from tillbook.ingest import restatement
from tillbook.sources.schemas import CUSTOMERS, ITEM_UPLOADS, LINES, ORDER_FEED, ORDERS

ANN, _, BO, _ = ROWS["customers"]
NEW_CUSTOMER = (5, "Cy Oh", None, None, "31/01/2026")


def change(change_id, order_id, day, status="Completed", hour=1, is_deleted=False):
    changed_at = hour and datetime(2026, 1, 1, hour)
    return (
        change_id,
        order_id,
        1,
        day,
        status,
        is_deleted,
        changed_at,
        datetime(2026, 1, 2),
    )


def test_restatement_writes_only_affected_months_and_is_idempotent(
    spark, example, store
):
    shop = open_shop(spark, example)

    def restate(*changes):
        feed_df = make_raw_df(spark, ORDER_FEED, changes)
        monthly_df = restatement.restate_monthly_revenue(
            store, shop.orders, shop.lines, feed_df
        )
        latest_part_df = spark.read.parquet(
            store.latest().paths(restatement.MONTHLY_REVENUE_TABLE.name)[-1]
        )
        changed_df = (
            cast_decimals_to_double(monthly_df)
            .where("difference != 0")
            .select("month", "difference")
        )
        return dict(changed_df.collect()), {
            row.month for row in latest_part_df.collect()
        }

    move_to_may = change(1, 102, "2023-05-01")
    move_to_june = change(2, 102, "2023-06-01", hour=2)
    assert restate(move_to_may) == (
        {"2023-02": -60, "2023-05": 60},
        {"2023-02", "2023-05"},
    )
    assert restate(move_to_may) == ({"2023-02": -60, "2023-05": 60}, set())
    assert restate(move_to_may, move_to_june) == (
        {"2023-02": -60, "2023-06": 60},
        {"2023-05", "2023-06"},
    )
