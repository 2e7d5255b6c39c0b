"""Storage layouts that optimize orders and order lines for their most common queries."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import spend_over_parts
from tillbook.analytics.sales import compute_order_totals, join_order_totals
from tillbook.conventions import PERIOD_END, PERIOD_START
from tillbook.functions.dates import format_month
from tillbook.functions.money import coalesce_zero, priced, to_money
from tillbook.operators.joins import join_aggregate
from tillbook.session import map_concurrently
from tillbook.sources import layouts
from tillbook.sources.schemas import LINES, ORDERS
from tillbook.sources.shop import Shop
from tillbook.sources.store import Store, Version

log = logging.getLogger(__name__)

ORDERS_BY_DATE = "orders_by_date"
ORDERS_BY_ID = "orders_by_id"
LINES_BY_ORDER = "lines_by_order"


def build_layouts(
    shop: Shop,
    store: Store,
    *names: str,
    buckets: int | None = None,
    verify: Callable[[Version], None] = lambda version: None,
) -> Version:
    """Build the named layouts, skipping those already built from the same input files.

    Unless `buckets` is given, the bucket count scales with the size of the lines table. Joined
    layouts need matching bucket counts, so a layout with a different count is also rebuilt.
    If `verify` raises, the new version is not published.
    """
    sources = {ORDERS_BY_DATE: ORDERS, ORDERS_BY_ID: ORDERS, LINES_BY_ORDER: LINES}
    tables = {
        name: shop.typed(sources[name]).select(*sources[name].columns) for name in names
    }
    fingerprints = {name: layouts.files_fingerprint(df) for name, df in tables.items()}
    latest = store.latest()
    bucket_counts = {
        name: layouts.stored_bucket_count(latest, name)
        for name in names
        if name != ORDERS_BY_DATE
    }
    if bucket_counts and not buckets:
        buckets = max(layouts.choose_bucket_count(shop.lines), *bucket_counts.values())

    def is_current(name: str) -> bool:
        same_input = (
            fingerprints[name] is not None
            and latest.notes.get(name) == fingerprints[name]
        )
        return same_input and bucket_counts.get(name, buckets) == buckets

    stale = [name for name in names if not is_current(name)]
    if not stale:
        log.info("Keeping the layouts %s", ", ".join(names))
        return latest

    with store.publish() as draft:

        def write_layout(name: str) -> None:
            if name == ORDERS_BY_DATE:
                layouts.write_by_date(
                    draft, name, tables[name], "order_date", sort_by=["status"]
                )
            else:
                write = (
                    layouts.write_buckets
                    if name == ORDERS_BY_ID
                    else layouts.write_by_key
                )
                write(draft, name, tables[name], "order_id", buckets)
            draft.notes[name] = fingerprints[name]

        map_concurrently(store.spark, write_layout, stale)
        verify(draft)
    return draft


def month_inventory(
    version: Version, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Summarize `ORDERS_BY_DATE` by month and status, with row counts from a date range read."""
    group_keys = ["order_month", "status"]

    def group_by_month_and_status(orders: DataFrame):
        return orders.withColumn("order_month", format_month("order_date")).groupBy(
            group_keys
        )

    layout_stats = group_by_month_and_status(version.read(ORDERS_BY_DATE)).agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    in_range = layouts.read_date_range(
        version, ORDERS_BY_DATE, "order_date", start, end
    )
    period_counts = group_by_month_and_status(in_range).agg(
        F.count("*").alias("period_orders")
    )
    return join_aggregate(layout_stats, period_counts, group_keys, "left").fillna(
        {"period_orders": 0}
    )


def orders_with_totals(version: Version) -> DataFrame:
    """Return every order with its line count and total, without shuffling either bucketed table."""
    lines = layouts.read_by_key(version, LINES_BY_ORDER)
    # Small enough to broadcast: one row per hot key, so at most one per bucket.
    hot_key_totals = compute_order_totals(priced(lines.overflow)).toDF(
        "order_id", "many_lines", "huge_amount"
    )
    orders = layouts.read_buckets(version, ORDERS_BY_ID)
    return (
        join_order_totals(orders, priced(lines.bucketed), "left")
        .join(F.broadcast(hot_key_totals), "order_id", "left")
        .withColumn("amount", F.coalesce("amount", "huge_amount"))
        .select(
            "order_id",
            "customer_id",
            "status",
            F.coalesce("line_count", "many_lines", F.lit(0)).alias("line_count"),
            coalesce_zero(to_money("amount")).alias("order_total"),
        )
    )


def period_spend(
    version: Version, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Compute spend per customer by joining date-pruned orders to the bucketed lines."""
    orders = layouts.read_date_range(version, ORDERS_BY_DATE, "order_date", start, end)
    lines = layouts.read_by_key(version, LINES_BY_ORDER)
    return spend_over_parts(orders, map(priced, lines.parts), start, end)


def tune_period_spend(
    shop: Shop, store: Store, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Compute `period_spend`, publishing new layouts only if they reproduce the baseline result."""

    def verify_against_baseline(draft: Version) -> None:
        baseline = spend_over_parts(
            shop.orders_between(start, end), [shop.lines], start, end
        )
        combined = baseline.union(period_spend(draft, start, end))
        if not combined.groupBy(combined.columns).count().where("count != 2").isEmpty():
            raise RuntimeError(
                f"The layouts in {store.path} give other results than their source."
            )

    version = build_layouts(
        shop, store, ORDERS_BY_DATE, LINES_BY_ORDER, verify=verify_against_baseline
    )
    return period_spend(version, start, end)
