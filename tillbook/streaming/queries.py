"""Streaming job entry points. Each processes all available input and returns its output table.

Static lookup tables are read from `folder` and new rows from `inbox`. A later run with the same
`out` resumes from the checkpoint. Without an inbox, the tables in `folder` are replayed in
batches, which backfills a job before it goes live.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.conventions import CLOSING_DATE
from tillbook.functions.money import cast_decimals_to_double
from tillbook.sources.schemas import (
    CUSTOMERS,
    LINES,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import open_shop
from tillbook.sources.store import Store
from tillbook.streaming import customers, feed, sales
from tillbook.streaming.replay import replay
from tillbook.streaming.runner import Inbox


def stream_monthly_revenue(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    inbox: str | None = None,
    until: date = CLOSING_DATE,
) -> DataFrame:
    """Aggregate monthly revenue from completed orders as order lines arrive."""
    job = _StreamingJob(sales.keep_monthly_revenue, streamed=[LINES], static=[ORDERS])
    store = job.catch_up(spark, folder, out, inbox, until=until)
    return cast_decimals_to_double(store.read(sales.MONTHLY_REVENUE))


def stream_sales_fact(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Build the sales fact table from orders and lines that may arrive out of order."""
    job = _StreamingJob(
        sales.keep_sales_fact, streamed=[ORDERS, LINES], static=[CUSTOMERS, PRODUCTS]
    )
    return cast_decimals_to_double(
        job.catch_up(spark, folder, out, inbox).read(sales.SALES_FACT)
    )


def stream_orphan_lines(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Return lines whose parent order has not arrived yet, so they can be investigated."""
    job = _StreamingJob(sales.keep_orphan_lines, streamed=[ORDERS, LINES])
    version = job.catch_up(spark, folder, out, inbox).latest()
    return cast_decimals_to_double(
        sales.read_unmatched_lines(version, sales.ORPHAN_LINES)
    )


def stream_line_quality_alerts(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Emit alerts for incoming lines with an unknown product, negative quantity or wrong price."""
    job = _StreamingJob(sales.raise_line_alerts, streamed=[LINES], static=[PRODUCTS])
    return sales.read_line_alerts(job.catch_up(spark, folder, out, inbox))


def stream_duplicate_registrations(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Link duplicate registrations to the original account as they arrive."""
    job = _StreamingJob(customers.keep_duplicate_registrations, streamed=[CUSTOMERS])
    return customers.read_duplicates(job.catch_up(spark, folder, out, inbox).latest())


def stream_purchase_spells(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    inbox: str | None = None,
    until: date = CLOSING_DATE,
) -> DataFrame:
    """Sessionize each customer's orders into purchase spells, split on gaps of over 30 days."""
    job = _StreamingJob(customers.keep_purchase_spells, streamed=[ORDERS])
    return customers.read_spells(
        job.catch_up(spark, folder, out, inbox, until=until).latest()
    )


def stream_order_status_board(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Count orders by month and current status as changes arrive."""
    job = _StreamingJob(feed.keep_status_board, streamed=[ORDER_FEED])
    return job.catch_up(spark, folder, out, inbox).read(feed.STATUS_BOARD)


def stream_feed_health(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Measure order feed volume, duplicates and late changes over sliding 24-hour windows."""
    job = _StreamingJob(feed.keep_feed_health, streamed=[ORDER_FEED])
    return job.catch_up(spark, folder, out, inbox).read(feed.FEED_HEALTH)


def stream_pending_overdue(
    spark: SparkSession, folder: str, out: str | None = None, inbox: str | None = None
) -> DataFrame:
    """Return pending orders that were not settled within 48 hours."""
    job = _StreamingJob(feed.keep_overdue_orders, streamed=[ORDER_FEED])
    return feed.read_overdue_orders(job.catch_up(spark, folder, out, inbox).latest())


@dataclass(frozen=True)
class _StreamingJob:
    keep: Callable[..., None]
    streamed: Sequence[Table]
    static: Sequence[Table] = ()

    def catch_up(
        self,
        spark: SparkSession,
        folder: str,
        out: str | None,
        inbox: str | None,
        **job_kwargs,
    ) -> Store:
        shop = open_shop(spark, folder)
        store = output_store(spark, out)

        def run_job(source: Inbox) -> None:
            self.keep(source, store, *map(shop.typed, self.static), **job_kwargs)

        if inbox:
            run_job(Inbox(spark, inbox))
        else:
            replay(
                shop,
                self.streamed,
                f"{store.path}/replays/{self.keep.__name__}",
                run_job,
            )
        return store
