"""Streaming jobs that process order lines."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.revenue import monthly_revenue
from tillbook.conventions import CLOSING_DATE
from tillbook.operators.joins import semi_join, covering_range_predicate
from tillbook.quality.ledger import line_findings
from tillbook.reporting.fact import lines_with_product, tidied_customers
from tillbook.session import settings
from tillbook.sources.schemas import LINES, ORDERS
from tillbook.sources.store import Draft, Store, Version
from tillbook.streaming.runner import Inbox
from tillbook.streaming.totals import merge_totals

MONTHLY_REVENUE = "monthly_revenue"

SALES_FACT = "sales_fact"
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "status",
    "customer_id",
    "city",
    "product_id",
    "category",
    "quantity",
    "line_total",
)

ORPHAN_LINES = "orphan_lines"

LINE_ALERTS = "line_alerts"
ALERT_SCHEMA = (
    "order_item_id bigint, check_name string, severity string, product_id bigint"
)

# Delete a query's shuffle files as soon as it ends. This does not cover cached DataFrames.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def keep_monthly_revenue(
    inbox: Inbox, store: Store, orders: DataFrame, until: date = CLOSING_DATE
) -> None:
    """Update `MONTHLY_REVENUE` incrementally from each batch of order lines."""

    def process_batch(lines: DataFrame, draft: Draft) -> None:
        deltas = monthly_revenue(
            orders.where(covering_range_predicate(lines, "order_id")), lines, until
        )
        draft.replace(
            MONTHLY_REVENUE, merge_totals(draft, MONTHLY_REVENUE, deltas, ["month"])
        )

    inbox.apply(MONTHLY_REVENUE, inbox.stream(LINES), store, process_batch)


def keep_sales_fact(
    inbox: Inbox, store: Store, customers: DataFrame, products: DataFrame
) -> None:
    """Append each line to `SALES_FACT` as soon as both it and its order have arrived.

    Orders are retained indefinitely, but lines are buffered only if they arrive before their
    order. A stream-stream join would keep every line in state forever. Each batch reads only the
    customer and product id ranges it references.
    """

    def enrich_with_customer(orders: DataFrame) -> DataFrame:
        cleaned_customers = tidied_customers(
            customers.where(covering_range_predicate(orders, "customer_id"))
        )
        cities = cleaned_customers.select(
            "customer_id", "city", F.lit(True).alias("has_buyer")
        )
        return orders.join(cities, "customer_id", "left")

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        with _join_lines_to_orders(
            SALES_FACT, batch, draft, enrich_with_customer
        ) as matched_lines:
            products_in_range = products.where(
                covering_range_predicate(matched_lines, "product_id")
            )
            fact = lines_with_product(
                products_in_range, matched_lines.where("has_buyer")
            )
            with settings(fact.sparkSession, SHUFFLE_CLEANUP_CONF):
                draft.append(SALES_FACT, fact.select(*FACT_COLUMNS))

    inbox.apply(
        SALES_FACT,
        _read_orders_and_lines(inbox),
        store,
        process_batch,
        uses_state_store=False,
    )


def keep_orphan_lines(inbox: Inbox, store: Store) -> None:
    """Track unmatched lines for the `ORPHAN_LINES` job, storing only the id of each order."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        with _join_lines_to_orders(ORPHAN_LINES, batch, draft, only_early=True):
            pass

    order_id = F.when(F.isnotnull("order"), F.struct("order.order_id"))
    stream = _read_orders_and_lines(inbox).withColumn("order", order_id)
    inbox.apply(ORPHAN_LINES, stream, store, process_batch, uses_state_store=False)


def read_unmatched_lines(version: Version, job: str) -> DataFrame:
    """Return lines with no matching order yet in `job` (`SALES_FACT` or `ORPHAN_LINES`)."""
    buffered_lines, matched_keys = (
        version.read(f"{job}_{name}") for name in ("early", "claimed")
    )
    return buffered_lines.join(matched_keys, LINES.key, "left_anti").select(
        *LINES.columns
    )


def raise_line_alerts(inbox: Inbox, store: Store, products: DataFrame) -> None:
    """Append an alert for each quality check that an incoming line fails.

    The query is stateless, so Spark's file sink is sufficient. It commits each batch exactly once.
    """
    alerts = line_findings(products, inbox.stream(LINES)).select(
        "order_item_id", "check_name", "severity", "product_id"
    )
    writer = alerts.writeStream.format("parquet").option(
        "path", f"{store.path}/{LINE_ALERTS}"
    )
    inbox.run(LINE_ALERTS, writer, store)


def read_line_alerts(store: Store) -> DataFrame:
    """Read all alerts committed by `raise_line_alerts`."""
    return store.spark.read.schema(ALERT_SCHEMA).parquet(f"{store.path}/{LINE_ALERTS}")


def _read_orders_and_lines(inbox: Inbox) -> DataFrame:
    orders = inbox.stream(ORDERS).select(F.struct("*").alias("order"))
    lines = inbox.stream(LINES).select(F.struct("*").alias("line"))
    return orders.unionByName(lines, allowMissingColumns=True)


@contextmanager
def _join_lines_to_orders(
    job: str,
    batch: DataFrame,
    draft: Draft,
    describe: Callable[[DataFrame], DataFrame] | None = None,
    only_early: bool = False,
) -> Iterator[DataFrame]:
    """Yield newly matched lines joined to their orders, which `describe` optionally enriches.

    Join state is kept in three append-only tables: `orders` holds all orders, `early` buffers lines
    that arrived before their order, and `claimed` holds the keys of buffered lines matched since.
    Each order arrives once, so no line is matched twice. A single join identifies both matched and
    unmatched lines. With `only_early`, lines that match on arrival are neither cached nor yielded.
    """
    orders = _extract_join_side(batch, "order")
    lines = _extract_join_side(batch, "line").select(*LINES.columns)
    buffered_lines = _read_matching_order_ranges(
        draft, f"{job}_early", orders, like=lines
    )
    stored_orders = _read_matching_order_ranges(
        draft, f"{job}_orders", lines, like=orders
    )
    draft.append(f"{job}_orders", orders)
    with ExitStack() as caches:
        if describe:
            # `describe` may read the orders twice. A few late lines can widen the id ranges to the
            # full history, so cache only the orders referenced by this batch's lines.
            stored_orders = caches.enter_context(
                _cached(semi_join(stored_orders, lines, "order_id"))
            )
            order_headers = describe(
                _union_with_new_flag(orders, stored_orders, "is_new_order")
            )
        else:
            order_headers = _union_with_new_flag(orders, stored_orders, "is_new_order")
        joined_df = _union_with_new_flag(lines, buffered_lines, "is_new_line").join(
            order_headers, "order_id", "left"
        )
        needs_buffering = F.expr("is_new_line AND is_new_order IS NULL")
        is_buffered_match = F.expr("is_new_order AND NOT is_new_line")
        if only_early:
            joined_df = joined_df.where(needs_buffering | is_buffered_match)
        joined_df = caches.enter_context(_cached(joined_df))
        draft.append(
            f"{job}_early", joined_df.where(needs_buffering).select(lines.columns)
        )
        draft.append(
            f"{job}_claimed", joined_df.where(is_buffered_match).select(LINES.key)
        )
        yield joined_df.where(
            "is_new_order OR is_new_line AND is_new_order IS NOT NULL"
        )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a block that reads it, then unpersist it and delete its shuffle files.

    Relying on garbage collection would let files from several batches accumulate on the executors.
    """
    try:
        yield rows.persist()
        rdd = rows.rdd
    finally:
        rows.unpersist()
    rdd.cleanShuffleDependencies()


def _read_matching_order_ranges(
    draft: Draft, name: str, incoming_df: DataFrame, like: DataFrame
) -> DataFrame:
    """Read stored rows in the order id ranges covering `incoming_df`; empty on the first batch."""
    stored_df = draft.read(name, like=like).select(like.columns)
    return (
        stored_df.where(covering_range_predicate(incoming_df, "order_id"))
        if name in draft.names
        else stored_df
    )


def _union_with_new_flag(
    new_df: DataFrame, stored_df: DataFrame, flag_column: str
) -> DataFrame:
    return new_df.withColumn(flag_column, F.lit(True)).unionByName(
        stored_df.withColumn(flag_column, F.lit(False))
    )


def _extract_join_side(batch: DataFrame, side: str) -> DataFrame:
    return batch.where(F.isnotnull(side)).select(f"{side}.*")
