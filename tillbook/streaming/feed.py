"""Streaming jobs that consume the order change feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.conventions import PENDING, SETTLED_STATUSES
from tillbook.functions.dates import format_month, parse_date
from tillbook.ingest.order_feed import (
    is_removal,
    order_movements,
    record_changes,
    usable_changes,
)
from tillbook.operators.joins import (
    semi_join,
    join_aggregate,
    covering_range_predicate,
    with_parent_exists_flag,
)
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import ORDER_FEED
from tillbook.sources.store import Draft, Store, Version
from tillbook.streaming.runner import Inbox
from tillbook.streaming.totals import merge_totals

STATUS_BOARD = "status_board"
BOARD_CHANGES = KeyedTable("board_changes", "order_id")

FEED_HEALTH = "feed_health"
SEEN_CHANGES = "seen_changes"

OVERDUE_ORDERS = KeyedTable("overdue_orders", "order_id")
MILESTONES = "milestones"
WATCHED_ORDERS = "watched_orders"
FEED_CLOCK = "feed_clock"


def keep_status_board(inbox: Inbox, store: Store) -> None:
    """Maintain order counts by order month and current status in `STATUS_BOARD`.

    A change that supersedes an order's state decrements its old group and increments the new one.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        deltas = order_movements(record_changes(draft, batch, BOARD_CHANGES)).select(
            format_month(parse_date("order_date")).alias("order_month"),
            "status",
            F.col("sign").cast("bigint").alias("order_count"),
        )
        status_counts = merge_totals(
            draft, STATUS_BOARD, deltas, ["order_month", "status"]
        )
        draft.replace(STATUS_BOARD, status_counts.where("order_count > 0"))

    inbox.apply(STATUS_BOARD, inbox.stream(ORDER_FEED), store, process_batch)


def keep_feed_health(
    inbox: Inbox,
    store: Store,
    length: str = "24 hours",
    slide: str = "6 hours",
    late_after: timedelta = timedelta(hours=1),
) -> None:
    """Maintain total, distinct and late change counts per sliding window in `FEED_HEALTH`."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        changes = batch.distinct()
        seen = draft.read(SEEN_CHANGES, like=changes).where(
            covering_range_predicate(batch, "change_id")
        )
        new_changes = draft.append(
            SEEN_CHANGES, changes.join(seen, "change_id", "left_anti")
        )
        deltas = (
            batch.select("changed_at")
            .unionByName(new_changes, allowMissingColumns=True)
            .groupBy(
                F.window("changed_at", length, slide)["start"].alias("window_start")
            )
            .agg(
                F.count_if(F.isnull("change_id")).alias("deliveries"),
                F.count("change_id").alias("changes"),
                F.count_if("is_late").alias("late_changes"),
            )
        )
        draft.replace(
            FEED_HEALTH, merge_totals(draft, FEED_HEALTH, deltas, ["window_start"])
        )

    is_late = F.col("logged_at") > F.col("changed_at") + late_after
    stream = (
        inbox.stream(ORDER_FEED)
        .dropna(subset="changed_at")
        .withColumn("is_late", is_late)
    )
    inbox.apply(
        FEED_HEALTH,
        stream.select("change_id", "changed_at", "is_late"),
        store,
        process_batch,
    )


def keep_overdue_orders(
    inbox: Inbox, store: Store, allowed: timedelta = timedelta(hours=48)
) -> None:
    """Track pending orders not settled within the `allowed` duration in `OVERDUE_ORDERS`.

    Deadlines are checked against the feed's maximum event time. Each batch evaluates the orders
    it references, plus any pending orders that were not yet overdue.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_milestones = draft.append(MILESTONES, _extract_milestones(batch))
        batch_order_ids = new_milestones.select("order_id").distinct()
        milestones_in_range = draft.read(MILESTONES).where(
            covering_range_predicate(new_milestones, "order_id")
        )
        intervals = _compute_pending_intervals(milestones_in_range, batch_order_ids)
        if WATCHED_ORDERS in draft.names:
            open_orders = draft.read(WATCHED_ORDERS).where(
                "settled_at IS NULL AND NOT is_overdue"
            )
            intervals = intervals.union(
                open_orders.drop("is_overdue").join(
                    batch_order_ids, "order_id", "left_anti"
                )
            )

        max_event_time = F.lit(_update_max_event_time(draft, batch)).cast(
            "timestamp_ntz"
        )
        is_overdue = (
            F.coalesce("settled_at", max_event_time) > F.col("pending_since") + allowed
        )
        draft.replace(WATCHED_ORDERS, intervals.withColumn("is_overdue", is_overdue))
        evaluated_orders = with_parent_exists_flag(
            draft.read(WATCHED_ORDERS), batch_order_ids, "order_id", "is_mentioned"
        )
        OVERDUE_ORDERS.update(
            draft,
            evaluated_orders.where("is_overdue OR is_mentioned").drop("is_mentioned"),
        )

    inbox.apply(
        OVERDUE_ORDERS.name,
        usable_changes(inbox.stream(ORDER_FEED)),
        store,
        process_batch,
    )


def read_overdue_orders(version: Version) -> DataFrame:
    """Return overdue orders with their `pending_since` and `settled_at` timestamps."""
    return OVERDUE_ORDERS.read(version).where("is_overdue").drop("is_overdue")


def _extract_milestones(changes: DataFrame) -> DataFrame:
    """Extract distinct pending and settlement events, flagging the latter with `settles`."""
    status = F.col("status")
    is_settlement = F.when(is_removal() | status.isin(*SETTLED_STATUSES), True).when(
        status == PENDING, False
    )
    return (
        changes.select("order_id", "changed_at", is_settlement.alias("settles"))
        .dropna()
        .distinct()
    )


def _compute_pending_intervals(
    milestones: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Return each order's first pending time and its first settlement at or after that time.

    Orders that were never pending are excluded.
    """
    event_time = F.col("changed_at")
    pending = semi_join(milestones.where("NOT settles"), order_ids, "order_id")
    start_times = pending.groupBy("order_id").agg(
        F.min(event_time).alias("pending_since")
    )
    settled_at = F.min(
        F.when(F.col("settles") & (event_time >= F.col("pending_since")), event_time)
    )
    return (
        join_aggregate(milestones, start_times, ["order_id"])
        .groupBy("order_id", "pending_since")
        .agg(settled_at.alias("settled_at"))
    )


def _update_max_event_time(draft: Draft, changes: DataFrame) -> str:
    """Update the maximum event time seen so far and return it as an ISO 8601 string."""
    batch_max_time = changes.agg(F.max("changed_at")).first()[0] or datetime.min
    draft.notes[FEED_CLOCK] = max(
        draft.notes.get(FEED_CLOCK, ""),
        batch_max_time.isoformat(timespec="microseconds"),
    )
    return draft.notes[FEED_CLOCK]
