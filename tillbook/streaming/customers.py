"""Streaming jobs that track duplicate registrations and customer purchase spells."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.sales import completed
from tillbook.conventions import CLOSING_DATE
from tillbook.operators.joins import join_aggregate
from tillbook.quality.checks import duplicates_after_first
from tillbook.quality.standard import CUSTOMER_MATCH_KEYS, customers_with_match_keys
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import CUSTOMERS, ORDERS
from tillbook.sources.store import Draft, Store, Version
from tillbook.streaming.runner import Inbox

DUPLICATES = "duplicate_registrations"

# Each customer's spells are stored as parallel arrays, with dates as days since the Unix epoch.
# The date range bounds the array size.
SPELLS = KeyedTable("purchase_spells", "customer_id")
SPELL_ARRAY_COLUMNS = ("first_days", "last_days", "order_counts")


def keep_duplicate_registrations(inbox: Inbox, store: Store) -> None:
    """Append each registration to `DUPLICATES` as soon as another shares its match keys."""
    registrations = customers_with_match_keys(inbox.stream(CUSTOMERS)).select(
        "customer_id", *CUSTOMER_MATCH_KEYS
    )
    with_aggregates = registrations.unionByName(
        _aggregate_registrations(registrations), allowMissingColumns=True
    )
    inbox.apply(DUPLICATES, with_aggregates, store, _process_registration_batch)


def read_duplicates(version: Version) -> DataFrame:
    """Return duplicate registrations, with the lowest matching customer id as `original_id`."""
    duplicates = duplicates_after_first(
        version.read(DUPLICATES), CUSTOMER_MATCH_KEYS, "customer_id"
    )
    return duplicates.select("customer_id", "original_id", *CUSTOMER_MATCH_KEYS)


def keep_purchase_spells(
    inbox: Inbox, store: Store, max_pause_days: int = 30, until: date = CLOSING_DATE
) -> None:
    """Sessionize each customer's completed orders into `SPELLS`.

    A gap longer than `max_pause_days` starts a new spell. A late order can extend a spell in either
    direction or merge two, so the state holds all of a customer's spells. The underlying orders
    are not needed.
    """

    def process_batch(orders: DataFrame, draft: Draft) -> None:
        # Pre-aggregate to limit skew: a hot customer contributes one row per day, not per order.
        daily_counts = orders.groupBy("customer_id", "day").count()
        intervals = daily_counts.select("customer_id", "day", "day", "count").toDF(
            "customer_id", *SPELL_ARRAY_COLUMNS
        )
        existing_spells = SPELLS.read_matching(
            draft, orders, like=_collect_spell_arrays(intervals)
        )
        spells = _merge_intervals(
            intervals.union(_explode_spells(existing_spells)), max_pause_days
        )
        SPELLS.update(draft, _collect_spell_arrays(spells))

    completed_orders = (
        completed(inbox.stream(ORDERS), until)
        .dropna(subset="customer_id")
        .select("customer_id", F.unix_date("order_date").alias("day"))
    )
    inbox.apply(SPELLS.name, completed_orders, store, process_batch)


def read_spells(version: Version) -> DataFrame:
    """Return one row per customer and purchase spell."""
    return _explode_spells(SPELLS.read(version)).selectExpr(
        "customer_id",
        "date_from_unix_date(first_days) AS first_date",
        "date_from_unix_date(last_days) AS last_date",
        "order_counts AS order_count",
    )


def _aggregate_registrations(registrations: DataFrame) -> DataFrame:
    """Compute the registration count and the XOR of customer ids per match key."""
    return registrations.groupBy(*CUSTOMER_MATCH_KEYS).agg(
        F.count("*").alias("seen"), F.bit_xor("customer_id").alias("ids")
    )


def _process_registration_batch(batch: DataFrame, draft: Draft) -> None:
    """Append newly detected duplicates to `DUPLICATES`.

    The batch contains both new registrations and their running aggregates from the state store.
    """
    new_registrations = batch.where("seen IS NULL").select(
        "customer_id", *CUSTOMER_MATCH_KEYS
    )
    duplicate_groups = batch.where("seen > 1").drop("customer_id")
    # A registration that was unique before this batch is not in the table yet. Recover its id
    # by XORing the new ids out of the running aggregate.
    previously_unique = (
        join_aggregate(
            duplicate_groups,
            _aggregate_registrations(new_registrations).toDF(
                *CUSTOMER_MATCH_KEYS, "new", "new_ids"
            ),
            CUSTOMER_MATCH_KEYS,
        )
        .where("seen - new = 1")
        .selectExpr("ids ^ new_ids", *CUSTOMER_MATCH_KEYS)
    )
    draft.append(
        DUPLICATES,
        join_aggregate(
            new_registrations, duplicate_groups, CUSTOMER_MATCH_KEYS, "left_semi"
        ).union(previously_unique),
    )


def _merge_intervals(intervals: DataFrame, max_pause_days: int) -> DataFrame:
    """Merge each customer's date intervals that overlap or are at most `max_pause_days` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_days")
    previous_max_end = F.max("last_days").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_start", F.col("first_days") - previous_max_end > max_pause_days
        )
        .withColumn("spell", F.count_if("is_start").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_days").alias("first_days"),
            F.max("last_days").alias("last_days"),
            F.sum("order_counts").alias("order_counts"),
        )
    )


def _collect_spell_arrays(spells: DataFrame) -> DataFrame:
    sorted_spells = F.sort_array(F.collect_list(F.struct(*SPELL_ARRAY_COLUMNS))).alias(
        "spells"
    )
    array_columns = (f"spells.{name}" for name in SPELL_ARRAY_COLUMNS)
    return (
        spells.groupBy("customer_id")
        .agg(sorted_spells)
        .select("customer_id", *array_columns)
    )


def _explode_spells(spell_arrays: DataFrame) -> DataFrame:
    return spell_arrays.select(
        "customer_id", F.inline(F.arrays_zip(*SPELL_ARRAY_COLUMNS))
    )
