"""Cleaning queries over a folder of tables. Without `out`, output goes to a scratch folder.

A repair writes only the tables it modifies. Other queries can still use its `out` as a complete
database, because the remaining tables are resolved from the source folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning import dates
from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.joins import union_all
from tillbook.sources.schemas import CUSTOMERS, ORDERS
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import DEPENDS_ON, Shop, open_shop
from tillbook.sources.store import Draft, Store


def recover_unreadable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List unparseable signup and order dates with proposed corrections."""
    shop = open_shop(spark, folder)
    return union_all(
        dates.recover_dates(shop.raw(table), table.key, date_col)
        for table, date_col in ((CUSTOMERS, "signup_date"), (ORDERS, "order_date"))
    )


def _run_and_publish_repair(
    spark: SparkSession,
    folder: str,
    out: str | None,
    repair_fn: Callable[[Shop, Draft], DataFrame],
) -> DataFrame:
    source_path = Store(spark, folder).path
    with output_store(spark, out).publish() as draft:
        if draft.path != source_path:
            draft.notes[DEPENDS_ON] = source_path
        return repair_fn(open_shop(spark, folder), draft)
