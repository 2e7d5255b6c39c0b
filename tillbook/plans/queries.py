"""Jobs that run over a folder of tables as of the closing date and return their reports.

If `out` is not given, output is written to a scratch folder.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.conventions import CLOSING_DATE, PERIOD_END, PERIOD_START
from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.joins import union_all
from tillbook.operators.spreading import lookup_join
from tillbook.plans import suites, tuning
from tillbook.session import map_concurrently, summary_frame
from tillbook.sources.csv_files import export_csv
from tillbook.sources.scratch import output_store, releasing_tables, scratch_folder
from tillbook.sources.shop import open_shop
from tillbook.sources.store import Store

# An example user-defined suite, with a query for each possible outcome.
EXAMPLE_STATEMENTS = (
    (
        "status_counts",
        "SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status",
    ),
    ("broken", "SELECT * FROM no_such_table"),
    ("keyless_orders", "SELECT * FROM shop_orders WHERE order_id IS NULL"),
    ("negative_lines", "SELECT * FROM shop_order_items WHERE quantity < 0"),
)

# Higher row limits and a longer date range, with no orders treated as future-dated.
WIDER_SETTINGS = {
    "until": date(2026, 12, 31),
    "top": 25,
    "max_months": 12,
    "min_gaps": 5,
    "regulars": 50,
    "as_of": date.max,
}

# The last day of the month with pending deliveries.
DELIVERY_DAY = date(2026, 1, 31)


def layout_by_date(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the orders laid out by month and status, and return an inventory of the layout."""
    shop = open_shop(spark, folder)
    store = output_store(spark, out)
    return tuning.month_inventory(
        tuning.build_layouts(shop, store, tuning.ORDERS_BY_DATE)
    )


def layout_by_key(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write orders and lines laid out by order id, and compute order totals without a shuffle."""
    shop = open_shop(spark, folder)
    store = output_store(spark, out)
    version = tuning.build_layouts(
        shop, store, tuning.ORDERS_BY_ID, tuning.LINES_BY_ORDER
    )
    return cast_decimals_to_double(tuning.orders_with_totals(version))


def period_spend_tuned_layout(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Write orders and lines in a layout tuned for the spend report, and run the report on it."""
    shop = open_shop(spark, folder)
    store = output_store(spark, out)
    return cast_decimals_to_double(tuning.tune_period_spend(shop, store, start, end))
