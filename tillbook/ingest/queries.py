"""Import and merge queries over a folder of tables.

Each query updates the target table in `out`, which is initialized as a copy of the source table.
Without `out`, the copy is written to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.ingest import price_history, restatement
from tillbook.operators.keys import key_violations
from tillbook.sources import schemas
from tillbook.sources.schemas import CUSTOMERS, LINES, ORDERS, Table
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import Shop, open_shop
from tillbook.sources.store import Store

FEED_BATCHES = 2


def monthly_revenue_restatement(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Restate stored monthly revenue from the change feed and report each month's difference."""
    shop = open_shop(spark, folder)
    store = output_store(spark, out)
    feed = shop.raw(schemas.ORDER_FEED)
    return cast_decimals_to_double(
        restatement.restate_monthly_revenue(store, shop.orders, shop.lines, feed)
    )
