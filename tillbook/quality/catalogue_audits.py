"""Audits for product catalogue issues not covered by the standard checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import match_key
from tillbook.ingest.price_history import filter_valid_entries
from tillbook.operators.ranking import first_per_group
from tillbook.quality import checks


def duplicate_products(products: DataFrame) -> DataFrame:
    """Return products with the same normalized name and price as a product with a lower ID."""
    dedup_keys = ["name_key", "price_cents"]
    candidates = products.withColumn("name_key", match_key("product_name")).dropna(
        subset=dedup_keys
    )
    return checks.duplicates_after_first(candidates, dedup_keys, "product_id").select(
        "product_id", "original_id", "name_key", "unit_price"
    )


def catalogue_drift(products: DataFrame, price_log: DataFrame) -> DataFrame:
    """Return products whose catalogue price is null or differs from the latest logged price.

    Either the log missed a change, or the catalogue should be corrected from the log. A product
    without a valid log entry is returned only if its catalogue price is null.
    """
    newest_first = [F.desc("changed_at"), F.desc("price_change_id")]
    latest_prices = first_per_group(
        filter_valid_entries(price_log), ["product_id"], newest_first
    ).selectExpr(
        "product_id", "unit_price AS logged_price", "changed_at AS logged_since"
    )
    return (
        products.selectExpr("product_id", "unit_price AS catalogue_price")
        .join(latest_prices, "product_id", "left")
        .where("catalogue_price IS NULL OR catalogue_price != logged_price")
    )
