"""Conversion of the price log into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import collapse_runs

PRICE_HISTORY = "price_history"


def filter_valid_entries(price_log: DataFrame) -> DataFrame:
    """Return entries with a non-null product ID, timestamp and price."""
    return price_log.dropna(subset=["product_id", "changed_at", "price_cents"])


def build_price_periods(price_log: DataFrame) -> DataFrame:
    """Build versioned price periods for each product, from `valid_from` up to `valid_to`.

    A correction has the same timestamp as the entry it supersedes and a higher ID. Consecutive
    entries with the same price are collapsed into one period.
    """
    deduplicated = (
        filter_valid_entries(price_log)
        .groupBy("product_id", "changed_at")
        .agg(F.max_by("unit_price", "price_change_id").alias("unit_price"))
    )
    return collapse_runs(
        deduplicated, "product_id", ["changed_at"], "unit_price"
    ).selectExpr(
        "product_id",
        "int(run_number) AS version",
        "unit_price",
        "changed_at AS valid_from",
        "next_run.changed_at AS valid_to",
    )
