"""Entry points for running data quality checks on a folder of tables.

`as_of` defaults to the closing date, and monetary amounts are returned as doubles.
"""

import json
from datetime import date
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from tillbook.conventions import CLOSING_DATE
from tillbook.functions.money import cast_decimals_to_double
from tillbook.quality import (
    catalogue_audits,
    impact,
    ledger,
    order_audits,
    price_audits,
    profile,
    rules,
    standard,
)
from tillbook.sources.schemas import DATABASE, PRICE_LOG
from tillbook.sources.scratch import output_store
from tillbook.sources.shop import open_shop

WHOLESALE_RULES = files(__package__) / "wholesale_rules.json"


def dq_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who registered more than once with the same name and email."""
    return standard.duplicate_customers(open_shop(spark, folder).customers)


def duplicate_customer_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer record in a duplicate group, with the group's size and lowest ID."""
    return standard.duplicate_members(open_shop(spark, folder).customers)


def dq_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers with a missing email or city."""
    return cast_decimals_to_double(
        standard.missing_values(open_shop(spark, folder).customers)
    )


def dq_inconsistent_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find cities and categories with inconsistent case or padding, which splits report groups."""
    shop = open_shop(spark, folder)
    return standard.inconsistent_spellings(shop.customers, shop.products)


def dq_orphaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders with no matching customer and lines with no matching product."""
    return standard.orphaned_rows(*open_shop(spark, folder).database)


def dq_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid catalogue prices and line quantities."""
    shop = open_shop(spark, folder)
    return standard.invalid_values(shop.products, shop.lines)


def dq_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines whose charged price differs from the current catalogue price."""
    shop = open_shop(spark, folder)
    return cast_decimals_to_double(standard.price_mismatches(shop.products, shop.lines))


def dq_future_orders(
    spark: SparkSession, folder: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Find orders dated after `as_of`."""
    return standard.future_orders(open_shop(spark, folder).orders, as_of)


def dq_scorecard(
    spark: SparkSession, folder: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Summarize data quality as seven issue counts."""
    return standard.scorecard(*open_shop(spark, folder).database, as_of)


def dq_findings_ledger(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Write and return the findings for every row that fails a standard check."""
    return ledger.record_findings(
        open_shop(spark, folder), output_store(spark, out), as_of
    )


def dq_configured_rules(
    spark: SparkSession, folder: str, rules_file: Traversable = WHOLESALE_RULES
) -> DataFrame:
    """Validate Parquet tables against a JSON rules file (default: the wholesale rules)."""
    config = json.loads(rules_file.read_text(encoding="utf-8"))
    return cast_decimals_to_double(
        rules.run_rules(
            config, lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
        )
    )


def dq_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, distinct values, skew and maximum length."""
    shop = open_shop(spark, folder)
    return profile.column_profile({table.name: shop.raw(table) for table in DATABASE})


def dq_order_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned lines and orders that are empty, undated, pre-signup or of unknown status."""
    shop = open_shop(spark, folder)
    return order_audits.order_consistency(shop.customers, shop.orders, shop.lines)


def dq_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders, each with the ID of its original order."""
    shop = open_shop(spark, folder)
    return order_audits.duplicate_orders(shop.orders, shop.lines)


def dq_quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find unusually high quantities per product, which may be data entry errors."""
    return order_audits.quantity_outliers(open_shop(spark, folder).lines)


def dq_price_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each line was charged the price in effect on its order date."""
    shop = open_shop(spark, folder)
    price_log = shop.typed(PRICE_LOG)
    return cast_decimals_to_double(
        price_audits.price_as_of_order(shop.orders, shop.lines, price_log)
    )


def price_mismatch_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 price mismatches per category."""
    shop = open_shop(spark, folder)
    return cast_decimals_to_double(
        price_audits.sample_price_mismatches(shop.products, shop.lines)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile gross revenue with the revenue shown in each of the four reports."""
    return cast_decimals_to_double(
        impact.revenue_reconciliation(*open_shop(spark, folder).database)
    )


def dq_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly count and amount of lines affected by each defect."""
    return cast_decimals_to_double(
        impact.monthly_defect_trend(*open_shop(spark, folder).database)
    )


def dq_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lines within an order (possibly scanned twice), with their line totals."""
    return cast_decimals_to_double(
        order_audits.repeated_lines(open_shop(spark, folder).lines)
    )


def dq_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate catalogue entries, which split a product's sales across IDs."""
    return cast_decimals_to_double(
        catalogue_audits.duplicate_products(open_shop(spark, folder).products)
    )


def dq_catalogue_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose catalogue price is null or differs from the latest logged price."""
    shop = open_shop(spark, folder)
    return cast_decimals_to_double(
        catalogue_audits.catalogue_drift(shop.products, shop.typed(PRICE_LOG))
    )
