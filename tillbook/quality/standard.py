"""Standard data quality checks for the shop tables.

When running several checks, compute `order_tally` and `line_tally` once and pass them as
`by_customer` and `by_product`. The checks then reuse those counts instead of rescanning the
large tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import PRICE_TYPE, from_cents
from tillbook.functions.text import normalize_text
from tillbook.operators.joins import union_all
from tillbook.operators.spreading import hot_keys
from tillbook.quality import checks
from tillbook.quality.checks import Check

# Downstream consumers of the findings depend on these names and severities.
DUPLICATE_CUSTOMER = Check("DQ1_DUPLICATE_CUSTOMER", "HIGH")
MISSING_EMAIL = Check("DQ2_MISSING_EMAIL", "MEDIUM")
MISSING_CITY = Check("DQ2_MISSING_CITY", "LOW")
INCONSISTENT_CITY = Check("DQ3_INCONSISTENT_CITY", "MEDIUM")
INCONSISTENT_CATEGORY = Check("DQ3_INCONSISTENT_CATEGORY", "MEDIUM")
ORPHANED_ORDER = Check("DQ4_ORPHANED_ORDER_CUSTOMER", "CRITICAL")
ORPHANED_LINE = Check("DQ4_ORPHANED_ORDERITEM_PRODUCT", "CRITICAL")
NEGATIVE_PRICE = Check("DQ5_NEGATIVE_PRICE", "HIGH")
NULL_PRICE = Check("DQ5_NULL_PRICE", "MEDIUM")
NEGATIVE_QUANTITY = Check("DQ5_NEGATIVE_QUANTITY", "HIGH")
PRICE_MISMATCH = Check("DQ6_PRICE_MISMATCH", "MEDIUM")
FUTURE_ORDER = Check("DQ7_FUTURE_DATED_ORDER", "HIGH")

# Labels for the published scorecard, in display order.
ISSUE_DUPLICATE_CUSTOMERS = "Duplicate customers"
ISSUE_MISSING_EMAILS = "Missing emails"
ISSUE_ORPHANED_ORDERS = "Orphaned order->customer"
ISSUE_ORPHANED_LINES = "Orphaned item->product"
ISSUE_NEGATIVE_PRICES = "Negative prices"
ISSUE_NEGATIVE_QUANTITIES = "Negative quantities"
ISSUE_FUTURE_ORDERS = "Future-dated orders"
ISSUES = (
    ISSUE_DUPLICATE_CUSTOMERS,
    ISSUE_MISSING_EMAILS,
    ISSUE_ORPHANED_ORDERS,
    ISSUE_ORPHANED_LINES,
    ISSUE_NEGATIVE_PRICES,
    ISSUE_NEGATIVE_QUANTITIES,
    ISSUE_FUTURE_ORDERS,
)

# A one-cent difference is treated as a rounding error.
PRICE_TOLERANCE_CENTS = 1

# Rows from `customers_with_match_keys` that match on these columns are duplicates.
CUSTOMER_MATCH_KEYS = ("name_key", "email")


def customers_with_match_keys(customers: DataFrame) -> DataFrame:
    """Add `name_key` and drop customers with a null email, which never count as duplicates."""
    return customers.dropna(subset="email").withColumn(
        "name_key", normalize_text("full_name")
    )


def catalogue_prices(products: DataFrame) -> DataFrame:
    """Return each product's `catalogue_cents`, with a `catalogued` flag to detect join matches."""
    return products.selectExpr(
        "product_id", "category", "price_cents AS catalogue_cents", "true AS catalogued"
    )


def with_catalogue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join order lines to the product columns required by `line_rules`."""
    return lines.join(catalogue_prices(products), "product_id", "left")


def product_rules() -> dict[Check, Column]:
    """Return the failure condition for each product check."""
    return {
        NEGATIVE_PRICE: F.col("price_cents") < 0,
        NULL_PRICE: F.isnull("price_cents"),
    }


def quantity_rules() -> dict[Check, Column]:
    """Return the failure condition for each order line check that needs no join."""
    return {NEGATIVE_QUANTITY: F.col("quantity") < 0}


def line_rules() -> dict[Check, Column]:
    """Return the failure condition for each order line check, for use after `with_catalogue`."""
    return {
        ORPHANED_LINE: F.isnull("catalogued"),
        **quantity_rules(),
        PRICE_MISMATCH: checks.differs(
            "price_cents", "catalogue_cents", PRICE_TOLERANCE_CENTS
        ),
    }


def order_tally(
    customers: DataFrame, orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count total orders and orders dated after `as_of` for each `customer_id`."""
    rules = {FUTURE_ORDER: checks.is_after("order_date", as_of)}
    return checks.count_by_parent(orders, customers, "customer_id", rules)


def line_tally(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Count total order lines and `quantity_rules` violations for each `product_id`."""
    return checks.count_by_parent(lines, products, "product_id", quantity_rules())


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find groups of customer records with the same normalized name and an identical email."""
    return checks.duplicate_groups(
        customers_with_match_keys(customers),
        CUSTOMER_MATCH_KEYS,
        "customer_id",
        DUPLICATE_CUSTOMER,
    )


def duplicate_members(customers: DataFrame) -> DataFrame:
    """Return one row per member of each `duplicate_customers` group. Scales to any group size."""
    return checks.duplicate_group_members(
        customers_with_match_keys(customers), CUSTOMER_MATCH_KEYS, "customer_id"
    ).select(
        *DUPLICATE_CUSTOMER.labels,
        "customer_id",
        *CUSTOMER_MATCH_KEYS,
        "original_id",
        "duplicate_count",
    )


def missing_values(customers: DataFrame) -> DataFrame:
    """Count null customer emails and null cities. Empty strings do not count as missing."""
    return checks.missing_values(
        customers, {"email": MISSING_EMAIL, "city": MISSING_CITY}
    )


def inconsistent_spellings(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Find cities and categories with more than one spelling."""
    return union_all(
        [
            checks.spelling_variants(customers, "city", INCONSISTENT_CITY),
            checks.spelling_variants(products, "category", INCONSISTENT_CATEGORY),
        ]
    )


def orphaned_orders(
    customers: DataFrame, orders: DataFrame, by_customer: DataFrame | None = None
) -> DataFrame:
    """Count orders with no matching customer."""
    join_key = "customer_id"
    return checks.orphan_count(
        orders, customers, join_key, join_key, ORPHANED_ORDER, by_customer
    )


def orphaned_lines(
    products: DataFrame, lines: DataFrame, by_product: DataFrame | None = None
) -> DataFrame:
    """Count order lines with no matching product."""
    join_key = "product_id"
    return checks.orphan_count(
        lines, products, join_key, join_key, ORPHANED_LINE, by_product
    )


def orphaned_rows(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    by_customer: DataFrame | None = None,
    by_product: DataFrame | None = None,
) -> DataFrame:
    """Count orphaned orders and orphaned order lines."""
    return union_all(
        [
            orphaned_orders(customers, orders, by_customer),
            orphaned_lines(products, lines, by_product),
        ]
    )


def invalid_values(
    products: DataFrame, lines: DataFrame, by_product: DataFrame | None = None
) -> DataFrame:
    """Count negative catalogue prices, null catalogue prices and negative quantities."""
    return union_all(
        [
            checks.rule_violations(products, product_rules()),
            checks.rule_violations(lines, quantity_rules(), by_product),
        ]
    )


def mismatched_lines(
    products: DataFrame, lines: DataFrame, by_product: DataFrame | None = None
) -> DataFrame:
    """Return lines priced more than a cent from the current catalogue price, with `price_diff`."""
    return checks.value_mismatches(
        lines,
        catalogue_prices(products),
        key="product_id",
        value="price_cents",
        expected="catalogue_cents",
        tolerance=PRICE_TOLERANCE_CENTS,
        check=PRICE_MISMATCH,
        hot=hot_keys(lines, "product_id", by_product),
    ).withColumn("price_diff", from_cents(F.expr("abs(price_cents - catalogue_cents)")))


def price_mismatches(
    products: DataFrame,
    lines: DataFrame,
    limit: int | None = None,
    by_product: DataFrame | None = None,
) -> DataFrame:
    """Format `mismatched_lines` as findings. Set `limit` to preview those with the lowest IDs."""
    mismatches = mismatched_lines(products, lines, by_product).select(
        "check_name",
        "severity",
        "order_item_id",
        "product_id",
        # Derive from cents after the join to avoid shuffling the price twice.
        from_cents(F.col("price_cents")).cast(PRICE_TYPE).alias("charged_price"),
        from_cents(F.col("catalogue_cents")).alias("current_catalog_price"),
        "price_diff",
    )
    return (
        mismatches
        if limit is None
        else mismatches.orderBy("order_item_id").limit(limit)
    )


def future_orders(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Find orders dated after `as_of`, which defaults to today."""
    return checks.future_dated(orders, "order_date", "order_id", FUTURE_ORDER, as_of)


def scorecard(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date | None = None,
    by_customer: DataFrame | None = None,
    by_product: DataFrame | None = None,
) -> DataFrame:
    """Compute the seven scorecard metrics. Duplicates are counted as groups, other issues as rows.

    Each table is aggregated once. Orders and lines are pre-aggregated to one row per key before
    being joined to their parent tables.
    """
    if by_customer is None:
        by_customer = order_tally(customers, orders, as_of)
    if by_product is None:
        by_product = line_tally(products, lines)

    def sum_issues(key_counts: DataFrame, check: Check) -> DataFrame:
        return key_counts.selectExpr("sum(if(known, 0, count))", f"sum({check.name})")

    match_key_counts = (
        customers.withColumn("name_key", normalize_text("full_name"))
        .groupBy(*CUSTOMER_MATCH_KEYS)
        .count()
    )
    totals = {
        (ISSUE_DUPLICATE_CUSTOMERS, ISSUE_MISSING_EMAILS): match_key_counts.selectExpr(
            "count_if(email IS NOT NULL AND count > 1)",
            "sum(if(email IS NULL, count, 0))",
        ),
        (ISSUE_ORPHANED_ORDERS, ISSUE_FUTURE_ORDERS): sum_issues(
            by_customer, FUTURE_ORDER
        ),
        (ISSUE_ORPHANED_LINES, ISSUE_NEGATIVE_QUANTITIES): sum_issues(
            by_product, NEGATIVE_QUANTITY
        ),
        (ISSUE_NEGATIVE_PRICES,): products.agg(
            F.count_if(product_rules()[NEGATIVE_PRICE])
        ),
    }
    return checks.build_scorecard(
        (df.toDF(*issues) for issues, df in totals.items()), ISSUES
    )
