"""Row-level findings for every row that fails a standard check."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import with_parent_exists_flag, union_all
from tillbook.quality import checks, standard
from tillbook.sources.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS
from tillbook.sources.shop import Shop
from tillbook.sources.store import Store

# Checks that apply to individual rows.
CHECKS = (
    standard.DUPLICATE_CUSTOMER,
    standard.MISSING_EMAIL,
    standard.MISSING_CITY,
    standard.ORPHANED_ORDER,
    standard.ORPHANED_LINE,
    standard.NEGATIVE_PRICE,
    standard.NULL_PRICE,
    standard.NEGATIVE_QUANTITY,
    standard.PRICE_MISMATCH,
    standard.FUTURE_ORDER,
)


def line_findings(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order line and failed check. `lines` may be a streaming DataFrame."""
    return checks.failing_rows(
        standard.with_catalogue(lines, products), standard.line_rules()
    )


def build_findings(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one finding per check and failing row, identified by `table_name` and `row_id`."""
    duplicates = checks.duplicate_rows(
        standard.customers_with_match_keys(customers), standard.CUSTOMER_MATCH_KEYS
    )
    customer_rules = {
        standard.MISSING_EMAIL: F.isnull("email"),
        standard.MISSING_CITY: F.isnull("city"),
    }
    orders = with_parent_exists_flag(orders, customers, "customer_id", "has_customer")
    order_rules = {
        standard.ORPHANED_ORDER: ~F.col("has_customer"),
        standard.FUTURE_ORDER: checks.is_after("order_date", as_of),
    }
    table_findings = [
        (
            CUSTOMERS,
            duplicates.select(*standard.DUPLICATE_CUSTOMER.labels, "customer_id"),
        ),
        (CUSTOMERS, checks.failing_rows(customers, customer_rules)),
        (PRODUCTS, checks.failing_rows(products, standard.product_rules())),
        (ORDERS, checks.failing_rows(orders, order_rules)),
        (LINES, line_findings(products, lines)),
    ]
    return union_all(
        df.select(
            "check_name",
            "severity",
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
        )
        for table, df in table_findings
    )


def record_findings(shop: Shop, store: Store, as_of: date | None = None) -> DataFrame:
    """Write findings for `as_of` (default: today) to `findings_<date>`, preserving other dates."""
    as_of = as_of or date.today()
    table_name = f"findings_{as_of.isoformat()}"
    with store.publish() as draft:
        draft.replace(table_name, build_findings(*shop.database, as_of))
    return draft.read(table_name)
