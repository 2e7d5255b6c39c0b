"""Schema definitions for the shop tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.money import PRICE_TYPE, priced

TEXT_FORMATS = ("csv", "json")

# Raw tables store dates as unvalidated strings and prices as doubles.
RAW_TYPES = {"date": "string", PRICE_TYPE: "double"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and the declared type of each column."""

    name: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))

    def raw_schema(self, file_format: str = "parquet") -> str:
        """Return the raw DDL schema. Text formats use strings so malformed values drop no rows."""
        is_text_format = file_format in TEXT_FORMATS
        return ", ".join(
            f"{name} {'string' if is_text_format else RAW_TYPES.get(dtype, dtype)}"
            for name, dtype in self.columns.items()
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast columns to their declared types and apply `priced` if the table has a price.

        Unparseable values become null. All rows and any extra columns are preserved.
        """
        typed_df = raw_df.select(
            *(self._converted(name, dtype) for name, dtype in raw_df.dtypes)
        )
        return priced(typed_df) if "unit_price" in self.columns else typed_df

    def typed_like(self, raw_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Cast `raw_df` with `typed` if `target_df` has the declared types, else leave it as is."""
        return (
            self.typed(raw_df)
            if self.columns.items() <= set(target_df.dtypes)
            else raw_df
        )

    def _converted(self, name: str, source_type: str) -> Column | str:
        target_type = self.columns.get(name, source_type)
        if target_type in (source_type, PRICE_TYPE):
            return name
        if (source_type, target_type) == ("string", "date"):
            return parse_date(name).alias(name)
        return F.col(name).try_cast(target_type).alias(name)


CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "city": "string",
        "signup_date": "date",
    },
)
PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": PRICE_TYPE,
    },
)
ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
)
LINES = Table(
    "shop_order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
    },
)

# The shop database. The primary key is each table's only constraint.
DATABASE = (CUSTOMERS, PRODUCTS, ORDERS, LINES)

# Incoming feeds and logs. Dates remain strings because merges preserve the source values.
CUSTOMER_STAGING = Table(
    "shop_customer_staging", {**CUSTOMERS.columns, "signup_date": "string"}
)
ORDER_FEED = Table(
    "shop_order_feed",
    {
        "change_id": "bigint",
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "string",
        "status": "string",
        "is_deleted": "boolean",
        "changed_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
    },
)
ITEM_UPLOADS = Table(
    "shop_item_uploads",
    {"upload_line_id": "bigint", "file_name": "string", "raw_line": "string"},
)
PRICE_LOG = Table(
    "shop_price_log",
    {
        "price_change_id": "bigint",
        "product_id": "bigint",
        "unit_price": PRICE_TYPE,
        "changed_at": "timestamp_ntz",
    },
)
