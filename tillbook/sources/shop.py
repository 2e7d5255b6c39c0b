"""Readers for the shop tables."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import schemas
from tillbook.sources.csv_files import READ_OPTIONS
from tillbook.sources.schemas import Table
from tillbook.sources.store import Store, Version

# Metadata key for the upstream folder to fall back to when a store is missing a table.
DEPENDS_ON = "rests on"


class Shop:
    """Lazily loaded shop tables, cast to their declared types.

    `raw` is a callable that reads a table as stored. To use catalog tables, pass
    `lambda table: spark.table(table.name)`.
    """

    def __init__(self, raw: Callable[[Table], DataFrame]):
        self.raw = raw

    def has(self, table: Table) -> bool:
        """Return whether the table can be loaded."""
        try:
            self.raw(table)
        except (AnalysisException, KeyError):
            return False
        return True

    def typed(self, table: Table) -> DataFrame:
        """Read a table and cast its columns to their declared types."""
        return table.typed(self.raw(table))

    @cached_property
    def customers(self) -> DataFrame:
        """One row per registration; a person may have several."""
        return self.typed(schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, with current prices."""
        return self.typed(schemas.PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.typed(schemas.ORDERS)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line, with the price charged."""
        return self.typed(schemas.LINES)

    def orders_between(self, start: date, end: date) -> DataFrame:
        """Read orders from `start` to `end` inclusive, with predicate pushdown even on raw files.

        A filter on a parsed date cannot be pushed down, so the raw column is filtered instead.
        This works because ISO date strings sort chronologically.
        """
        order_date = F.col("order_date")
        candidates = self.raw(schemas.ORDERS).where(
            order_date.between(start.isoformat(), end.isoformat())
        )
        return schemas.ORDERS.typed(candidates).where(order_date.isNotNull())

    @property
    def database(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Customers, products, orders and lines, in the standard argument order."""
        return self.customers, self.products, self.orders, self.lines


def open_shop(spark: SparkSession, folder: str, file_format: str = "parquet") -> Shop:
    """Open a folder containing either published tables or raw `<table>.<format>` files.

    Tables that a repair job did not modify are read from that job's input folder.
    """
    latest_version = Store(spark, folder).latest()

    def read_table(table: Table) -> DataFrame:
        if table.name in latest_version.names:
            return latest_version.read(table.name)
        if DEPENDS_ON in latest_version.notes:
            return open_shop(spark, latest_version.notes[DEPENDS_ON]).raw(table)
        return read_raw(spark, folder, table, file_format)

    return Shop(read_table)


def read_shop_version(version: Version) -> Shop:
    """Return a `Shop` backed by the given version, whether or not it is published."""
    return Shop(lambda table: version.read(table.name))


def read_raw(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or folder at `<folder>/<table>.<format>` without schema inference."""
    # CSV columns are mapped by position, so fail if the header does not match the schema.
    options = {**READ_OPTIONS, "enforceSchema": False} if file_format == "csv" else {}
    path = f"{folder}/{table.name}.{file_format}"
    return spark.read.load(path, file_format, table.raw_schema(file_format), **options)
