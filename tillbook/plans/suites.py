"""Query suites: groups of queries that are exported together."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import sales
from tillbook.analytics.customers import top_customers
from tillbook.analytics.loyalty import cohort_retention, repeat_purchase_gaps
from tillbook.analytics.revenue import category_pareto, monthly_revenue_growth
from tillbook.conventions import CLOSING_DATE
from tillbook.plans.exports import Query
from tillbook.quality import standard
from tillbook.sources.schemas import DATABASE
from tillbook.sources.scratch import materialize
from tillbook.sources.shop import Shop, open_shop

log = logging.getLogger(__name__)

ANALYTICS_PREFIX = "analytics"
QUALITY_PREFIX = "dq"


def analytics_suite(
    shop: Shop,
    until: date = CLOSING_DATE,
    top_n: int = 10,
    max_months: int = 6,
    min_gaps: int = 3,
    max_repeat_customers: int = 15,
) -> list[Query]:
    """Build the five standard analytics queries.

    `until` is the last date included in monthly revenue, `top_n` is the number of top customers,
    and `max_months` is the last month tracked per cohort. The repeat purchase report lists up to
    `max_repeat_customers` customers with at least `min_gaps` intervals between orders.
    """
    customers, products, orders, lines = shop.database
    totals = _Shared(sales.purchase_totals, orders, lines)
    specs = [
        (monthly_revenue_growth, [orders, lines, until, totals], "revenue"),
        (top_customers, [customers, orders, lines, top_n, totals], "lifetime_revenue"),
        (cohort_retention, [customers, orders, max_months], "active_customers"),
        (category_pareto, [products, orders, lines], "revenue"),
        (
            repeat_purchase_gaps,
            [orders, min_gaps, max_repeat_customers],
            "avg_days_between_orders",
        ),
    ]
    return [
        _build_query(func.__name__, func, args, control)
        for func, args, control in specs
    ]


def quality_suite(shop: Shop, as_of: date | None = None) -> list[Query]:
    """Build the eight standard data quality queries with one `as_of` date (default: today)."""
    as_of = as_of or date.today()
    customers, products, orders, lines = shop.database
    by_customer = _Shared(standard.order_tally, customers, orders, as_of)
    by_product = _Shared(standard.line_tally, products, lines)
    counts = [by_customer, by_product]
    specs = [
        (
            "dq_duplicate_customers",
            standard.duplicate_customers,
            [customers],
            "duplicate_count",
        ),
        ("dq_missing_values", standard.missing_values, [customers], "affected_rows"),
        (
            "dq_inconsistent_spellings",
            standard.inconsistent_spellings,
            [customers, products],
            "variant_count",
        ),
        (
            "dq_orphaned_rows",
            standard.orphaned_rows,
            [*shop.database, *counts],
            "affected_rows",
        ),
        (
            "dq_invalid_values",
            standard.invalid_values,
            [products, lines, by_product],
            "affected_rows",
        ),
        (
            "dq_price_mismatch",
            lambda line_counts: standard.price_mismatches(
                products, lines, by_product=line_counts
            ),
            [by_product],
            "price_diff",
        ),
        ("dq_future_orders", standard.future_orders, [orders, as_of], "1"),
        ("dq_scorecard", standard.scorecard, [*shop.database, as_of, *counts], "count"),
    ]
    return [_build_query(*spec) for spec in specs]


def sql_suite(
    spark: SparkSession, folder: str, statements: Iterable[tuple[str, str]]
) -> list[Query]:
    """Build queries from named, user-supplied SQL statements over the shop database in `folder`.

    Each table is registered as a temp view with its declared schema, with and without the `shop_`
    prefix. The views are created in a separate session, so the caller's views are unaffected.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    shop = open_shop(session, folder)
    for table in filter(shop.has, DATABASE):
        df = shop.typed(table).select(*table.columns)
        df.createTempView(table.name)
        df.createTempView(table.name.removeprefix("shop_"))
    return [
        Query(name, partial(session.sql, statement)) for name, statement in statements
    ]


class _Shared:
    """An intermediate table that is materialized on first use and shared by a suite's queries."""

    def __init__(self, compute: Callable[..., DataFrame], *args):
        self._name = compute.__name__
        self._compute = partial(compute, *args)
        self._lock = Lock()

    def get(self) -> DataFrame | None:
        """Return the table, or None if materialization fails so that queries run independently."""
        with self._lock:
            return self._stored

    @cached_property
    def _stored(self) -> DataFrame | None:
        try:
            return materialize(self._compute(), self._name)
        except Exception as error:
            log.warning("Going on without a shared %s. %s", self._name, error)
            return None


def _build_query(
    name: str, func: Callable[..., DataFrame], args: list, control: str
) -> Query:
    def run_query() -> DataFrame:
        return func(*(arg.get() if isinstance(arg, _Shared) else arg for arg in args))

    return Query(name, run_query, control)
