"""Forecast monthly revenue by category.

A forecast is the category's recent revenue level times a seasonal factor. The factor is the ratio
of the same month's revenue a year earlier to the level at that time. It is computed across the
whole shop, because most categories have too little data to estimate seasonality.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.sales import aggregate_monthly_product_sales
from tillbook.conventions import TRAINING_CUTOFF
from tillbook.functions.dates import format_month, calendar_months_between
from tillbook.functions.money import coalesce_zero, total
from tillbook.functions.text import normalize_text
from tillbook.models.training import (
    HELD_OUT_MONTHS,
    PREDICTIONS,
    months_after,
    report_quality,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

LEVEL_MONTHS = 6
MONTHS_PER_YEAR = 12


def forecast_category_revenue(
    store: Store,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast the quarter after `cutoff`, which should be the last day of a month.

    Each row has the `forecast`, the `actual` revenue and a `baseline` equal to the last observed
    month's revenue. The result is published with the total absolute errors of the forecast and the
    baseline, and the number of months with no seasonal factor due to missing prior-year sales.
    """
    categories = products.select(
        "product_id", normalize_text("category").alias("category")
    ).dropna()
    monthly_revenue = materialize(
        aggregate_monthly_product_sales(
            orders, lines, until=months_after(cutoff, HELD_OUT_MONTHS)
        )
        .join(categories, "product_id")
        .groupBy(
            "category", calendar_months_between("month", F.lit(cutoff)).alias("ahead")
        )
        .agg(total("amount").alias("revenue")),
        "series",
    )
    history = monthly_revenue.where("ahead <= 0")
    factors = _seasonal_factors(history)
    predictions = (
        _compute_forecasts(history, [factor or 1.0 for factor in factors])
        .join(monthly_revenue, ["category", "ahead"], "left")
        .select(
            "category",
            format_month(F.add_months(F.lit(cutoff), "ahead")).alias("month"),
            coalesce_zero("revenue").alias("actual"),
            "baseline",
            "forecast",
        )
    )
    with store.publish() as draft:
        draft.replace(PREDICTIONS, predictions)
        errors = draft.read(PREDICTIONS).selectExpr(
            "sum(abs(forecast - actual)) AS forecast_error",
            "double(sum(abs(baseline - actual))) AS baseline_error",
        )
        seasonality_metrics = {"months_without_season": factors.count(None)}
        report_quality(draft, errors.first().asDict() | seasonality_metrics)
    return draft.read(PREDICTIONS)


def _compute_forecasts(history: DataFrame, factors: list[float]) -> DataFrame:
    """Forecast from each category's `revenue` by month offset `ahead` (0 is the last observed)."""
    month_offset = F.col("ahead")
    revenue = F.col("revenue")
    level = (
        F.sum(F.when(month_offset > -LEVEL_MONTHS, revenue)).cast("double")
        / LEVEL_MONTHS
    )
    return (
        history.groupBy("category")
        .agg(
            coalesce_zero(F.sum(F.when(month_offset == 0, revenue))).alias("baseline"),
            F.greatest(level, F.lit(0.0)).alias("level"),
        )
        .select("*", F.posexplode(F.lit(factors)).alias("index", "factor"))
        .selectExpr(
            "category", "index + 1 AS ahead", "baseline", "level * factor AS forecast"
        )
    )


def _seasonal_factors(history: DataFrame) -> list[float | None]:
    """Return one seasonal factor per forecast month, or None where prior-year data is missing.

    Months without revenue are treated as shop closures and excluded from the level.
    """
    level_months = range(1 - MONTHS_PER_YEAR - LEVEL_MONTHS, 1 - MONTHS_PER_YEAR)
    seasonal_months = range(1 - MONTHS_PER_YEAR, 1 - MONTHS_PER_YEAR + HELD_OUT_MONTHS)
    required_months = [*level_months, *seasonal_months]
    totals = (
        history.where(F.col("ahead").isin(required_months))
        .groupBy("ahead")
        .agg(F.sum("revenue"))
    )
    revenue = {month: amount for month, amount in totals.collect() if amount > 0}
    level = [revenue[month] for month in level_months if month in revenue]
    return [
        (
            float(revenue[month] * len(level) / sum(level))
            if level and month in revenue
            else None
        )
        for month in seasonal_months
    ]
