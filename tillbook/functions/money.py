"""Exact monetary arithmetic using integer cents.

Results are decimals, but Spark multiplies and sums wide decimals about five times slower than
bigints. Per-line calculations therefore use integer cents, and only totals are converted to
decimals.

An *amount* is quantity times price in cents. It needs up to 71 bits, so it is stored as a struct of
four base-2^19 digits, each a bigint. Digits are summed independently, without carry propagation,
and support 10^13 order lines of any quantity and price without overflow. Build an amount with
`line_amount`, use `subtotal` for intermediate aggregations and `total` for the final aggregation.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(28,2)"
CENT = Decimal("0.01")
DIGIT_BITS = 19
DIGITS = ("d0", "d1", "d2", "d3")


def to_cents(col_name: str) -> Column:
    """Convert a price column of any type to integer cents, rounding half away from zero.

    Values that do not fit `PRICE_TYPE` become null. Prices with no fractional cents (the common
    case) skip the slow decimal conversion.
    """
    double_expr = f"try_cast(`{col_name}` AS double)"
    return F.expr(
        f"""CASE WHEN rint({double_expr} * 100) / 100 = {double_expr} AND abs({double_expr}) < 1e10
                 THEN cast(rint({double_expr} * 100) AS bigint)
                 ELSE cast(try_cast(`{col_name}` AS {PRICE_TYPE}) * 100 AS bigint) END"""
    )


def from_cents(cents: Column) -> Column:
    """Convert a price or price difference from cents to a decimal."""
    return cents.cast("decimal(13,0)") * CENT


def priced(table: DataFrame) -> DataFrame:
    """Add a `price_cents` column and normalize `unit_price` to `PRICE_TYPE`."""
    return table.withColumn("price_cents", to_cents("unit_price")).withColumn(
        "unit_price", from_cents(F.col("price_cents")).cast(PRICE_TYPE)
    )


def line_amount() -> Column:
    """Build the amount struct for an order line processed by `priced`.

    Lines with a null quantity or price are ignored in sums.
    """
    mask = (1 << DIGIT_BITS) - 1
    low = f"quantity * (price_cents & {mask})"
    high = f"quantity * (price_cents >> {DIGIT_BITS}) + ({low} >> {DIGIT_BITS})"
    digits = (
        f"{low} & {mask}",
        f"{high} & {mask}",
        f"{high} >> {DIGIT_BITS} & {mask}",
        f"{high} >> {2 * DIGIT_BITS}",
    )
    return F.struct(*(F.expr(digit).alias(name) for name, digit in zip(DIGITS, digits)))


def subtotal(amount: Column | str) -> Column:
    """Sum amounts into an amount struct that can be aggregated further."""
    return F.struct(
        *(F.sum(digit).alias(name) for name, digit in zip(DIGITS, _get_digits(amount)))
    )


def total(amount: Column | str) -> Column:
    """Sum amounts as `MONEY_TYPE`, returning null if there are no non-null amounts."""
    return _digits_to_money([F.sum(digit) for digit in _get_digits(amount)])


def to_money(amount: Column | str) -> Column:
    """Convert a single amount struct to `MONEY_TYPE`."""
    return _digits_to_money(_get_digits(amount))


def coalesce_zero(money: Column | str) -> Column:
    """Replace nulls with 0 and cast to `MONEY_TYPE`."""
    return F.coalesce(money, F.lit(0)).cast(MONEY_TYPE)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, for tools that expect floats."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def _get_digits(amount: Column | str) -> list[Column]:
    amount = F.col(amount) if isinstance(amount, str) else amount
    return [amount[name] for name in DIGITS]


def _digits_to_money(digits: list[Column]) -> Column:
    """Combine digits into a `MONEY_TYPE` value.

    Nearly all amounts fit in a bigint and take a fast path with a single decimal multiplication.
    """
    d0, d1, d2, d3 = digits
    fits_bigint = (d2 == 0) & (d3 == 0) & (F.greatest(d0, d1) < 2**40)
    terms = [
        digit * (CENT * 2 ** (DIGIT_BITS * place)) for place, digit in enumerate(digits)
    ]
    fast_path = ((d0 + d1 * 2**DIGIT_BITS) * CENT).cast(MONEY_TYPE)
    return F.when(fits_bigint, fast_path).otherwise(
        sum(terms[1:], terms[0]).cast(MONEY_TYPE)
    )
