"""Ratio expressions that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide counts or monetary values, rounding half away from zero to `scale` decimal places.

    Dividing directly would round twice and could turn 0.00499999996 into 0.01, so the quotient is
    first truncated exactly to `scale + 1` decimal places.
    """
    factor = 10 ** (scale + 1)
    dividend = numerator.cast("decimal(30,2)") * factor
    divisor = denominator.cast("decimal(30,2)")
    scaled_quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(scaled_quotient / factor, scale)


def percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `100 * numerator / denominator`, rounded as in `rounded_ratio`."""
    return rounded_ratio(numerator * 100, denominator, scale)
