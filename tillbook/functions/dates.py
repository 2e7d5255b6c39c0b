"""Date expressions. Months are first-of-month dates internally and `YYYY-MM` in results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept `2024-7-4`, `2024`, year 0 and trailing text.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(col_name: str) -> Column:
    """Parse a string column as a strict `YYYY-MM-DD` date, returning null if invalid."""
    text = F.col(col_name)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring(date_col, 1, len("YYYY-MM"))


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the difference in calendar months, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of months from `start` to `end`, inclusive. Requires `start <= end`."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
