"""Recovery of dates that fail to parse and become null on load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date

# Alternative point-of-sale date formats. Each uses named capture groups, and ambiguous dates are
# parsed day-first.
FALLBACK_DATE_PATTERNS = (
    r"(?<year>[0-9]{4})-(?<month>[0-9]{1,2})-(?<day>[0-9]{1,2})",
    r"(?<day>[0-9]{1,2})/(?<month>[0-9]{1,2})/(?<year>[0-9]{4})",
)


def recover_dates(
    raw_df: DataFrame,
    key_col: str,
    date_col: str,
    patterns: Sequence[str] = FALLBACK_DATE_PATTERNS,
) -> DataFrame:
    """Return rows with unparseable dates, with a `proposed_date` where a fallback pattern matches.

    `is_ambiguous` flags proposals where swapping day and month gives a different valid date.
    """
    text = F.trim("raw_value")
    iso_candidates = (
        F.when(
            text.rlike(rf"\A{pattern}\z"),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in patterns
    )
    parsed_date = F.coalesce(*iso_candidates).try_cast("date")
    return (
        raw_df.select(
            F.lit(date_col).alias("field"),
            F.col(key_col).alias("row_id"),
            F.col(date_col).cast("string").alias("raw_value"),
        )
        .where(F.isnotnull("raw_value") & parse_date("raw_value").isNull())
        .withColumn("proposed_date", F.when(F.year(parsed_date) > 0, parsed_date))
        .withColumn(
            "is_ambiguous",
            F.expr(
                "day(proposed_date) <= 12 AND day(proposed_date) != month(proposed_date)"
            ),
        )
    )
