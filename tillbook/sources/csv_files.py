"""CSV exports that round-trip losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# UTF-8 with a header. Quotes are escaped by doubling and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 250_000


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a DataFrame to a new folder of CSV files whose names sort in row order.

    Nulls and empty strings are both written as empty fields. `single_file` writes from a single
    task and is intended for small results that will be opened in a spreadsheet.
    """
    positional_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    float_columns = [
        name for name, dtype in positional_df.dtypes if dtype in ("double", "float")
    ]
    formatted_df = positional_df.withColumns(
        {name: _format_plain_decimal(name) for name in float_columns}
    ).toDF(*df.columns)
    # In single-column output, an unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = (formatted_df.coalesce(1) if single_file else formatted_df).write.options(
        **CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(
        path, lineSep="\n", nullValue=empty_value, emptyValue=empty_value
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read files written by `export_csv`, failing on any field that does not match the schema."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema, lineSep="\n", mode="FAILFAST"
    )


def _format_plain_decimal(column: str) -> Column:
    """Format a float column as a string, avoiding scientific notation if no precision is lost."""
    text = F.col(column).cast("string")
    as_decimal = text.try_cast("decimal(38,20)")
    formatted = F.call_function("format_number", as_decimal, F.lit("0." + "#" * 20))
    return F.when(
        text.contains("E") & (as_decimal == text.cast("double")), formatted
    ).otherwise(text)
