"""As-of join: look up the value in effect on a given day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.operators.spreading import lookup_join_with_hot_keys


def join_as_of_day(
    df: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    value: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Add the `value` of the latest history row with the same key, on or before the row's day.

    `history` has one row per key and day, so each key's timeline is bounded by the date range. Rows
    are matched to their timeline in one equi-join and binary-search it, so they are never sorted by
    day or duplicated. If `hot_keys` is given, their timelines are broadcast to avoid shuffling
    their rows.
    """
    search_steps = "transform(sequence(length(bin(size(entries))) - 1, 0), n -> 1 << n)"
    timelines = (
        history.dropna(subset=key)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(day, value))).alias("entries"))
        .selectExpr(
            key,
            f"entries.`{day}` AS _days",
            f"entries.`{value}` AS _values",
            f"{search_steps} AS _steps",
        )
    )
    latest_index = f"""aggregate(_steps, -1,
                           (at, step) -> if(get(_days, at + step) <= `{day}`, at + step, at))"""
    if hot_keys is None:
        joined = join_aggregate(df, timelines, [key], "left")
    else:
        joined = lookup_join_with_hot_keys(hot_keys, df, timelines, key, "left")
    return joined.select(
        *df.columns, F.get("_values", F.expr(latest_index)).alias(value)
    )
