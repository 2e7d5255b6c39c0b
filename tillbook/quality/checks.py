"""Generic data quality checks. Findings start with the `check_name` and `severity` columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ratios import percent
from tillbook.functions.text import normalize_text
from tillbook.operators.joins import join_aggregate, with_parent_exists_flag, union_all
from tillbook.operators.spreading import lookup_join_with_hot_keys

# IDs are sorted and concatenated in ranges of this many consecutive values.
IDS_PER_RANGE = 2**14

Severity = Literal["LOW", "MEDIUM", "HIGH", "CRITICAL"]
SEVERITIES = get_args(Severity)


@dataclass(frozen=True)
class Check:
    """The name and severity used to label a check's findings."""

    name: str
    severity: Severity

    @property
    def labels(self) -> tuple[Column, Column]:
        """The literal `check_name` and `severity` columns that prefix each finding."""
        return F.lit(self.name).alias("check_name"), F.lit(self.severity).alias(
            "severity"
        )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `duplicate_count`, treating nulls as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("duplicate_count"))
    return key_counts.where("duplicate_count > 1")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, along with their group's `duplicate_count`."""
    return join_aggregate(df, repeated_keys(df, keys), keys)


def duplicate_group_members(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return `duplicate_rows` with each group's lowest ID as `original_id`, for any group size."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(id_col).alias("original_id"), F.count("*").alias("duplicate_count"))
        .where("duplicate_count > 1")
    )
    return join_aggregate(df, duplicate_keys, keys)


def duplicates_after_first(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return `duplicate_group_members`, excluding the lowest ID in each group."""
    return duplicate_group_members(df, keys, id_col).where(
        F.col(id_col) > F.col("original_id")
    )


def duplicate_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, check: Check
) -> DataFrame:
    """Return one finding per duplicate group, listing its integer IDs in ascending order.

    IDs are sorted and concatenated per range to spread large groups across tasks, then the chunks
    are merged. The final list is still a single value, which Spark limits to 2 GB;
    `duplicate_group_members` reports the same duplicates without that limit.
    """
    group_keys = [*keys, "duplicate_count"]
    id_list = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    )
    chunks = F.sort_array(F.collect_list(F.struct("id_range", "ids")))
    return (
        duplicate_rows(df, keys)
        .groupBy(
            *group_keys, F.expr(f"`{id_col}` DIV {IDS_PER_RANGE}").alias("id_range")
        )
        .agg(id_list.alias("ids"))
        .groupBy(*group_keys)
        .agg(F.array_join(chunks["ids"], ",").alias("affected_ids"))
        .select(*check.labels, "*")
    )


def count_by_parent(
    df: DataFrame, parent: DataFrame, key: str, rules: Mapping[Check, Column]
) -> DataFrame:
    """Count rows and rule violations per key, flagging keys that exist in `parent` as `known`.

    Violation counts are named after their checks. Duplicate `parent` keys produce duplicate rows.
    """
    violation_counts = (
        F.count_if(condition).alias(check.name) for check, condition in rules.items()
    )
    key_counts = df.groupBy(key).agg(F.count("*").alias("count"), *violation_counts)
    return with_parent_exists_flag(key_counts, parent, key, "known")


def rule_violations(
    df: DataFrame,
    rules: Mapping[Check, Column],
    counts_by_parent: DataFrame | None = None,
) -> DataFrame:
    """Return one finding per rule, counting the rows that match its condition as `affected_rows`.

    Scans `df` once, or the precomputed `count_by_parent` result for the same rules if provided.
    """
    if counts_by_parent is None:
        counts = {check: F.count_if(condition) for check, condition in rules.items()}
    else:
        df = counts_by_parent.distinct()
        counts = {check: F.coalesce(F.sum(check.name), F.lit(0)) for check in rules}
    return _aggregate_check_counts(df, counts).drop("checked_rows")


def missing_values(df: DataFrame, columns: Mapping[str, Check]) -> DataFrame:
    """Return one finding per column, with its null count and null percentage."""
    null_counts = {
        check: F.count_if(F.isnull(column)) for column, check in columns.items()
    }
    counts = _aggregate_check_counts(df, null_counts)
    null_pct = percent(F.col("affected_rows"), F.col("checked_rows"), 2)
    return counts.withColumn("pct_of_table", null_pct).drop("checked_rows")


def failing_rows(df: DataFrame, rules: Mapping[Check, Column]) -> DataFrame:
    """Return one finding per row and violated rule, with the row's columns, in a single scan."""
    violations = (
        F.when(condition, F.struct(*check.labels)) for check, condition in rules.items()
    )
    fails_any = F.greatest(F.lit(False), *rules.values())
    findings = df.where(fails_any).select(F.inline(F.array(*violations)), "*")
    return findings.dropna(subset="check_name")


def spelling_variants(df: DataFrame, column: str, check: Check) -> DataFrame:
    """Return one finding per value with variants that differ in case or surrounding spaces."""
    return (
        df.select(column)
        .distinct()
        .groupBy(normalize_text(column).alias("normalized_value"))
        .agg(
            F.array_join(F.sort_array(F.collect_list(column)), ",").alias(
                "raw_variants"
            ),
            F.count(column).alias("variant_count"),
        )
        .where("variant_count > 1")
        .select(*check.labels, "*")
    )


def count_orphans(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    primary_key: str,
    counts_by_parent: DataFrame | None = None,
) -> DataFrame:
    """Return a single `affected_rows` count of rows whose foreign key is null or not in `parent`.

    Rows are pre-aggregated by key so that hot keys do not skew the join. Pass a precomputed
    `count_by_parent` result to skip both the pre-aggregation and the join.
    """
    if counts_by_parent is None:
        key_counts = child.groupBy(F.col(foreign_key).alias("key")).count()
        orphans = key_counts.join(
            parent.select(F.col(primary_key).alias("key")), "key", "left_anti"
        )
    else:
        orphans = counts_by_parent.where("NOT known")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("affected_rows"))


def orphan_count(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    primary_key: str,
    check: Check,
    counts_by_parent: DataFrame | None = None,
) -> DataFrame:
    """Return the `count_orphans` result with the check's name and severity."""
    return count_orphans(
        child, parent, foreign_key, primary_key, counts_by_parent
    ).select(*check.labels, "*")


def differs(value: str, expected: str, tolerance: float) -> Column:
    """Return whether two columns differ by more than `tolerance`, or null if either is null."""
    return F.abs(F.col(value) - F.col(expected)) > tolerance


def value_mismatches(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    expected: str,
    tolerance: float,
    check: Check,
    hot: list | None = None,
) -> DataFrame:
    """Return one finding per row whose `value` differs from `expected` by more than `tolerance`.

    `expected` comes from `lookup_df`. Rows whose join key is in `hot` are not shuffled.
    """
    joined = lookup_join_with_hot_keys(hot, df, lookup_df, key)
    return joined.where(differs(value, expected, tolerance)).select(*check.labels, "*")


def is_after(date_col: str, as_of: date | None) -> Column:
    """Return whether `date_col` is after `as_of` (default: today)."""
    return F.col(date_col) > (as_of or F.current_date())


def future_dated(
    df: DataFrame, date_col: str, id_col: str, check: Check, as_of: date | None = None
) -> DataFrame:
    """Return one finding per row dated after `as_of` (default: today)."""
    return df.where(is_after(date_col, as_of)).select(*check.labels, id_col, date_col)


def build_scorecard(totals: Iterable[DataFrame], issues: Sequence[str]) -> DataFrame:
    """Unpivot single-row DataFrames into one `count` per `issue`, in the order of `issues`."""
    counts = union_all(df.unpivot([], None, "issue", "count") for df in totals)
    return counts.fillna(0).orderBy(
        F.array_position(F.lit(list(issues)), F.col("issue"))
    )


def _aggregate_check_counts(
    df: DataFrame, aggregates: Mapping[Check, Column]
) -> DataFrame:
    counts = (
        F.struct(*check.labels, count_expr.alias("affected_rows"))
        for check, count_expr in aggregates.items()
    )
    totals = df.agg(
        F.array(*counts).alias("counts"), F.count("*").alias("checked_rows")
    )
    return totals.select(F.inline("counts"), "checked_rows")
