"""Config-driven data quality rules, so that validating a new table needs no new code.

A rule is a mapping, such as an entry in a JSON list, with a `name`, the `table` it validates, a
rule type (`kind`) and that type's settings. The types, settings and failure conditions are:

    missing         column                               the value is null
    below           column, limit                        the value is less than the limit
    above           column, limit                        the value or date exceeds the limit
    condition       sql                                  a Spark SQL predicate is true
    orphan          key, parent, parent_key              the key is null or not in the parent
    repeated_key    columns                              another row has the same values
    respelled       column                               the value has multiple spellings
    before_parent   column, parent_column, and orphan's  the value is less than the parent's
    unlike_parent   tolerance, and before_parent's       abs(value - parent value) > tolerance

Null and NaN values never violate `below`, `above`, `before_parent` or `unlike_parent` rules.
"""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ratios import percent
from tillbook.functions.text import normalize_text
from tillbook.operators.joins import union_all
from tillbook.quality import checks


def _nan_to_null(rows: DataFrame, column: str) -> Column:
    """Replace NaN with null, because Spark treats NaN as greater than any number."""
    is_float = dict(rows.dtypes).get(column) in ("float", "double")
    return F.nanvl(column, F.lit(None)) if is_float else F.col(column)


def _is_missing(rows: DataFrame, column: str) -> Column:
    return rows[column].isNull()


def _is_below(rows: DataFrame, column: str, limit: float | str) -> Column:
    return _nan_to_null(rows, column) < limit


def _is_above(rows: DataFrame, column: str, limit: float | str) -> Column:
    return _nan_to_null(rows, column) > limit


def _sql_condition(_rows: DataFrame, sql: str) -> Column:
    return F.expr(sql)


def _count_orphans(
    rows: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    return checks.count_orphans(rows, parent, key, parent_key)


def _count_duplicate_key_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return checks.repeated_keys(rows, columns).agg(F.sum("duplicate_count"))


def _count_inconsistent_spellings(rows: DataFrame, column: str) -> DataFrame:
    spelling_counts = rows.groupBy(F.col(column).alias("spelling")).count()
    variant_counts = spelling_counts.groupBy(normalize_text("spelling")).agg(
        F.count("*").alias("spellings"), F.sum("count").alias("rows")
    )
    return variant_counts.where("spellings > 1").agg(F.sum("rows"))


def _count_before_parent(
    rows: DataFrame,
    column: str,
    key: str,
    parent: DataFrame,
    parent_key: str,
    parent_column: str,
) -> DataFrame:
    return _count_against_parent(
        rows.select(key, _nan_to_null(rows, column)),
        parent.select(parent_key, _nan_to_null(parent, parent_column)),
        F.col("value") < F.col("expected"),
    )


def _count_parent_mismatches(
    rows: DataFrame,
    column: str,
    key: str,
    parent: DataFrame,
    parent_key: str,
    parent_column: str,
    tolerance: float,
) -> DataFrame:
    # Compare as decimals: as doubles, 100.01 and 100.00 differ by more than 0.01.
    decimal_type = "decimal(37,10)"
    return _count_against_parent(
        rows.select(key, F.col(column).try_cast(decimal_type)),
        parent.select(parent_key, F.col(parent_column).try_cast(decimal_type)),
        checks.differs("value", "expected", tolerance),
    )


def _count_against_parent(
    child: DataFrame, parent: DataFrame, is_invalid: Column
) -> DataFrame:
    child = child.toDF("key", "value")
    parent = parent.toDF("parent_key", "expected")
    keys_match = F.col("key") == F.col("parent_key")
    return child.join(parent, keys_match & is_invalid, "left_semi").agg(F.count("*"))


# Row-level rules return a predicate. All row-level rules for a table share a single scan.
ROW_RULE_TYPES = {
    "missing": _is_missing,
    "below": _is_below,
    "above": _is_above,
    "condition": _sql_condition,
}

# Table-level rules compare rows and return a single-value DataFrame with the violation count.
TABLE_RULE_TYPES = {
    "orphan": _count_orphans,
    "repeated_key": _count_duplicate_key_rows,
    "respelled": _count_inconsistent_spellings,
    "before_parent": _count_before_parent,
    "unlike_parent": _count_parent_mismatches,
}
RULE_TYPES = ROW_RULE_TYPES | TABLE_RULE_TYPES


@dataclass(frozen=True)
class Rule:
    """A data quality rule defined in configuration."""

    name: str
    table: str
    kind: str
    settings: Mapping

    @classmethod
    def parse(cls, entry: Mapping) -> "Rule":
        """Parse a config entry, raising ValueError for an unknown kind or invalid settings."""
        settings = dict(entry)
        try:
            name = settings.pop("name")
            table = settings.pop("table")
            kind = settings.pop("kind")
            inspect.signature(RULE_TYPES[kind]).bind(table, **settings)
        except (KeyError, TypeError) as error:
            raise ValueError(f"Invalid rule {dict(entry)}: {error}") from error
        return cls(name, table, kind, settings)

    def apply(self, read_table: Callable[[str], DataFrame]) -> Column | DataFrame:
        """Return a predicate for a row-level rule, or a violation count for a table-level rule."""
        settings = dict(self.settings)
        if "parent" in settings:
            settings["parent"] = read_table(settings["parent"])
        return RULE_TYPES[self.kind](read_table(self.table), **settings)


def run_rules(
    config: Iterable[Mapping], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per rule with its checked row count, violation count and violation percentage.

    `read_table` loads a table by the name used in the rules; pass `spark.table` for catalog tables.
    """
    rules = [Rule.parse(entry) for entry in config]
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each rule a name of its own.")
    read_table = cache(read_table)
    tables = dict.fromkeys(rule.table for rule in rules)
    counts = union_all(
        _table_counts(
            table, [rule for rule in rules if rule.table == table], read_table
        )
        for table in tables
    )
    return (
        counts.groupBy("rule_name", "table_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("affected_rows").alias("affected_rows"),
        )
        .withColumn(
            "pct_of_table", percent(F.col("affected_rows"), F.col("checked_rows"), 2)
        )
    )


def _table_counts(
    table: str, rules: Sequence[Rule], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return partial counts to sum per rule, from one shared scan plus each table-level rule."""

    def build_count_struct(rule: Rule) -> Column:
        is_invalid = (
            rule.apply(read_table) if rule.kind in ROW_RULE_TYPES else F.lit(False)
        )
        return F.struct(F.lit(rule.name), F.count("*"), F.count_if(is_invalid))

    counts = read_table(table).select(
        F.inline(F.array(*map(build_count_struct, rules)))
    )
    for rule in rules:
        if rule.kind in TABLE_RULE_TYPES:
            counts = counts.union(
                rule.apply(read_table).select(F.lit(rule.name), F.lit(0), "*")
            )
    counts = counts.toDF("rule_name", "checked_rows", "affected_rows")
    return counts.withColumn("table_name", F.lit(table))
