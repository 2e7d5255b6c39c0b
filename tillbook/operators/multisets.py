"""Find groups of rows with identical content, without collecting any group."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    semi_join,
    join_aggregate,
    null_safe_join_condition,
    union_all,
)
from tillbook.sources.scratch import materialize, materialize_with_metrics


def find_duplicate_multisets(
    df: DataFrame, owner: str, elements: Sequence[str], fingerprint_bits: int = 64
) -> DataFrame:
    """Find owners whose multiset of rows equals a smaller owner's, using null-safe equality.

    Returns `owner`, the smallest matching owner as `original`, and the row count as `size`. Owners
    are matched by fingerprint and then verified row by row. Hash collisions are retried with a
    new salt, so the result is exact.
    """
    entry_cols = [*elements, "repeats"]
    entries = df.groupBy(F.col(owner).alias("owner"), *elements).agg(
        F.count("*").alias("repeats")
    )
    confirmed = []
    for attempt in count():
        entries = materialize(entries, "entries")
        candidates = materialize(
            _match_by_fingerprint(entries, entry_cols, attempt, fingerprint_bits),
            "claims",
        )
        false_matches, metrics = materialize_with_metrics(
            _find_false_matches(entries, entry_cols, candidates),
            "refuted",
            owners=F.count("*"),
        )
        if not metrics["owners"]:
            return union_all([*confirmed, candidates])
        confirmed.append(candidates.join(false_matches, "owner", "left_anti"))
        entries = entries.join(false_matches, "owner", "left_semi")


def _match_by_fingerprint(
    entries: DataFrame, entry_cols: Sequence[str], salt: int, bits: int
) -> DataFrame:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    digest = F.xxhash64(F.lit(salt), *entry_cols, *map(F.isnull, entry_cols))
    fingerprints = entries.groupBy("owner").agg(
        F.shiftrightunsigned(F.bit_xor(digest), 64 - bits).alias("fingerprint"),
        F.sum("repeats").alias("size"),
    )
    originals = fingerprints.groupBy("fingerprint", "size").agg(
        F.min("owner").alias("original")
    )
    return (
        join_aggregate(fingerprints, originals, ["fingerprint", "size"])
        .where("owner != original")
        .select("owner", "original", "size")
    )


def _find_false_matches(
    entries: DataFrame, entry_cols: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Find owners with an entry their original lacks. Sizes match, so a one-way check suffices."""
    candidate_entries = entries.join(candidates, "owner").alias("copy")
    original_entries = semi_join(
        entries.withColumnRenamed("owner", "original"), candidates, "original"
    )
    condition = null_safe_join_condition("copy", "first", ["original", *entry_cols])
    return (
        candidate_entries.join(original_entries.alias("first"), condition, "anti")
        .select("owner")
        .distinct()
    )
