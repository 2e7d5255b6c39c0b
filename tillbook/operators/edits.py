"""Find texts at edit distance one without pairwise comparison.

An edit inserts, deletes or substitutes one code point. Deleting one code point from a text gives
a *deletion key* (the `stub` column). Two texts differ by a substitution if and only if deleting the
same position gives the same key, and by an insertion if and only if one is a deletion key of the
other. Neighbours are therefore found by grouping on deletion keys and counted by aggregation. The
texts are distinct, so the alphabet bounds each key's group size, however many rows share a text.

Long texts are processed in segments. Each key holds one segment and a digest of the surrounding
text, which keeps the shuffle size linear in the text length. Segments come from nested sections,
so each digest builds on its section's digest instead of rehashing the whole text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.spreading import spread

PIECE_LENGTH = 48
SECTION_LENGTHS = (64 * 64 * PIECE_LENGTH, 64 * PIECE_LENGTH)

# The `cut` value for an unmodified text, which may match a longer text's deletion key.
NO_DELETION = 0

# Approximate number of deletion keys per name. Only used to size tasks.
DELETION_KEYS_PER_TEXT = 16


def one_edit_neighbours(texts: DataFrame, scope: str) -> DataFrame:
    """Return the total weight and minimum id of each text's neighbours within its `scope`.

    `texts` has one row per distinct non-empty `text` in a scope, with a unique `id` and a
    `weight`. Returns `id`, `neighbour_weight` and `nearest_id` for texts that have neighbours.
    """
    key_window = Window.partitionBy(scope, "surroundings", "stub")
    position_window = Window.partitionBy(scope, "surroundings", "stub", "cut").orderBy(
        "id"
    )
    position_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    text_id = F.col("id")
    weight = F.col("weight")
    is_unmodified = F.col("cut") == NO_DELETION

    def aggregate_indels(agg_func, value):
        longer = agg_func(F.when(F.col("first_of_run"), value)).over(key_window)
        shorter = agg_func(F.when(is_unmodified, value)).over(key_window)
        return F.when(is_unmodified, longer).when(F.col("first_of_run"), shorter)

    min_id = F.min(text_id).over(position_window)
    substitution_id = F.when(
        text_id == min_id, F.nth_value(text_id, 2).over(position_window)
    )
    matches = _shared_deletion_keys(texts, scope, ["id", "weight"]).select(
        "id",
        (F.sum(weight).over(position_window) - weight).alias("same_length"),
        F.coalesce(aggregate_indels(F.sum, weight), F.lit(0)).alias("other_length"),
        F.least(
            substitution_id.otherwise(min_id), aggregate_indels(F.min, text_id)
        ).alias("nearest_id"),
    )
    return (
        matches.dropna(subset="nearest_id")
        .groupBy("id")
        .agg(
            F.sum(F.col("same_length") + F.col("other_length")).alias(
                "neighbour_weight"
            ),
            F.min("nearest_id").alias("nearest_id"),
        )
    )


def one_edit_edges(texts: DataFrame, scope: str) -> DataFrame:
    """Return enough (`id`, `linked_id`) edges to connect each component of one-edit neighbours.

    `texts` has one row per distinct non-empty `text` in a scope, with a unique `id`.
    """
    key_window = Window.partitionBy(scope, "surroundings", "stub")
    position_window = Window.partitionBy(scope, "surroundings", "stub", "cut")
    hub_ids = F.array(
        F.min("id").over(position_window),
        F.min(F.when(F.col("cut") == NO_DELETION, F.col("id"))).over(key_window),
    )
    return (
        _shared_deletion_keys(texts, scope, ["id"])
        .select("id", hub_ids.alias("hubs"))
        .select("id", F.explode("hubs").alias("linked_id"))
        .where(F.col("id") != F.col("linked_id"))
    )


def _shared_deletion_keys(
    texts: DataFrame, scope: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Keep deletion keys whose hash occurs in multiple texts, to avoid sorting the majority."""
    deletion_keys = _generate_deletion_keys(
        spread(texts, "id", growth=DELETION_KEYS_PER_TEXT), [scope, *passthrough_cols]
    ).withColumn("hash", F.xxhash64(scope, "surroundings", "stub"))
    shared_hashes = (
        spread(deletion_keys, "hash", texts, DELETION_KEYS_PER_TEXT)
        .groupBy("hash")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .where("is_shared")
    )
    return deletion_keys.join(shared_hashes, "hash", "left_semi")


def _generate_deletion_keys(
    texts: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Generate one key per code point of each text, plus one per segment of the unmodified text.

    Deleting any character of `ooo` gives the same key, so an insertion is counted only where
    `first_of_run` is true.
    """
    deletions = (
        _segment_texts(texts, missing=0)
        .selectExpr("*", "explode(sequence(1, length(piece))) AS cut")
        .selectExpr(
            *passthrough_cols,
            "surroundings",
            "overlay(piece PLACING '' FROM cut FOR 1) AS stub",
            "cut",
            """substring(piece, cut, 1) != if(cut = 1, letter_before, substring(piece, cut - 1, 1))
               AS first_of_run""",
        )
    )
    unmodified = _segment_texts(texts, missing=1).selectExpr(
        *passthrough_cols,
        "surroundings",
        "piece AS stub",
        f"{NO_DELETION} AS cut",
        "false AS first_of_run",
    )
    return deletions.unionByName(unmodified)


def _segment_texts(texts: DataFrame, missing: int) -> DataFrame:
    """Split texts into segments, each as if `missing` code points had been deleted from it."""
    segments = texts.withColumnRenamed("text", "piece").withColumns(
        {"letter_before": F.lit(""), "surroundings": F.lit(b"")}
    )
    for length in (*SECTION_LENGTHS, PIECE_LENGTH):
        segments = _split_segments(segments, length, missing)
    return segments


def _split_segments(segments: DataFrame, length: int, missing: int) -> DataFrame:
    """Split each segment further, hashing the rest of the parent segment into `surroundings`."""
    segment_length = length - missing
    starts = f"explode(sequence(1, length(piece) + {missing}, {length})) AS start"
    prefix_digest = "sha2(hex(surroundings) || ':' || left(piece, start - 1), 256)"
    context_digest = f"unhex(sha2({prefix_digest} || substring(piece, start + {segment_length}), 256))"
    column_exprs = {
        "piece": f"substring(piece, start, {segment_length})",
        "letter_before": "if(start = 1, letter_before, substring(piece, start - 1, 1))",
        "surroundings": f"if(start = 1 AND length(piece) <= {segment_length}, surroundings, {context_digest})",
    }
    columns = {name: F.expr(expr) for name, expr in column_exprs.items()}
    return segments.selectExpr("*", starts).withColumns(columns).drop("start")
