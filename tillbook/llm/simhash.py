"""Groups of near-duplicate documents, by SimHash fingerprints (Charikar, 2002).

Equal fingerprints are merged first. The distinct ones meet in buckets under their Golay keys, are
verified there by their bit distance, and the links are closed into connected components.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from tillbook.llm.tables import (
    join_documents,
    shuffle_partitions,
    materialize_compressed,
    texts_by_id,
)
from tillbook.operators.components import connected_components, make_edge_reducer
from tillbook.operators.joins import join_aggregate, union_all

SEED = 42
SHINGLES_PER_BATCH = 50_000
# A bucket with more fingerprints is split before it is verified.
BUCKET_LIMIT = 1024


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id` and the 64-bit `fingerprint` of the whole `text`, as a signed bigint.

    A to Z are lowered and words end at ASCII white space. A bit is 1 if it is set in the XXH64 of
    over half of the shingles, repeats included. A text of fewer words is one shingle, and a null or
    blank one has fingerprint 0.
    """

    def fingerprint_all(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            found = np.array(
                [_fingerprint(text.as_py(), shingle_words) for text in texts], "int64"
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found})

    return texts_by_id(documents).mapInArrow(
        fingerprint_all, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id`, the smallest id that a chain of links reaches.

    Documents link if their `fingerprints` differ in at most `max_distance` bits, so all blank ones
    form a group. Rows without a `doc_id` are left out, rows that share one count once with their
    smallest text, and other columns are ignored.
    """
    hashed = materialize_compressed(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    return group_fingerprints(hashed, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row, with all its columns, for the smallest id of each of `near_duplicate_groups`."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return join_documents(
        documents, materialize_compressed(firsts, "originals"), "left_semi"
    )


def group_fingerprints(
    hashed: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add `component_id` to `doc_id` and `fingerprint`. `bucket_limit` never changes the result."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    if bucket_limit < 2**max_distance:
        raise ValueError(
            f"A bucket of {2**max_distance} fingerprints cannot always be split."
        )
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = materialize_compressed(distinct, "distinct-fingerprints")
    # The keys take fifty times the room of the fingerprints, so tasks must not follow the bytes.
    keyed = distinct.repartition(
        shuffle_partitions(hashed.sparkSession), "node"
    ).mapInArrow(_add_bucket_keys, "fingerprint bigint, node bigint, key bigint")
    buckets = union_all(_split_oversized_buckets(keyed, max_distance, bucket_limit))
    roots = connected_components(
        materialize_compressed(_verified_links(buckets, max_distance), "near-links")
    )
    components = distinct.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return join_aggregate(hashed, components, ["fingerprint"])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[skip:] for skip in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def _add_bucket_keys(batches):
    for batch in batches:
        owners, keys = compute_fuzzy_keys(batch["fingerprint"].to_numpy())
        yield batch.take(owners).append_column("key", pa.array(keys))


def _split_oversized_buckets(
    keyed: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """The keyed fingerprints in buckets of at most `limit`, in which all close pairs still meet.

    The bits that vary within a crowded bucket are dealt into `max_distance + 1` hands. A close pair
    agrees on at least one, so each hand keys smaller buckets, in which fewer bits vary.
    """
    varying = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), varying)
        crowded = materialize_compressed(
            sizes.where(F.col("size") > limit), "crowded-buckets"
        )
        if crowded.isEmpty():
            yield keyed
            return
        yield keyed.join(crowded, "key", "left_anti")
        hands = crowded.select(
            "key", F.explode(_round_robin_bit_masks(max_distance + 1)).alias("hand")
        )
        finer = F.xxhash64(
            "key", "hand", F.col("fingerprint").bitwiseAND(F.col("hand"))
        )
        keyed = keyed.join(hands, "key").select(
            "fingerprint", "node", finer.alias("key")
        )
        keyed = materialize_compressed(keyed, "split-buckets")


def _round_robin_bit_masks(count: int) -> Column:
    """Masks that share out the set bits of `varying` in turn."""
    every_bit = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    bits = F.filter(every_bit, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda hand: F.aggregate(
            F.filter(bits, lambda _, turn: turn % count == hand),
            F.lit(0).cast("bigint"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _verified_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Merge-join the sorted buckets with themselves, and keep links that span the close pairs.

    In a cloud of near copies most pairs are close, and are found under many keys. They are thinned
    to a forest where they are found, and never become rows.
    """
    thin_out = make_edge_reducer()

    def close_pairs(batches):
        unfinished = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            keys, bits, nodes = (
                rows[name].to_numpy() for name in ("key", "fingerprint", "node")
            )
            later = np.arange(len(rows) - len(batch), len(rows))
            gap = 1
            while len(
                later := later[(later >= gap) & (keys[later] == keys[later - gap])]
            ):
                differing = (bits[later] ^ bits[later - gap]).view(np.uint64)
                close = later[np.bitwise_count(differing) <= max_distance]
                if len(close):
                    yield pa.record_batch(
                        {"child": nodes[close], "parent": nodes[close - gap]}
                    )
                gap += 1
            unfinished = [rows[np.searchsorted(keys, keys[-1]) :]]

    return (
        buckets.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: thin_out(close_pairs(batches)),
            "child bigint, parent bigint",
        )
    )
