"""Batch top-k vector search, split into tiles of bounded size.

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task indexes one shard
and searches it for one block of queries, emitting only the top matches for that tile.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import find_run_offsets
from tillbook.llm.tables import deduplicate_by_id, shuffle_partitions
from tillbook.session import summary_frame

SHARD_ROWS = 8192
BLOCK_ROWS = 4096


class Index(Protocol):
    """A search index over the rows of a matrix."""

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return row indices and scores that include the top `k` found, masking `excluded` rows."""


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` (cast to doubles) for the rows that are valid for search.

    A valid row has a non-null id and a non-empty embedding with only finite components. Valid rows
    are deduplicated by id, keeping the smallest vector.
    """
    typed = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return deduplicate_by_id(typed.where(is_finite & (F.size("embedding") > 0)))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray], Index],
    k: int,
    score_type: str,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` highest-scoring matches.

    Both inputs must come from `filter_valid_vectors`. Each query is compared with vectors of the
    same dimension, excluding the one with its own id. Ties go to the smaller `vec_id`. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_shards = -(-vectors.count() // shard_rows)
    num_blocks = -(-queries.count() // block_rows)
    if not num_shards or not num_blocks:
        schema = f"query_id bigint, rank int, vec_id bigint, score {score_type}"
        return summary_frame(vectors.sparkSession, [], schema)

    def search_tile(shard, block):
        matches = [_empty_matches(score_type)]
        matrices = _matrices_by_dimension(shard)
        for dimension, query_batch in _matrices_by_dimension(block).items():
            if dimension in matrices:
                matches.extend(
                    _search(*matrices[dimension], *query_batch, build_index, k)
                )
        return pa.table(
            [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
        )

    tiles = _group_by_tile(
        vectors, ("shard", num_shards), ("block", num_blocks)
    ).cogroup(_group_by_tile(queries, ("block", num_blocks), ("shard", num_shards)))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _group_by_tile(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Group rows by tile, hash-partitioning on `hash_axis` and replicating along `replica_axis`."""
    tiled = df.withColumn(
        hash_axis[0], F.pmod(F.xxhash64("vec_id"), F.lit(hash_axis[1])).cast("int")
    )
    tiled = tiled.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
    )
    # Tiles are small but compute-heavy, so the partition count must not be based on data size.
    num_partitions = shuffle_partitions(df.sparkSession)
    return tiled.repartition(num_partitions, "shard", "block").groupBy("shard", "block")


def _matrices_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its ids and embedding matrix."""
    table = table.append_column(
        "length", pc.list_value_length(table["embedding"])
    ).sort_by("length")
    dimensions = table["length"].to_numpy()
    return {
        dimensions[start]: (
            table["vec_id"][start:end].to_numpy(),
            pc.list_flatten(table["embedding"][start:end])
            .to_numpy()
            .reshape(end - start, -1),
        )
        for start, end in pairwise(find_run_offsets(dimensions))
    }


def _search(vec_ids, matrix, query_ids, queries, build_index, k):
    index = build_index(matrix)
    for query_id, query in zip(query_ids, queries):
        row_indices, scores = index.search(query, k, vec_ids == query_id)
        if len(row_indices) > k:
            top_mask = scores >= np.partition(scores, -k)[-k]
            row_indices = row_indices[top_mask]
            scores = scores[top_mask]
        top_k = np.lexsort([~vec_ids[row_indices], scores])[-k:]
        yield np.full(len(top_k), query_id), vec_ids[row_indices[top_k]], scores[top_k]


def _empty_matches(score_type: str) -> tuple[np.ndarray, ...]:
    ids = np.empty(0, np.int64)
    return ids, ids, ids.astype({"bigint": np.int64, "double": np.float64}[score_type])
