"""Exact top-k maximum inner product search using the threshold algorithm.

Each dimension has a list of the vectors sorted by that component. A query scans every list from the
end that contributes most to its score, and computes the full score of each vector it encounters.
The components at the current depth give an upper bound on the score of any unseen vector, so the
search stops once that threshold falls below the k-th best score. See Fagin, Lotem and Naor,
"Optimal Aggregation Algorithms for Middleware" (2003).
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillbook.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    search_top_k,
    filter_valid_vectors,
)

INITIAL_DEPTH = 32
BIGINT = np.iinfo(np.int64)


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. Each component `x` is
    quantized to `floor(scale * x)`, so scores are exact integers, clamped to the bigint range. A
    query's candidates are the vectors with the same dimension and a different id, and ties go to
    the smaller `vec_id`. Vectors that are null or empty, contain a null or non-finite component,
    or have a null id are dropped. Duplicate ids keep the smallest vector.
    """
    valid_dfs = (filter_valid_vectors(df) for df in (embeddings, queries))
    build_index = partial(SortedLists, scale=scale)
    return search_top_k(*valid_dfs, build_index, k, "bigint", shard_rows, block_rows)


class SortedLists:
    """Index of a matrix's quantized rows, sorted ascending and descending by each dimension."""

    def __init__(self, matrix: np.ndarray, scale: float):
        self.scale = scale
        self.vectors = self._whole_numbers(matrix)
        self.largest = np.abs(self.vectors).max(axis=0)
        ascending = np.argsort(self.vectors.T, axis=1).astype(
            np.min_scalar_type(len(matrix))
        )
        self.lists = np.concatenate([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the rows scored for this query, and their scores."""
        query = self._whole_numbers(query)
        dot_products = (
            _dot_products_float64
            if self.largest @ np.abs(query) < 2**52
            else _dot_products_large_int
        )
        dimensions = np.arange(len(query))
        list_indices = dimensions + len(query) * (query > 0)
        unseen = ~excluded
        rows = np.empty(0, int)
        scores = np.empty(0, np.int64)
        prev_depth, depth = 0, INITIAL_DEPTH
        while unseen.any():
            candidates = self.lists[list_indices, prev_depth:depth].astype(np.intp)
            was_unseen = unseen.copy()
            unseen[candidates.ravel()] = False
            new_rows = np.flatnonzero(was_unseen ^ unseen)
            rows = np.append(rows, new_rows)
            scores = np.append(
                scores, dot_products(self.vectors.take(new_rows, axis=0), query)
            )

            # The k-th score must strictly exceed the threshold: an unseen tie may have a smaller id.
            (threshold,) = dot_products(
                self.vectors[candidates[:, -1], dimensions][None], query
            )
            if np.count_nonzero(scores > threshold) >= k:
                break
            prev_depth, depth = depth, 2 * depth
        return rows, scores

    def _whole_numbers(self, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.nan_to_num(np.floor(self.scale * values))


def _dot_products_float64(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute integer dot products in float64, which is exact while all sums stay below 2^53."""
    return np.einsum("nd,d->n", vectors, query).astype(np.int64)


def _dot_products_large_int(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    to_python_int = np.frompyfunc(int, 1, 1)
    exact_scores = to_python_int(vectors) @ to_python_int(query)
    return exact_scores.clip(BIGINT.min, BIGINT.max).astype(np.int64)
