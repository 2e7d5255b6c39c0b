"""Approximate nearest neighbour search using collision-counting locality-sensitive hashing (LSH).

Each hash function is a single random projection, stored as a sorted array. A query centres a window
on its own projection in every array, and a vector collides with it once per window that contains
it. Nearby vectors collide often, and those that reach a threshold are scored exactly. Instead of
rehashing at a larger radius, the windows are widened (virtual rehashing) until the top k are within
the radius. See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search" (2015).
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    search_top_k,
    filter_valid_vectors,
)

# Window half-width as a multiple of the radius. Radii are distances between unit vectors.
COLLISION_HALF_WIDTH = 1.0
INITIAL_RADIUS = 0.25
RADIUS_GROWTH_FACTOR = 1.25


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: int = 128,
    miss_rate: float = 0.02,
    seed: int = 42,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and exact cosine `score` for the approximate top `k`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A true neighbour is missed
    with probability at most `miss_rate`, and more `projections` leave fewer vectors to verify.
    Each query returns `k` rows unless it has fewer candidates (vectors of the same dimension with a
    different id). Ties go to the smaller `vec_id`. Vectors that are null, empty or zero, or have a
    null or non-finite component or a null id, are dropped. Rows are deduplicated by id, keeping the
    smallest vector.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_dfs = (
        filter_valid_vectors(df).where(is_nonzero) for df in (embeddings, queries)
    )
    threshold = compute_collision_threshold(projections, miss_rate)
    build_index = partial(
        CollisionIndex, projections=projections, threshold=threshold, seed=seed
    )
    return search_top_k(*valid_dfs, build_index, k, "double", shard_rows, block_rows)


def compute_collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest threshold that misses an in-radius vector with probability <= `miss_rate`."""
    collision_prob = math.erf(COLLISION_HALF_WIDTH / math.sqrt(2))
    binomial_pmf = np.ones(1)
    for _ in range(projections):
        binomial_pmf = np.convolve(binomial_pmf, [1 - collision_prob, collision_prob])
    return min(projections, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


class CollisionIndex:
    """An LSH index that sorts the rows of a matrix along each of several random projections."""

    def __init__(self, matrix: np.ndarray, projections: int, threshold: int, seed: int):
        self.threshold = threshold
        self.vectors, self.norms = _rescale_rows(matrix)
        self.directions = np.random.default_rng(seed).normal(
            size=(projections, matrix.shape[1])
        )
        projected = np.einsum("pd,nd->pn", self.directions, self.vectors) / self.norms
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and concatenate them, so one search covers them all.
        self.extent = np.linalg.norm(self.directions, axis=1).max() + 1
        self.shifts = 2 * self.extent * np.arange(projections)
        self.values = (
            np.take_along_axis(projected, order, axis=1) + self.shifts[:, None]
        ).ravel()
        self.rows = order.ravel().astype(np.min_scalar_type(len(matrix)))

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices and cosine similarities of the candidates verified for `query`."""
        (query,), (norm,) = _rescale_rows(query[None])
        centres = self.directions @ query / norm
        starts = ends = self._places(centres)
        collisions = np.zeros(len(excluded), np.min_scalar_type(len(centres)))
        unverified = ~excluded
        rows = np.empty(0, int)
        similarities = np.empty(0)
        radius = INITIAL_RADIUS
        while unverified.any():
            new_bounds = self._places(
                centres - COLLISION_HALF_WIDTH * radius
            ), self._places(centres + COLLISION_HALF_WIDTH * radius)
            new_rows = self._stretches(new_bounds[0], starts) + self._stretches(
                ends, new_bounds[1]
            )
            np.add.at(collisions, np.concatenate(new_rows), collisions.dtype.type(1))
            starts, ends = new_bounds

            candidates = np.flatnonzero(unverified & (collisions >= self.threshold))
            unverified[candidates] = False
            dot_products = np.einsum(
                "nd,d->n", self.vectors.take(candidates, axis=0), query
            )
            rows = np.append(rows, candidates)
            similarities = np.append(
                similarities, dot_products / (self.norms[candidates] * norm)
            )

            if len(rows) < k:
                # Collisions grow no faster than the radius, so skipped radii would add no candidates.
                skip_factor = self.threshold / collisions.max(
                    where=unverified, initial=1
                )
                radius *= RADIUS_GROWTH_FACTOR * max(1, skip_factor)
                continue
            kth_distance = math.sqrt(max(0, 2 - 2 * np.partition(similarities, -k)[-k]))
            if kth_distance <= radius:
                break
            radius = min(kth_distance, radius * RADIUS_GROWTH_FACTOR)
        return rows, similarities

    def _places(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self.values, values.clip(-self.extent, self.extent) + self.shifts
        )

    def _stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [
            self.rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled rows and their norms. Power-of-two scaling is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
