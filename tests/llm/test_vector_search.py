import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import vectors, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.neighbours import (
    CollisionIndex,
    compute_collision_threshold,
    nearest_neighbours,
)
from tillbook.llm.top_k import SortedLists, top_inner_products

INFINITY, NAN = float("inf"), float("nan")
VALID_VECTORS = {
    1: [1.0, 0.0],
    2: [2.0, 0.0],
    3: [1.0, 0.0],
    4: [-1.0, -0.001],
    5: [1.0, 2.0, 3.0],
}
ZERO_VECTORS = {6: [0.0, 0.0]}
INVALID_VECTOR_ROWS = [
    (7, None),
    (8, []),
    (9, [1.0, None]),
    (10, [NAN, 1.0]),
    (11, [-INFINITY, 1.0]),
]
DUPLICATE_AND_NULL_ID_ROWS = [(1, [1.0, 0.0]), (2, [9.0, 9.0]), (None, [1.0, 1.0])]


@pytest.fixture
def awkward(spark):
    rows = [
        *VALID_VECTORS.items(),
        *ZERO_VECTORS.items(),
        *INVALID_VECTOR_ROWS,
        *DUPLICATE_AND_NULL_ID_ROWS,
    ]
    return with_conflicting_columns(vectors(spark, rows))


@pytest.fixture(scope="module")
def embeddings(spark, medium_tables):
    df = spark.read.parquet(f"{medium_tables}/embeddings.parquet")
    return dict(df.select("vec_id", "embedding").collect())


def recall(actual, expected):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_nearest_neighbours_handles_edge_case_rows(awkward):
    expected = plain.exact_top_k(VALID_VECTORS, VALID_VECTORS, plain.cosine)
    assert_same_rows(
        collect_sorted_rows(nearest_neighbours(awkward, awkward)), expected
    )


def test_top_inner_products_handles_edge_case_rows(awkward):
    expected = plain.exact_top_k(
        VALID_VECTORS | ZERO_VECTORS,
        VALID_VECTORS | ZERO_VECTORS,
        plain.integer_product,
    )
    assert collect_sorted_rows(top_inner_products(awkward, awkward)) == expected


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_input_returns_empty_result_with_same_schema(spark, awkward, search):
    expected_dtypes = search(awkward, awkward).dtypes
    for result_df in search(vectors(spark, []), awkward), search(
        awkward, vectors(spark, [])
    ):
        assert result_df.count() == 0 and result_df.dtypes == expected_dtypes


def test_handles_empty_shards_and_query_blocks(spark):
    df = vectors(spark, VALID_VECTORS.items())
    result_df = top_inner_products(df, df, shard_rows=1, block_rows=1)
    assert collect_sorted_rows(result_df) == plain.exact_top_k(
        VALID_VECTORS, VALID_VECTORS, plain.integer_product
    )


def test_extreme_components_do_not_overflow(spark):
    df = vectors(spark, [(1, [1e300, 0.0]), (2, [3e-300, 4e-300]), (3, [-1e300, 0.0])])
    query_df = df.where("vec_id = 1")
    assert_same_rows(
        collect_sorted_rows(nearest_neighbours(df, query_df)),
        [(1, 1, 2, 0.6), (1, 2, 3, -1.0)],
    )
    assert collect_sorted_rows(top_inner_products(df, query_df)) == [
        (1, 1, 2, 0),
        (1, 2, 3, -(2**63)),
    ]


def test_sharded_search_handles_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 16))
    matrix[::3] = matrix[0]
    vectors_by_id = dict(enumerate(matrix.tolist()))
    df = vectors(spark, vectors_by_id.items())
    query_ids = range(0, 1500, 25)
    search_args = df, df.where("vec_id % 25 = 0")
    exact_df = top_inner_products(*search_args, shard_rows=400, block_rows=25)
    assert collect_sorted_rows(exact_df) == plain.exact_top_k(
        vectors_by_id, query_ids, plain.integer_product
    )
    neighbours = collect_sorted_rows(
        nearest_neighbours(*search_args, shard_rows=400, block_rows=25)
    )
    assert (
        recall(neighbours, plain.exact_top_k(vectors_by_id, query_ids, plain.cosine))
        >= 0.95
    )
    assert [vec_id for query_id, _, vec_id, _ in neighbours if query_id == 75] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_collision_index_prunes_most_candidates():
    matrix = np.random.default_rng(1).normal(size=(8000, 24))
    index = CollisionIndex(matrix, 128, compute_collision_threshold(128, 0.02), seed=0)
    candidates, _ = index.search(matrix[0], 5, np.arange(8000) == 0)
    assert 5 <= len(candidates) < 800


def test_threshold_algorithm_terminates_early():
    matrix = np.random.default_rng(2).normal(size=(8000, 3))
    candidates, scores = SortedLists(matrix, 256).search(
        matrix[0], 5, np.zeros(8000, bool)
    )
    all_scores = np.floor(256 * matrix) @ np.floor(256 * matrix[0])
    assert len(candidates) < 4000 and sorted(scores)[-5:] == sorted(all_scores)[-5:]


def test_cosine_neighbours_recall_on_embeddings(spark, medium_tables, embeddings):
    actual = collect_sorted_rows(queries.cosine_neighbours(spark, medium_tables))
    expected = plain.exact_top_k(
        embeddings, range(0, len(embeddings), 50), plain.cosine
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert (
            abs(score - plain.cosine(embeddings[query_id], embeddings[vec_id])) < 1e-14
        )


def test_top_inner_products_on_embeddings_match_brute_force(
    spark, medium_tables, embeddings
):
    expected = plain.exact_top_k(
        embeddings, range(0, len(embeddings), 50), plain.integer_product
    )
    assert (
        collect_sorted_rows(queries.highest_inner_products(spark, medium_tables))
        == expected
    )
