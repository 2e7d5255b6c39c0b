from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS_BY_ID, make_edge_case_documents, documents
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows
from tillbook.llm import golay, queries
from tillbook.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tillbook.session import settings, summary_frame


def to_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    min_weights = np.bitwise_count(golay.ERROR_PATTERNS[:, 0])
    assert np.bincount(min_weights).tolist() == [1, 23, 253, 1771]
    assert (
        (golay.ERROR_PATTERNS >= 0).sum(axis=1) == np.where(min_weights == 3, 6, 1)
    ).all()


@pytest.mark.parametrize(
    "centre", [0, 2**64 - 1, *(Random(n).getrandbits(64) for n in range(6))]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    bit_flips = (bits for count in range(4) for bits in combinations(range(64), count))
    neighbours = to_int64(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips)
    row_indices, keys = golay.compute_fuzzy_keys(neighbours)
    assert (
        len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])]))
        == len(neighbours)
        == 43_745
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = golay.compute_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    )
    assert len(keys) < 52 * 50_000 and len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize("distance, bucket_limit", [(3, 1024), (3, 40), (1, 40)])
def test_components_of_dense_clusters_and_chains_match_brute_force(
    spark, distance, bucket_limit
):
    rng = Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    variable_bits = [*range(0, 64, 4), 63]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 8)))
        for _ in range(400)
    ]
    fingerprints = dict(enumerate(rng.sample(chain + cluster, len(chain + cluster))))
    rows = zip(fingerprints, to_int64(fingerprints.values()).tolist())
    fingerprints_df = summary_frame(spark, rows, "doc_id bigint, fingerprint bigint")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    with settings(spark, LARGE_INPUT_CONF | small_batch_conf):
        groups_df = group_fingerprints(fingerprints_df, distance, bucket_limit)
        actual = dict(groups_df.select("doc_id", "component_id").collect())
    assert actual == plain.hamming_components(fingerprints, distance)


def test_groups_and_deduplicates_edge_case_documents(spark):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
    }
    components = plain.hamming_components(fingerprints)
    expected = zip(
        fingerprints,
        to_int64(fingerprints.values()).tolist(),
        map(components.get, fingerprints),
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_edge_case_documents(spark))
    ) == sorted(expected)
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text", "turn")) == [
        (doc_id, EDGE_CASE_TEXTS_BY_ID[doc_id], "my turn")
        for doc_id in sorted(set(components.values()))
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(spark.range(1), max_distance=4)


def test_corpus_groups_match_brute_force(spark, medium_tables, corpus):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in corpus.items()}
    components = plain.hamming_components(fingerprints)
    assert collect_sorted_rows(queries.simhash_groups(spark, medium_tables)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(corpus)
    ]
