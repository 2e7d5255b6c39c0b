import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm import quality, queries
from tillbook.llm.arrays import hash_strings
from tillbook.llm.quality import (
    fit_mlp,
    fit_temperature,
    fit_word_vectors,
    score_quality,
)
from tillbook.session import summary_frame


def labels(spark, rows):
    return with_conflicting_columns(
        summary_frame(spark, rows, "doc_id bigint, quality int")
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"we feed the {pet} every day" for pet in ("cat", "dog")]
    docs = documents(
        spark, enumerate([*texts, "prices rose by tenths last year", "alone"])
    )
    vectors = fit_word_vectors(docs.coalesce(1))
    indices = quality._hashes_to_vector_indices(
        hash_strings(pa.array(["cat", "dog", "tenths", "alone"]))
    )
    cat, dog, tenths, alone = vectors[indices]
    assert cat @ dog == pytest.approx(1) and cat @ tenths < 0.5 and not alone.any()
    assert (vectors == fit_word_vectors(docs.repartition(4))).all()


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    mlp = fit_mlp(features[:2000], targets[:2000])
    assert ((mlp.probabilities(features[2000:]) > 0.5) == targets[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    ids = list(EDGE_CASE_TEXTS_BY_ID)
    label_rows = [
        (ids[10], 0),
        (ids[12], 1),
        (ids[12], 1),
        (5, 0),
        (5, 1),
        (ids[3], None),
        (None, 1),
    ]
    rows = score_quality(
        make_edge_case_documents(spark), labels(spark, [*label_rows, (77, 0)])
    ).collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS_BY_ID) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[ids[0]] == scores[ids[1]] and scores[ids[13]] == scores[ids[14]]
    assert scores[ids[10]] < 0.5 < scores[ids[12]]


def test_empty_labels_or_documents(spark):
    unlabelled = score_quality(documents(spark, {1: "a b", 2: None}), labels(spark, []))
    assert collect_sorted_rows(unlabelled) == [(1, 0.5), (2, 0.5)]
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).count() == 0


def test_scores_all_documents_when_trained_on_sampled_labels(spark):
    # Every other text is deliberately corrupted after a clean prefix.
    texts = {
        n: generate_text(40, n, 200) + n % 2 * f" {generate_text(1, n)}!!" * 30
        for n in range(600)
    }
    quality_labels = labels(spark, [(n, 1 - n % 2) for n in range(600)])
    scores = score_quality(
        documents(spark, texts), quality_labels, max_labels=100
    ).collect()
    assert sum((score > 0.5) == (n % 2 == 0) for n, score in scores) > 590


def test_held_out_accuracy(spark, medium_tables, corpus):
    scores = queries.quality_scores(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in scores) == sorted(corpus)
    assert all(
        row.held_out == (plain.assign_fold(row.doc_id, 3) == 1) for row in scores
    )
    ground_truth = dict(
        spark.read.parquet(f"{medium_tables}/labels.parquet").drop("toxic").collect()
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in ground_truth
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if ground_truth[row.doc_id] == label
        ]
        assert sum(is_correct) / len(is_correct) > 0.85
