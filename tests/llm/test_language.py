from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.samples import make_edge_case_documents, make_edge_case_rows, documents
from tillbook.llm import queries
from tillbook.llm.language import identify_languages, fit_language_model
from tillbook.session import summary_frame

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ku mi no ra ta",
    "bb": "sch ung ein ber tz",
    "cc": "ля но сть при же",
}


def generate_language_text(language, n_words, seed=0):
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 2000)) for language in SYLLABLES
    ]
    edge_case_rows = [
        (None, generate_language_text("aa", 50)),
        ("dd", None),
        ("ee", "123 ..."),
        rows[0],
    ]
    return fit_language_model(
        summary_frame(spark, rows + edge_case_rows, "lang string, text string")
    )


def predict_languages(spark, model, *texts):
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    return predictions.orderBy("doc_id").collect()


def test_training_ignores_null_labels_and_texts_without_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_detects_languages_and_proportions_in_multilingual_text(spark, model):
    bilingual = (
        f"{generate_language_text('bb', 70, 1)} {generate_language_text('aa', 30, 2)}"
    )
    trilingual = f"{generate_language_text('aa', 40, 3)}\n{generate_language_text('cc', 100, 4).upper()}, {generate_language_text('bb', 60, 5)}"
    mostly_monolingual = (
        f"{generate_language_text('aa', 200, 6)} {generate_language_text('bb', 1, 7)}"
    )
    rows = predict_languages(spark, model, bilingual, trilingual, mostly_monolingual)
    assert [
        [(name, round(share, 2)) for name, share in row.languages] for row in rows
    ] == [
        [("bb", 0.7), ("aa", 0.3)],
        [("cc", 0.5), ("bb", 0.3), ("aa", 0.2)],
        [("aa", 1.0)],
    ]
    assert [(row.lang_pred, round(row.score, 2)) for row in rows] == [
        ("bb", 0.7),
        ("cc", 0.5),
        ("aa", 1.0),
    ]


def test_long_text_is_not_truncated(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        f"{generate_language_text('aa', 100_000)} {generate_language_text('bb', 150_000)}",
    )
    assert (row.lang_pred, round(row.score, 2)) == ("bb", 0.6)


def test_unseen_script_has_zero_known_share(spark, model):
    (row,) = predict_languages(
        spark, model, "καλημέρα κόσμε αυτό είναι ένα κείμενο στα ελληνικά"
    )
    assert row.lang_pred in model.languages
    assert (row.score, row.known_share, row.languages) == (0, 0, [])


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = identify_languages(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.rank == "my rank"


def test_empty_training_or_prediction_input(spark, model):
    empty_docs = documents(spark, []).withColumn("lang", F.lit("aa"))
    assert identify_languages(empty_docs, model).count() == 0
    assert [row.lang_pred for row in predict_languages(spark, model, None, "")] == [
        "und",
        "und",
    ]
    (row,) = predict_languages(spark, fit_language_model(empty_docs), "some words")
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark, medium_tables):
    ground_truth = spark.read.parquet(f"{medium_tables}/documents.parquet")
    rows = (
        queries.document_languages(spark, medium_tables)
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert all(row.held_out == (plain.assign_fold(row.doc_id, 4) == 2) for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == ground_truth.count() and sum(is_correct) / len(is_correct) > 0.98
    )
