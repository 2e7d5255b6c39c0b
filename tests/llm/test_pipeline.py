import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import make_edge_case_documents, generate_text
from tests.llm.test_packing import unpack_sequences
from tests.support import files_in, list_scratch_tables
from tillbook.llm.tables import materialize_compressed
from tillbook.session import summary_frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_applies_all_stages(spark, tmp_path, byte_tokenizer):
    original = generate_text(2000, 1)
    passage = generate_text(60, 2)
    clean_texts = {
        1: original,
        2: f"{generate_text(30, 3)} {passage}",
        3: f"{generate_text(50, 4)}\n\n{generate_text(5, 5)} ",
    }
    dirty_texts = {
        4: None,
        5: "1234 ... !!",
        6: original,
        7: original.upper() + " once",
        8: f"{generate_text(200, 6)} {passage} {generate_text(9, 7)}",
        9: " ".join(original.split()[100:150]),
        # Dummy password for testing.
        10: f"{generate_text(20, 8)} password: Tulip4827 {generate_text(20, 9)}",
    }
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    unseen_language_row = (
        11,
        "καλημέρα κόσμε αυτό είναι ένα κείμενο στα ελληνικά",
        None,
        None,
        None,
    )
    summary_frame(spark, [*rows, unseen_language_row], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    input_files = files_in(tmp_path)
    scratch_tables_before = list_scratch_tables(spark)
    tokens_by_doc = unpack_sequences(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), 1024
    )
    assert files_in(tmp_path) == input_files
    assert [
        name.split("-")[0]
        for name in list_scratch_tables(spark) - scratch_tables_before
    ] == ["packing"]
    decode = Tokenizer.from_file(byte_tokenizer).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == clean_texts | {
        8: f"{generate_text(200, 6)} {generate_text(9, 7)}",
        10: dirty_texts[10].replace("Tulip4827", "[REDACTED]"),
    }


@pytest.mark.parametrize("unlearned", ["de", "fr"])
def test_filters_out_unseen_language_in_known_script(spark, medium_tables, unlearned):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    docs = docs.where(F.col("text").rlike(r"\p{L}")).withColumnRenamed("lang", "truth")
    is_unseen_language = F.col("truth") == unlearned
    unseen_language_ids = {
        row.doc_id for row in docs.where(is_unseen_language).collect()
    }
    known_language_ids = {
        row.doc_id for row in docs.where(~is_unseen_language).collect()
    }
    mislabelled_id = (
        docs.where(is_unseen_language & F.length("text").between(300, 600))
        .first()
        .doc_id
    )
    label = F.when(F.col("doc_id") == mislabelled_id, "en").when(
        ~is_unseen_language & (F.col("doc_id") % 4 != 0), F.col("truth")
    )
    retained = corpus_pipeline.keep_known_languages(
        spark, docs.withColumn("lang", label), ""
    )
    retained = {row.doc_id for row in retained.collect()}
    assert known_language_ids <= retained
    assert (
        len(retained & unseen_language_ids) < 0.05 * len(unseen_language_ids)
        and mislabelled_id not in retained
    )


@pytest.mark.parametrize("lang", ["aa", None])
def test_stages_preserve_columns_for_edge_case_rows(spark, lang):
    input_docs = make_edge_case_documents(spark).withColumns(
        {
            "lang": F.lit(lang).cast("string"),
            "n_chars": F.length("text"),
            "a.b c": F.lit(1),
        }
    )
    docs = input_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_compressed(stage(spark, docs, ""), name)
        assert docs.dtypes == input_docs.dtypes
        rows = docs.collect()
        assert {(row.score, row.changed, row.n_words) for row in rows} == {
            ("my score", "my changed", "my n_words")
        }
        assert all(row.n_chars == len(row.text) for row in rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(unpack_sequences(packed, 1024)) == sorted(row.doc_id for row in rows)


def test_empty_input(spark, tmp_path):
    summary_frame(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
