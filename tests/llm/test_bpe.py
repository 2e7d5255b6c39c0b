from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows
from tillbook.llm import bpe, queries
from tillbook.session import settings, summary_frame


def test_edge_cases_match_reference_tokenizer(spark, word_tokenizer):
    expected = plain.encode_texts(EDGE_CASE_TEXTS_BY_ID, word_tokenizer)
    encoded = bpe.encode(make_edge_case_documents(spark), word_tokenizer).cache()
    assert collect_sorted_rows(encoded) == sorted(expected.items())
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    assert dict(bpe.decode(encoded, word_tokenizer).collect()) == {
        doc_id: reference_tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in expected.items()
    }


def test_byte_level_round_trip_is_lossless(spark, byte_tokenizer):
    encoded = bpe.encode(
        documents(spark, EDGE_CASE_TEXTS_BY_ID), byte_tokenizer
    ).cache()
    assert dict(encoded.collect()) == plain.encode_texts(
        EDGE_CASE_TEXTS_BY_ID, byte_tokenizer
    )
    decoded = dict(bpe.decode(encoded, byte_tokenizer).collect())
    assert decoded == {
        doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
    }


def test_encodes_across_multiple_blocks_and_partitions(spark, word_tokenizer):
    texts = {
        doc_id: generate_text(20, doc_id, vocabulary=300) for doc_id in range(-140, 140)
    }
    with settings(spark, LARGE_INPUT_CONF):
        repartitioned = documents(spark, texts).repartition(3)
        encoded = bpe.encode(repartitioned, word_tokenizer, ids_per_block=2)
        assert dict(encoded.collect()) == plain.encode_texts(texts, word_tokenizer)


def test_decoding_skips_unknown_ids_and_needs_no_shuffle(spark, word_tokenizer):
    rows = [
        (1, [0, None, 10**6, -1, 1]),
        (1, [0]),
        (1, [0]),
        (None, [2]),
        (2, None),
        (3, []),
    ]
    encoded = with_conflicting_columns(
        summary_frame(spark, rows, "doc_id bigint, tokens array<int>")
    )
    decoded = bpe.decode(encoded.withColumn("ids", encoded.tokens), word_tokenizer)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert collect_sorted_rows(decoded) == [
            (None, "#"),
            (1, "!"),
            (1, "!"),
            (1, '! "'),
            (2, ""),
            (3, ""),
        ]
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark, word_tokenizer):
    encoded = bpe.encode(documents(spark, []), word_tokenizer)
    assert bpe.decode(encoded, word_tokenizer).count() == 0


def test_corpus_matches_reference_tokenizer(
    spark, medium_tables, corpus, word_tokenizer
):
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    assert collect_sorted_rows(queries.bpe_round_trip(spark, medium_tables)) == [
        (
            doc_id,
            len(ids),
            plain.sha256_hex(" ".join(map(str, ids))),
            plain.sha256_hex(
                reference_tokenizer.decode(ids, skip_special_tokens=False)
            ),
        )
        for doc_id, ids in sorted(plain.encode_texts(corpus, word_tokenizer).items())
    ]
