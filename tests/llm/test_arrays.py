import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from tillbook.llm import tokenizing
from tillbook.llm.arrays import (
    ROW_BYTES,
    rebatch_by_size,
    tokens_of,
    build_byte_classes,
)
from tillbook.llm.tables import sample_at_most, texts_by_id

PARTS = st.sampled_from([*" \n\t  \x85aé1!.,'s漢", "  ", "<|endoftext|>"]) | st.text(
    max_size=2
)
TEXTS = st.lists(PARTS, max_size=25).map("".join)


@settings(deadline=None)
@given(st.lists(st.none() | TEXTS, max_size=6))
def test_tokenization_splits_on_whitespace(texts):
    tokens = tokens_of(pa.array(["sliced off", *texts], pa.string())[1:])
    words = tokens.vocabulary.take(tokens.codes).to_pylist()
    actual = [words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]
    assert actual == [plain.split_words(text) for text in texts]


def test_custom_byte_classes_split_punctuation():
    tokens = tokens_of(pa.array(['a_b="é1"!']), build_byte_classes(b"_"))
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == ["a_b", '="', "é1", '"!']


@settings(deadline=None)
@given(
    st.lists(st.lists(st.none() | st.text("a", max_size=200), max_size=9), max_size=5)
)
def test_rebatching_preserves_rows_and_flushes_at_size_limit(groups):
    input_batches = [
        pa.record_batch({"text": pa.array(group, pa.string())}) for group in groups
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(input_batches, "text", 100)
    ]
    assert sum(output_batches, []) == sum(groups, [])
    assert all(
        sum(len(text or "") + ROW_BYTES for text in batch[:-1]) < 100
        for batch in output_batches
    )


def test_cached_word_encoding_matches_full_text_encoding(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 700)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoder = tokenizing._CachingWordEncoder(tokenizer)

    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    settings(max_examples=300, deadline=None)(
        given(st.lists(TEXTS, min_size=1))(assert_encodings_match)
    )()
    assert_encodings_match([*EDGE_CASE_TEXTS[1:11], generate_text(3000, seed=5)])


def test_texts_by_id_deduplicates_and_drops_null_ids(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, None),
        (None, "d"),
        (4, "e"),
    ]
    assert collect_sorted_rows(texts_by_id(documents(spark, rows))) == [
        (1, "a"),
        (2, "c"),
        (3, ""),
        (4, "e"),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_rows(sample_at_most(spark.range(0, 5000, 1, n), 200, "id"))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and 150 < len(single_partition) <= 200
    assert sample_at_most(spark.range(150), 200, "id").count() == 150
