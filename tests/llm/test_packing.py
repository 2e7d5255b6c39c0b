from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_edge_case_documents,
    documents,
    generate_text,
)
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.packing import pack_documents, plan_packs
from tillbook.session import settings


def unpack_sequences(sequences, max_length, pad_id=0):
    """Reconstruct each document's token ids, validating sequence ids, padding and chunk offsets."""
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    chunks = []
    for row in sequences:
        assert row.input_ids[row.n_tokens :] == [pad_id] * (
            max_length - sum(row.lengths)
        )
        ids = iter(row.input_ids)
        for doc_id, start, length in zip(row.doc_ids, row.starts, row.lengths):
            chunks.append((doc_id, start, [next(ids) for _ in range(length)]))
    tokens_by_doc = defaultdict(list)
    for doc_id, start, ids in sorted(chunks):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += ids
    return tokens_by_doc


def test_assigns_chunk_to_pack_with_most_remaining_capacity():
    assert plan_packs({8: 1, 6: 2, 3: 1, 2: 2, 1: 1}, 10) == {
        (8, 1): 1,
        (6, 3): 1,
        (6, 2, 2): 1,
    }


def test_single_high_frequency_length_fills_packs():
    assert plan_packs({100: 10**12 + 3}, 1024) == {(100,) * 10: 10**11, (100,) * 3: 1}


@search(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**6)))
def test_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    plan = plan_packs(histogram, 64)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 64
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(plan) <= 3 * len(histogram)


def test_rejects_chunk_exceeding_max_length():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packs({9: 1}, 8)


def test_edge_cases_round_trip_through_packing(spark, byte_tokenizer):
    sequences = pack_documents(
        make_edge_case_documents(spark), byte_tokenizer, 500, end_id=7, pad_id=-1
    )
    expected = plain.encode_texts(EDGE_CASE_TEXTS_BY_ID, byte_tokenizer, [7])
    assert unpack_sequences(sequences.collect(), 500, pad_id=-1) == expected


def test_tie_breaking_is_independent_of_partitioning(spark, word_tokenizer):
    texts = {doc_id: generate_text(doc_id % 9, doc_id % 5) for doc_id in range(300)}
    single_partition = pack_documents(
        documents(spark, texts).coalesce(1), word_tokenizer, 16
    )
    assert unpack_sequences(single_partition.collect(), 16) == plain.encode_texts(
        texts, word_tokenizer, [0]
    )
    with settings(spark, LARGE_INPUT_CONF):
        multi_partition_rows = collect_sorted_rows(
            pack_documents(documents(spark, texts).repartition(5), word_tokenizer, 16)
        )
    assert multi_partition_rows == collect_sorted_rows(single_partition)


def test_empty_input(spark, byte_tokenizer):
    assert pack_documents(documents(spark, []), byte_tokenizer).count() == 0


def test_corpus_packing_is_lossless_and_efficient(
    spark, medium_tables, corpus, byte_tokenizer
):
    tokens_by_doc = plain.encode_texts(corpus, byte_tokenizer, [0])
    chunks = queries.packed_pieces(spark, medium_tables).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == plain.checksum(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)
