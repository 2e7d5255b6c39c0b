"""Pack documents into fixed-length training sequences with little padding.

Documents are split into pieces that fit in a sequence. The packing plan is computed only from the
histogram of piece lengths, so its size depends on the sequence length rather than the corpus size.
Pieces are then assigned to slots in the plan by rank. See Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021), on shortest-pack-first histogram packing.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_flat_buffer,
    to_flat_buffer,
    to_list_array,
    get_segment_positions,
)
from tillbook.llm.tables import materialize_compressed, texts_by_id
from tillbook.llm.tokenizing import ID_TYPE, make_document_encoder
from tillbook.operators.ordered import with_row_number
from tillbook.session import summary_frame

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)
SEQUENCE_SCHEMA = (
    "sequence_id bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>,"
    " n_tokens bigint, input_ids array<int>"
)
TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    max_length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Each row has `sequence_id`, `n_tokens`, and `input_ids` padded to `max_length`. `doc_ids`,
    `starts` and `lengths` list its pieces in order, as produced by `split_documents`.
    Empty input produces no sequences.
    """
    pieces = materialize_compressed(
        split_documents(documents, tokenizer, max_length, end_id), "pieces"
    )
    assigned = assign_pieces_to_sequences(pieces, max_length)
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    # A full-length piece is the only one in its sequence, so it can skip the groupBy shuffle.
    is_full = F.col("length") == max_length
    full_pieces = assigned.where(is_full).select(
        "sequence_id", F.array(piece).alias("pieces")
    )
    sorted_pieces = F.sort_array(F.collect_list(piece)).alias("pieces")
    sequences = full_pieces.unionByName(
        assigned.where(~is_full).groupBy("sequence_id").agg(sorted_pieces)
    )

    def pad_batches(batches):
        batch_size = max(1, TOKENS_PER_BATCH // max_length)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield _pad_sequences(
                    batch[start : start + batch_size], max_length, pad_id
                )

    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.start AS starts",
        "pieces.length AS lengths",
        "pieces.ids AS ids",
    ).mapInArrow(pad_batches, SEQUENCE_SCHEMA)


def split_documents(
    documents: DataFrame, tokenizer: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `max_length` ids.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as little-endian 32-bit
    integers. A null or empty text produces one piece containing only the end id. Rows with a null
    `doc_id` are dropped, rows are deduplicated by `doc_id` keeping the minimum text, and other
    columns are ignored.
    """
    if max_length < 1:
        raise ValueError("A sequence needs room for at least one token.")
    encode = make_document_encoder(documents.sparkSession, tokenizer, end_id)

    def split_batches(batches):
        for doc_ids, ids, bounds in encode(batches):
            doc_lengths = np.diff(bounds)
            doc_indices, piece_indices = get_segment_positions(
                -(-doc_lengths // max_length)
            )
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            piece_bytes = from_flat_buffer(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": piece_bytes.cast(pa.binary()),
                }
            )

    return texts_by_id(documents).mapInArrow(split_batches, PIECE_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, max_length: int = 1024) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset`, replacing existing columns of those names.

    `doc_id` and `start` must uniquely identify a piece. Pieces of equal `length` are assigned in
    that key order, so the result does not depend on partitioning. The input is scanned three times,
    so pass a materialized DataFrame.
    """
    key_columns = ["length", "doc_id", "start"]
    histogram = dict(pieces.groupBy("length").count().collect())
    # At most three patterns per length, each with fewer than sqrt(2 * max_length) distinct lengths.
    slots = summary_frame(
        pieces.sparkSession, _iter_slots(plan_packs(histogram, max_length)), SLOT_SCHEMA
    )
    ranked = with_row_number(pieces.select(key_columns), key_columns, "rank")
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .selectExpr(
            *key_columns,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return pieces.drop("sequence_id", "offset").join(assignments, key_columns)


def plan_packs(
    histogram: Mapping[int, int], max_length: int
) -> Counter[tuple[int, ...]]:
    """Return the sequence count for each pattern of lengths, given the piece count per length.

    Pieces are assigned longest first to the packs with the most remaining capacity, and all packs
    with the same pattern are updated at once. Pieces that fit no existing pack go into new packs.
    """
    if not all(0 < length <= max_length for length in histogram):
        raise ValueError(f"Pieces must be from 1 to {max_length} tokens long.")
    packs: list[tuple[int, tuple[int, ...], int]] = []

    def push_packs(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            _, pattern, count = heapq.heappop(packs)
            n_extended = min(count, remaining)
            push_packs((*pattern, length), n_extended)
            push_packs(pattern, count - n_extended)
            remaining -= n_extended
        per_pack = max_length // length
        push_packs((length,) * per_pack, remaining // per_pack)
        push_packs((length,) * (remaining % per_pack), 1)

    plan = Counter()
    for _, pattern, count in packs:
        plan[pattern] += count
    return plan


def _iter_slots(plan: Mapping[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """Yield one `SLOT_SCHEMA` row for each distinct length in each pattern.

    Each row covers a range of piece ranks, where pieces are ranked by length.
    """
    slots, first_sequence = [], 0
    for pattern, count in sorted(plan.items(), reverse=True):
        for length, per_sequence in Counter(pattern).items():
            first_offset = sum(pattern[: pattern.index(length)])
            slots.append((length, first_sequence, first_offset, per_sequence, count))
        first_sequence += count
    last_rank = 0
    for length, first_sequence, first_offset, per_sequence, count in sorted(slots):
        first_rank = last_rank + 1
        last_rank = last_rank + per_sequence * count
        yield length, first_rank, last_rank, per_sequence, first_sequence, first_offset


def _pad_sequences(
    sequences: pa.RecordBatch, max_length: int, pad_id: int
) -> pa.RecordBatch:
    data, offsets = to_flat_buffer(sequences["ids"].flatten())
    token_counts = (
        np.diff(offsets[lengths_to_offsets(sequences["ids"].value_lengths())])
        // ID_TYPE.itemsize
    )
    ids = np.full((len(sequences), max_length), pad_id, np.int32)
    ids[np.arange(max_length) < token_counts[:, None]] = data.view(ID_TYPE)
    return (
        sequences.drop_columns("ids")
        .append_column("n_tokens", pa.array(token_counts))
        .append_column(
            "input_ids",
            to_list_array(ids.ravel(), np.arange(len(ids) + 1) * max_length),
        )
    )
