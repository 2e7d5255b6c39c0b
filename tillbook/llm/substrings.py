"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is the smallest hash among its
n-grams. Identical windows share a minimiser, as do most adjacent windows. Each run of windows with
the same minimiser (a super-k-mer) is shuffled as a single string to that minimiser's bucket, where
duplicates are found by sorting. Hashes are only used for partitioning and pre-filtering: windows
are compared word by word. See Deorowicz et al., "KMC 2: Fast and Resource-Frugal k-mer Counting"
(2015).

To handle skew, a hot minimiser is salted across several buckets, which have negative ids. Each
salted bucket forwards only its first occurrence of every window, and those are compared in a
second shuffle.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import (
    Tokens,
    rebatch_by_size,
    lengths_to_offsets,
    from_flat_buffer,
    hash_strings,
    to_flat_buffer,
    to_list_array,
    get_segment_positions,
    find_run_offsets,
    tokens_of,
)
from tillbook.llm.tables import (
    group_round_robin,
    join_documents,
    shuffle_partitions,
    materialize_compressed,
    texts_by_id,
    unique_column_name,
    with_computed_columns,
)

PHRASE_WORDS = 4
# Maximum windows per super-k-mer, since a text that repeats one word has a single minimiser.
MAX_RUN = 1024
BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 16
# Caps the broadcast size. Minimisers past the cap are not salted, which gives the same result.
MAX_HOT_MINIMISERS = 1_000_000

# A payload holds word spans, stored compressed in `texts` with one line per span. A payload with
# null `bucket` and `texts` reports duplicate spans.
BUCKET_PAYLOAD_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
        "lengths": pa.list_(pa.int32()),
        "texts": pa.binary(),
    }
)


def remove_repeated_spans(
    documents: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove repeated spans from each `text`, and add `n_words` (before removal) and `n_removed`.

    Spans come from `find_repeated_spans`. Words are removed with their trailing whitespace; all
    other bytes are preserved, and a null text stays null. Rows with a null `doc_id` are dropped,
    and duplicate ids keep the row with the smallest text. Other columns pass through, unless a
    new column of the same name replaces them.
    """
    spans_col = unique_column_name(documents, "spans")
    spans_by_doc = (
        find_repeated_spans(documents, window, bucket_bytes)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length")).alias(spans_col))
    )
    return with_computed_columns(
        join_documents(documents, spans_by_doc, "left"),
        "text string, n_words bigint, n_removed bigint",
        lambda batch: _remove_spans(batch["text"], batch[spans_col]),
    ).drop(spans_col)


def find_repeated_spans(
    documents: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `start` and `length`, in words, of the spans covered by repeated windows.

    Words are split on ASCII whitespace and compared without normalization. A window is repeated if
    the same words occur in a document with a smaller id, or earlier in the same document. Spans
    may overlap. Texts that are null or shorter than a window have none. `bucket_bytes` is roughly
    how much text a task sorts at once, and never changes the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = texts_by_id(documents)
    num_buckets = _bucket_count(texts, window, bucket_bytes)
    hot_keys, load_fractions = _find_hot_minimisers(texts, window, num_buckets)
    salt_offsets = lengths_to_offsets(np.ceil(load_fractions * num_buckets))
    skew_broadcast = texts.sparkSession.sparkContext.broadcast((hot_keys, salt_offsets))
    num_salted_buckets = int(salt_offsets[-1])

    def build_payloads(batches):
        for batch in rebatch_by_size(batches, "text"):
            yield _build_super_kmer_payloads(
                batch, window, num_buckets, *skew_broadcast.value
            )

    def find_duplicates(payloads):
        return _find_bucket_duplicates(payloads, window, num_salted_buckets)

    schema = from_arrow_schema(BUCKET_PAYLOAD_SCHEMA)
    min_partitions = math.ceil((num_buckets + num_salted_buckets) / BUCKETS_PER_TASK)
    grouped = group_round_robin(
        texts.mapInArrow(build_payloads, schema), "bucket", min_partitions
    )
    first_pass = materialize_compressed(
        grouped.applyInArrow(find_duplicates, schema), "repeats"
    )
    second_pass = (
        first_pass.where("bucket IS NOT NULL")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, schema)
    )
    return (
        first_pass.where("bucket IS NULL")
        .unionByName(second_pass)
        .select(F.inline(F.arrays_zip("doc_ids", "starts", "lengths")))
        .toDF("doc_id", "start", "length")
    )


@dataclass(frozen=True)
class _Stretches:
    """Word spans, with their positions in the source documents and in the current token array."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_words: np.ndarray

    def take(self, rows: np.ndarray, longer_by: np.ndarray | int = 0) -> "_Stretches":
        lengths = self.lengths[rows] + longer_by
        return _Stretches(
            self.doc_ids[rows], self.starts[rows], lengths, self.first_words[rows]
        )

    def merged(self, run_offsets: np.ndarray) -> "_Stretches":
        """Merge each run of consecutive windows into one span."""
        return self.take(run_offsets[:-1], longer_by=np.diff(run_offsets) - 1)

    def parcels(self, bucket_ids, offsets, texts) -> pa.RecordBatch:
        span_columns = (
            to_list_array(column, offsets)
            for column in (self.doc_ids, self.starts, self.lengths)
        )
        return pa.record_batch(
            [bucket_ids, *span_columns, texts], schema=BUCKET_PAYLOAD_SCHEMA
        )


def _bucket_count(texts: DataFrame, window: int, bucket_bytes: int) -> int:
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows_per_run = (max(window - PHRASE_WORDS, 0) + 2) / 2
    shuffle_bytes = text_bytes * (1 + (window - 1) / windows_per_run)
    return max(
        shuffle_partitions(texts.sparkSession), math.ceil(shuffle_bytes / bucket_bytes)
    )


def _find_hot_minimisers(
    texts: DataFrame, window: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted minimisers that fill over half a bucket, and their shuffle load fractions.

    Within each batch, minimisers far below that threshold are aggregated under a null key.
    """

    def compute_loads(batches):
        for batch in rebatch_by_size(batches, "text"):
            _, super_kmers, minimisers = _build_super_kmers(batch, window)
            distinct, inverse = np.unique(minimisers, return_inverse=True)
            loads = np.bincount(inverse, super_kmers.lengths)
            is_candidate = loads * num_buckets * 8 > loads.sum()
            yield pa.record_batch(
                {
                    "minimiser": pa.array(
                        [*distinct[is_candidate].tolist(), None], pa.int64()
                    ),
                    "words": np.append(
                        loads[is_candidate], loads[~is_candidate].sum()
                    ).astype(float),
                }
            )

    loads = texts.mapInArrow(compute_loads, "minimiser bigint, words double")
    loads = materialize_compressed(
        loads.groupBy("minimiser").agg(F.sum("words").alias("words")), "minimisers"
    )
    hot_keys = (
        loads.dropna()
        .select(
            "minimiser",
            (F.col("words") / loads.agg(F.sum("words")).scalar()).alias("share"),
        )
        .where(F.col("share") * num_buckets > 0.5)
        .orderBy(F.desc("share"))
        .limit(MAX_HOT_MINIMISERS)
        .toArrow()
        .sort_by("minimiser")
    )
    return hot_keys["minimiser"].to_numpy(), hot_keys["share"].to_numpy()


def _build_windows(
    words: Tokens, doc_ids: np.ndarray, starts: np.ndarray, window: int
) -> _Stretches:
    """Return all sliding windows of the texts. `starts` is each text's offset in its document."""
    text_indices, positions = get_segment_positions((words.counts - window + 1).clip(0))
    lengths = np.broadcast_to(window, len(text_indices))
    return _Stretches(
        doc_ids[text_indices],
        starts[text_indices] + positions,
        lengths,
        words.bounds[text_indices] + positions,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The last two parts may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-dependent hash of two uint64 values."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ mixed >> 32


def _build_super_kmers(
    batch: pa.RecordBatch, window: int
) -> tuple[Tokens, _Stretches, np.ndarray]:
    words = tokens_of(batch["text"])
    windows = _build_windows(
        words, batch["doc_id"].to_numpy(), np.zeros(len(batch), int), window
    )
    ngram_size = min(PHRASE_WORDS, window)
    ngram_hashes = _sliding_reduce(
        hash_strings(words.vocabulary)[words.codes], ngram_size, _combine_hashes
    ).view(np.int64)
    minimisers = _sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        windows.first_words
    ]
    run_offsets = find_run_offsets(
        minimisers, windows.doc_ids, windows.starts // MAX_RUN
    )
    return words, windows.merged(run_offsets), minimisers[run_offsets[:-1]]


def _build_super_kmer_payloads(
    batch: pa.RecordBatch,
    window: int,
    num_buckets: int,
    hot_keys: np.ndarray,
    salt_offsets: np.ndarray,
) -> pa.RecordBatch:
    words, super_kmers, minimisers = _build_super_kmers(batch, window)
    bucket_ids = minimisers % num_buckets
    positions = np.searchsorted(hot_keys, minimisers)
    is_hot = np.searchsorted(hot_keys, minimisers, side="right") > positions
    start = salt_offsets[positions[is_hot]]
    end = salt_offsets[positions[is_hot] + 1]
    salts = _combine_hashes(
        super_kmers.doc_ids.astype(np.uint64), super_kmers.starts.astype(np.uint64)
    )
    bucket_ids[is_hot] = -1 - start - salts[is_hot].view(np.int64) % (end - start)
    return _pack_by_bucket(words, super_kmers, bucket_ids)


def _pack_by_bucket(
    words: Tokens, spans: _Stretches, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the spans into one compressed payload per bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    spans = spans.take(order)
    bucket_ids = bucket_ids[order]
    padded_vocab = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, offsets = to_flat_buffer(padded_vocab.take(words.codes))
    text = data.tobytes()
    first_words = spans.first_words
    byte_ranges = zip(
        offsets[first_words].tolist(), offsets[first_words + spans.lengths].tolist()
    )
    lines = [text[start : end - 1] for start, end in byte_ranges]
    bucket_offsets = find_run_offsets(bucket_ids)
    compress = zstandard.ZstdCompressor().compress
    compressed = [
        compress(b"\n".join(lines[start:end]))
        for start, end in pairwise(bucket_offsets.tolist())
    ]
    return spans.parcels(bucket_ids[bucket_offsets[:-1]], bucket_offsets, compressed)


def _find_bucket_duplicates(
    payloads: pa.Table, window: int, num_salted_buckets: int
) -> pa.Table:
    """Return a bucket's duplicate spans. Salted buckets also rebucket the other windows by hash."""
    decompress = zstandard.ZstdDecompressor().decompress
    lines = pa.array(map(decompress, payloads["texts"].to_pylist()), pa.large_binary())
    words = tokens_of(pc.split_pattern(lines, "\n").flatten())
    doc_ids, starts = (
        pc.list_flatten(payloads[name]).to_numpy() for name in ("doc_ids", "starts")
    )
    windows = _build_windows(words, doc_ids, starts, window)
    is_duplicate = _duplicate_window_mask(words.codes, windows, window)

    duplicates = windows.take(is_duplicate)
    run_keys = duplicates.starts - np.arange(len(duplicates.starts))
    duplicates = duplicates.merged(find_run_offsets(duplicates.doc_ids, run_keys))
    results = [duplicates.parcels([None], [0, len(duplicates.starts)], [None])]
    if payloads["bucket"][0].as_py() < 0:
        unique_windows = windows.take(~is_duplicate)
        hashes = _sliding_reduce(
            hash_strings(words.vocabulary)[words.codes], window, _combine_hashes
        ).view(np.int64)
        results.append(
            _pack_by_bucket(
                words,
                unique_windows,
                hashes[unique_windows.first_words] % num_salted_buckets,
            )
        )
    return pa.Table.from_batches(results)


def _duplicate_window_mask(
    codes: np.ndarray, windows: _Stretches, window: int
) -> np.ndarray:
    """Flag windows with an earlier occurrence. Only those sharing a hash are sorted by content."""
    hashes = _sliding_reduce(codes.astype(np.uint64), window, _combine_hashes)[
        windows.first_words
    ]
    order = np.argsort(hashes)
    hash_counts = np.diff(find_run_offsets(hashes[order]))
    candidates = order[np.repeat(hash_counts > 1, hash_counts)]
    is_duplicate = np.zeros(len(hashes), bool)
    if len(candidates):
        candidates = candidates[
            np.lexsort([windows.starts[candidates], windows.doc_ids[candidates]])
        ]
        window_codes = sliding_window_view(codes, window)[
            windows.first_words[candidates]
        ]
        _, first_indices = np.unique(
            window_codes.view(f"V{window * codes.itemsize}"), return_index=True
        )
        is_duplicate[np.delete(candidates, first_indices)] = True
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    """Return the texts with the spans removed, and their original and removed word counts."""
    words = tokens_of(texts)
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    coverage_deltas = np.bincount(starts, minlength=len(words.codes) + 1)
    coverage_deltas -= np.bincount(starts + lengths, minlength=len(coverage_deltas))
    removed = np.flatnonzero(np.cumsum(coverage_deltas))

    data, offsets = to_flat_buffer(texts)
    text_indices = np.searchsorted(words.bounds, removed, side="right") - 1
    range_ends = np.minimum(
        np.append(words.starts, len(data))[removed + 1], offsets[text_indices + 1]
    )
    range_sizes = range_ends - words.starts[removed]
    range_indices, positions = get_segment_positions(range_sizes)
    removed_offsets = np.searchsorted(removed, words.bounds)
    cleaned_texts = from_flat_buffer(
        np.delete(data, words.starts[removed][range_indices] + positions),
        offsets - lengths_to_offsets(range_sizes)[removed_offsets],
    )
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        np.diff(removed_offsets),
    )
