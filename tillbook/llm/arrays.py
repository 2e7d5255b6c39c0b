"""Utilities for processing a task's rows in size-bounded batches of Arrow and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20
# Fixed per-row overhead, so that batches of empty values are bounded too.
ROW_BYTES = 32

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# A byte class table maps each byte to a class id. Class 0 marks token delimiters.
WORD_BYTE_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))


def build_byte_classes(joiners: bytes = b"") -> bytes:
    """Build a byte class table that splits ASCII punctuation, except `joiners`, from words."""
    return bytes(
        in_token and (1 if byte > 127 or chr(byte).isalnum() or byte in joiners else 2)
        for byte, in_token in enumerate(WORD_BYTE_CLASSES)
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch. Text `i` has `codes[bounds[i] : bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offsets into the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)


def tokens_of(texts: pa.Array, byte_classes: bytes = WORD_BYTE_CLASSES) -> Tokens:
    """Tokenize texts into maximal runs of bytes of the same class. Null texts have no tokens."""
    data, offsets = to_flat_buffer(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(classes[boundaries[:-1]])
    encoded = from_flat_buffer(data, boundaries).take(runs).dictionary_encode()
    starts = boundaries[runs]
    token_offsets = np.searchsorted(starts, offsets)
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_offsets,
        starts,
        boundaries[runs + 1],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_size: int = BATCH_BYTES,
    length_fn: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing once `column` lengths plus per-row overhead reach `target_size`."""
    pending, remaining = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(len(batch), np.searchsorted(offsets, offsets[start] + remaining))
            pending.append(batch[start:stop])
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining = target_size
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def to_flat_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array without copying the bytes. The inverse of `to_flat_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
