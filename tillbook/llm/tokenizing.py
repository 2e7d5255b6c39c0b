"""Tokenization using a Hugging Face `tokenizers` file, with a word cache to avoid re-encoding."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    Tokens,
    rebatch_by_size,
    lengths_to_offsets,
    from_flat_buffer,
    to_flat_buffer,
    to_list_array,
)

# Token ids are passed between operators as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 256
TEXT_BYTES_PER_BATCH = 8 << 20
# Word cache capacity. Each entry takes about 40 bytes in every Python worker.
REMEMBERED_WORDS = 800_000

# No byte-level token crosses these word boundaries: whitespace after a visible character, one of
# these punctuation marks after a letter, and the end of a single newline. Missing other boundaries
# only makes words longer.
PUNCTUATION = '!"#$%&)*,.:;?'
# Lookup tables for each byte's class, and the class that must precede it to form a boundary. All
# two-byte characters from U+00C0 onward are visible.
IS_VISIBLE, IS_LETTER, LEADS_VISIBLE = 1, 2, 4
BYTE_CLASS_FLAGS = bytes(
    IS_VISIBLE * (0x20 < byte < 0x7F)
    | IS_LETTER * bytes([byte]).isalpha()
    | LEADS_VISIBLE * (0xC3 <= byte <= 0xDF)
    for byte in range(256)
)
BYTE_BOUNDARY_FLAGS = bytes(
    IS_VISIBLE * (byte in b" \n") | IS_LETTER * (chr(byte) in PUNCTUATION)
    for byte in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizers, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


def read_tokenizer(path: str) -> str:
    """Load a tokenizer and serialize it for the executors, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether tokens reproduce the text's exact bytes and never cross a word boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_respects_word_boundaries, config["added_tokens"]))
    )


def make_document_encoder(spark: SparkSession, path: str, end_id: int) -> Callable:
    """Return a function that encodes batches of `doc_id` and `text` on the executors.

    The function yields tuples of document ids, their concatenated token ids with `end_id` after
    each document, and the document offsets into that array.
    """
    tokenizer_json = read_tokenizer(path)
    use_word_cache = is_plain_byte_level(tokenizer_json)
    # A Python worker deserializes a broadcast once, so the dict caches the encoder across tasks.
    broadcast = spark.sparkContext.broadcast((tokenizer_json, {}))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        tokenizer_json, cache = broadcast.value
        if not cache:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            cache["encoder"] = (
                _CachingWordEncoder(tokenizer)
                if use_word_cache
                else _TextEncoder(tokenizer)
            )
        for batch in rebatch_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = cache["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
                len(offsets)
            )

    return encode


def spaced_words_of(texts: pa.Array) -> Tokens:
    """Split the texts at every word boundary, preserving whitespace."""
    data, offsets = to_flat_buffer(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_flat_buffer(data, boundaries).dictionary_encode()
    text_offsets = np.searchsorted(boundaries, offsets)
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_offsets,
        boundaries[:-1],
        boundaries[1:],
    )


class _TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        ids_per_text = [
            np.array(encoding.ids, ID_TYPE)
            for text in texts.to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *ids_per_text])
        return ids, lengths_to_offsets([len(text_ids) for text_ids in ids_per_text])


class _CachingWordEncoder(_TextEncoder):
    """Encodes only uncached words. Matches `_TextEncoder` for a plain byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added in tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added.content.encode())
        self.token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = spaced_words_of(texts)
        ids = self._ids_of(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self.words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = self._ask_tokenizer(new_words)
        ids = pa.concat_arrays([self.ids.filter(positions.is_valid()), new_ids])
        # Common words tend to appear early, so fill the cache once and never evict.
        if capacity := REMEMBERED_WORDS - len(self.words):
            self.words = pa.concat_arrays([self.words, new_words[:capacity]])
            self.ids = pa.concat_arrays([self.ids, new_ids[:capacity]])
        return pc.scatter(ids, np.append(cache_hits, cache_misses))

    def _ask_tokenizer(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, and map the tokens back to their words by byte offset."""
        data, offsets = to_flat_buffer(words)
        is_batch_start = ~_word_boundary_mask(data)[offsets] | (
            np.arange(len(offsets)) % WORDS_PER_CALL == 0
        )
        ids, _ = super().encode(from_flat_buffer(data, offsets[is_batch_start]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _respects_word_boundaries(added: dict) -> bool:
    """Return whether an added token can neither span a word boundary nor depend on text past one."""
    content = added["content"]
    is_context_dependent = added["lstrip"] or added["rstrip"] or added["single_word"]
    has_boundary = _word_boundary_mask(np.frombuffer(content.encode(), np.uint8)).any()
    return not (is_context_dependent or has_boundary or any(map(str.isspace, content)))


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return whether a word boundary precedes each byte of UTF-8 text, plus an entry for its end."""
    text = data.tobytes()
    classes, required = (
        np.frombuffer(text.translate(table), np.uint8)
        for table in (BYTE_CLASS_FLAGS, BYTE_BOUNDARY_FLAGS)
    )
    boundaries = np.zeros(len(data) + 1, np.uint8)
    np.floor_divide(classes[:-2], LEADS_VISIBLE, out=boundaries[2:-1])
    boundaries[1:-1] |= classes[:-1]
    boundaries[:-1] &= required
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    boundaries[newlines + 1] = boundaries[newlines] & classes[newlines + 1]
    return boundaries != 0
