"""Byte-pair encoding via a lookup table of distinct words, and decoding via a vocabulary table.

A corpus has far fewer distinct words than word occurrences. Tasks split the texts, each distinct
word is tokenized once, and the token ids are joined back to the word's occurrences.

Shuffling a row per occurrence would move many times the corpus size and skew on hot keys like
"the". Documents are therefore grouped into blocks of consecutive ids. The word table is joined to
the blocks that use each word, and every block looks its words up in its own subset of the table.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    Tokens,
    rebatch_by_size,
    lengths_to_offsets,
    from_flat_buffer,
    to_flat_buffer,
    to_list_array,
    find_run_offsets,
    tokens_of,
)
from tillbook.llm.tables import materialize_compressed, texts_by_id
from tillbook.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    WORDS_PER_CALL,
    is_plain_byte_level,
    read_tokenizer,
    spaced_words_of,
)

IDS_PER_BLOCK = 8192
# The blocks that use a word are stored as one bigint bitmap per shard (the `shelf` column).
BLOCKS_PER_SHARD = 64
# Number of tasks that build a shard's lookup chunks, each for a subset of the words.
TASKS_PER_SHARD = 32
WORD_BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 20
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def encode(
    documents: DataFrame, tokenizer_path: str, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Tokenize each document's full `text` and return `doc_id` and token `ids`.

    No special tokens are added, and null or empty texts have no ids. Rows with a null `doc_id` are
    dropped, rows are deduplicated by `doc_id` keeping the smallest text, and other columns are
    ignored. `ids_per_block` does not affect the result; increase it when document ids are sparse.
    """
    chunks, encode_chunks = _prepare_block_join(
        documents, tokenizer_path, ids_per_block
    )
    return chunks.mapInArrow(encode_chunks, ENCODED_SCHEMA)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `text`.

    Null and unknown ids are skipped, and a row without ids decodes to an empty string. Each input
    row yields one output row, even if its `doc_id` is null or repeated. Other columns are ignored.
    """
    decode_ids = _make_decoder(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches):
        for batch in rebatch_by_size(
            batches, "ids", IDS_PER_BATCH, pc.list_value_length
        ):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode_ids(batch["ids"])}
            )

    typed = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return typed.mapInArrow(decode_batches, "doc_id bigint, text string")


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Run `encode` and `decode` in one pass, returning `doc_id`, `ids` and the decoded `text`."""
    chunks, encode_chunks = _prepare_block_join(
        documents, tokenizer_path, ids_per_block
    )
    decode_ids = _make_decoder(documents.sparkSession, tokenizer_path)

    def round_trip(batches):
        return (
            batch.append_column("text", decode_ids(batch["ids"]))
            for batch in encode_chunks(batches)
        )

    return chunks.mapInArrow(round_trip, f"{ENCODED_SCHEMA}, text string")


def word_table(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build a lookup table from each `word` to its token `ids`."""
    tokenizer_broadcast = words.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def encode_words(batches):
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        for batch in batches:
            for start in range(0, len(batch), WORDS_PER_CALL):
                word_slice = batch["word"][start : start + WORDS_PER_CALL]
                encoding = tokenizer.encode(
                    word_slice.to_pylist(),
                    is_pretokenized=True,
                    add_special_tokens=False,
                )
                offsets = np.searchsorted(
                    encoding.word_ids, np.arange(len(word_slice) + 1)
                )
                ids = to_list_array(pa.array(encoding.ids, pa.int32()), offsets)
                yield pa.record_batch({"word": word_slice, "ids": ids})

    return words.select("word").mapInArrow(encode_words, "word string, ids array<int>")


def build_vocab_table(tokenizer_path: str) -> pa.RecordBatch:
    """Build a lookup table from each token `id` in the vocabulary to its `piece`."""
    vocab = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
    return pa.record_batch(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )


def _prepare_block_join(
    documents: DataFrame, tokenizer_path: str, ids_per_block: int
) -> tuple[DataFrame, Callable]:
    """Return each block's lookup chunks followed by its text chunks, and a function to join them."""
    split = _make_splitter(read_tokenizer(tokenizer_path))
    texts = texts_by_id(documents).withColumn(
        "block", F.expr(f"doc_id div {int(ids_per_block)}")
    )
    word_bitmaps = materialize_compressed(
        _build_word_block_bitmaps(texts, split), "word-uses"
    )
    word_lookup = word_table(word_bitmaps.select("word").distinct(), tokenizer_path)
    joined = word_bitmaps.join(word_lookup, "word").repartition(
        "shelf", F.pmod(F.xxhash64("word"), F.lit(TASKS_PER_SHARD))
    )
    lookup_chunks = materialize_compressed(
        joined.sortWithinPartitions("shelf", "word"), "word-table"
    ).mapInArrow(
        _build_lookup_chunks, "block bigint, strings binary, lengths binary, ids binary"
    )
    chunks = (
        texts.mapInArrow(
            _build_text_chunks, "block bigint, strings binary, doc_ids array<bigint>"
        )
        .unionByName(lookup_chunks, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("doc_ids").isNotNull())
    )
    return chunks, partial(_encode_chunks, split)


def _make_splitter(tokenizer_json: str) -> Callable[[pa.Array], Tokens]:
    """Return a function that splits texts only at boundaries that no token can span."""
    if is_plain_byte_level(tokenizer_json):
        return spaced_words_of
    tokenize = partial(
        Tokenizer.from_str(tokenizer_json).encode, add_special_tokens=False
    )
    probe_text = " of\tthe \n.\v\f\r. "
    if (
        tokenize(probe_text).ids
        != tokenize(probe_text.split(), is_pretokenized=True).ids
    ):
        raise ValueError(
            "The tokenizer must drop white space, or be a plain byte-level one."
        )
    return tokens_of


def _make_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.ListArray], pa.Array]:
    """Return an executor-side function that decodes id lists using `build_vocab_table`'s output.

    The table is as small as the tokenizer file, so it is broadcast and joined to each batch's
    flattened ids. Exploding to one Spark row per id would cost more than the entire encoding step.
    """
    decoder = Tokenizer.from_file(tokenizer_path).decoder
    vocab_broadcast = spark.sparkContext.broadcast(build_vocab_table(tokenizer_path))

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        vocab = vocab_broadcast.value
        indices = pc.index_in(ids.flatten(), vocab["id"])
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        if indices.null_count:
            indices, offsets = (
                indices.drop_null(),
                lengths_to_offsets(indices.is_valid())[offsets],
            )
        if decoder is not None:
            pieces = to_list_array(vocab["piece"].take(indices), offsets)
            return pa.array(
                (decoder.decode(row.as_py()) for row in pieces), pa.string()
            )
        # Without a decoder, join pieces with spaces: prefix each piece, then drop the leading space.
        prefixed = pc.binary_join_element_wise("", vocab["piece"], " ")
        data, byte_offsets = to_flat_buffer(prefixed.take(indices))
        texts = from_flat_buffer(data, byte_offsets[offsets], pa.large_binary())
        return (
            pc.binary_slice(texts, 1, len(data) + 1).cast(pa.binary()).view(pa.string())
        )

    return decode_ids


def _build_word_block_bitmaps(
    texts: DataFrame, split: Callable[[pa.Array], Tokens]
) -> DataFrame:
    """Build a bitmap of the `blocks` that use each `word`, per shard (`shelf`)."""

    def extract_block_words(batches):
        for batch in rebatch_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            for block, rows in _iter_runs(batch.sort_by("block"), "block"):
                words = split(rows["text"]).vocabulary.cast(pa.string())
                yield pa.record_batch(
                    {"block": [block], "words": to_list_array(words, [0, len(words)])}
                )

    bit_index_sql = f"pmod(block, {BLOCKS_PER_SHARD})"
    return (
        texts.mapInArrow(extract_block_words, "block bigint, words array<string>")
        .selectExpr(
            f"block - {bit_index_sql} AS shelf",
            f"shiftleft(1L, int({bit_index_sql})) AS bit",
            "explode(words) AS word",
        )
        .groupBy("word", "shelf")
        .agg(F.bit_or("bit").alias("blocks"))
    )


def _build_lookup_chunks(batches):
    """Yield compressed chunks of the words that each block uses, with their token ids."""
    for batch in rebatch_by_size(batches, "word", WORD_BYTES_PER_BATCH):
        for shard_start, rows in _iter_runs(batch, "shelf"):
            for bit_index in range(BLOCKS_PER_SHARD):
                entries = rows.filter(rows["blocks"].to_numpy() >> bit_index & 1 == 1)
                if len(entries):
                    yield pa.record_batch(
                        {
                            "block": [shard_start + bit_index],
                            "strings": [_compress_strings(entries["word"])],
                            "lengths": [
                                zstandard.compress(
                                    entries["ids"].value_lengths().to_numpy()
                                )
                            ],
                            "ids": [
                                zstandard.compress(entries["ids"].flatten().to_numpy())
                            ],
                        }
                    )


def _build_text_chunks(batches):
    """Yield compressed chunks of each block's texts."""
    for batch in rebatch_by_size(batches, "text"):
        for block, rows in _iter_runs(batch.sort_by("block"), "block"):
            texts = _compress_strings(rows["text"])
            doc_ids = rows["doc_id"].to_numpy()
            yield pa.record_batch(
                {"block": [block], "strings": [texts], "doc_ids": [doc_ids]}
            )


def _encode_chunks(split: Callable[[pa.Array], Tokens], batches):
    """Encode text chunks. Input must be grouped by block, with each block's lookup chunks first."""
    chunks = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    lookup_words = pa.array([], pa.binary())
    lookup_ids = pa.array([], pa.list_(pa.int32()))
    for (_, is_lookup), group in groupby(
        chunks, lambda row: (row["block"], not row["doc_ids"])
    ):
        if is_lookup:
            lookup_words, lookup_ids = map(
                pa.concat_arrays, zip(*map(_decompress_lookup_chunk, group))
            )
            continue
        for chunk in group:
            words = split(_decompress_strings(chunk["strings"]))
            indices = pc.index_in(words.vocabulary.cast(pa.binary()), lookup_words)
            if indices.null_count:
                raise RuntimeError(
                    "The documents changed while they were being encoded."
                )
            ids_per_word = lookup_ids.take(indices).take(words.codes)
            ids = to_list_array(
                ids_per_word.values, ids_per_word.offsets.take(words.bounds)
            )
            yield pa.record_batch({"doc_id": chunk["doc_ids"], "ids": ids})


def _iter_runs(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    values = batch[column].to_numpy()
    for start, end in pairwise(find_run_offsets(values)):
        yield int(values[start]), batch[start:end]


def _compress_strings(strings: pa.Array) -> bytes:
    single_list = to_list_array(strings.cast(pa.binary()), [0, len(strings)])
    return zstandard.compress(pc.binary_join(single_list, SEPARATOR)[0].as_buffer())


def _decompress_strings(compressed: bytes) -> pa.Array:
    return pc.split_pattern(
        pa.array([zstandard.decompress(compressed)]), SEPARATOR
    ).flatten()


def _decompress_lookup_chunk(parcel: dict) -> tuple[pa.Array, pa.ListArray]:
    lengths, ids = (
        np.frombuffer(zstandard.decompress(parcel[name]), np.int32)
        for name in ("lengths", "ids")
    )
    return _decompress_strings(parcel["strings"]), to_list_array(
        ids, lengths_to_offsets(lengths)
    )
