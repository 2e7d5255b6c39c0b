"""Storage format for token ids: compressed bit or byte planes with a chunk index.

The high bits of ids are mostly zero and the low bits nearly random. Transposing a block of ids
groups bits of the same significance, and each plane is then compressed separately with zstandard.
A token folder holds two Parquet tables, which Spark commits atomically on any file system:

- `chunks`: one row per block of ids, with its `planes` and the document `parts` it contains.
- `index`: one row per chunk, with its `file`, `first_token` in the whole stream, `n_tokens`,
  document id range and plane sizes. It is written last, so it serves as the completion marker.

Each task writes one shard: a range of documents, identified by its first `doc_id`. All chunks of a
shard except the last hold the same number of ids.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import lengths_to_offsets, from_flat_buffer
from tillbook.llm.tables import range_sort_by_id, texts_by_id
from tillbook.llm.tokenizing import ID_TYPE, make_document_encoder

BLOCK_TOKENS = 1 << 16
# Planes have few long repeats, so higher levels are slower and compress no better.
COMPRESSION_LEVEL = 1

DOC_PART_TYPE = pa.struct(
    {"doc_id": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "plane_bits": pa.int32(),
        "parts": pa.list_(DOC_PART_TYPE),
        "plane_sizes": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)
DECODED_PART_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, doc_tokens bigint, ids binary"
)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    plane_bits: int = 8,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new folder in `doc_id` order.

    `plane_bits` is 8 for byte planes or 1 for bit planes. A null or empty text encodes to just
    `end_id`, and an empty input produces a folder with no chunks. Rows with a null `doc_id` are
    dropped, duplicate ids keep the smallest text, and other columns are ignored.
    """
    if plane_bits not in (1, 8) or block_tokens < 1:
        raise ValueError(
            "Planes are 1 or 8 bits wide, and a block holds at least one id."
        )
    spark = documents.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    def write_shard(batches):
        shard = None
        for block_index, (ids, parts) in enumerate(
            _split_into_blocks(encode(batches), block_tokens)
        ):
            shard = parts[0][0] if shard is None else shard
            planes = compress_planes(ids, plane_bits)
            sizes = [len(plane) for plane in planes]
            chunk = (
                shard,
                block_index * block_tokens,
                len(ids),
                plane_bits,
                parts,
                sizes,
                planes,
            )
            yield pa.record_batch([[value] for value in chunk], schema=CHUNK_SCHEMA)

    # Sort before encoding, since texts are smaller than their token ids.
    sorted_texts = range_sort_by_id(texts_by_id(documents), "doc_id")
    chunks = sorted_texts.mapInArrow(write_shard, from_arrow_schema(CHUNK_SCHEMA))
    chunks.write.parquet(f"{folder}/chunks", compression="none")
    _build_chunk_index(_read_chunks(spark, folder)).write.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` in the stream, `n_tokens` and `ids` (32-bit integers).

    Only documents that cross a chunk boundary are shuffled.
    """
    parts = _decode_document_parts(
        _read_chunks(spark, folder), read_index(spark, folder)
    )
    is_complete = F.col("n_tokens") == F.col("doc_tokens")
    ordered_ids = F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]
    reassembled = (
        parts.where(~is_complete)
        .groupBy("doc_id")
        .agg(
            F.min("start").alias("start"),
            F.sum("n_tokens").alias("n_tokens"),
            F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )
    return parts.where(is_complete).drop("doc_tokens").unionByName(reassembled)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the stream's tokens in `[start, stop)`, as parts with `doc_id`, `start` and `ids`.

    The index gives the first and last chunk, and Parquet statistics prune those outside the range.
    """
    index = read_index(spark, folder)
    chunk_key = F.struct("shard", "offset")
    overlapping = index.where(
        (index.first_token < stop) & (index.first_token + index.n_tokens > start)
    )
    first, last = overlapping.agg(F.min(chunk_key), F.max(chunk_key)).first()
    in_range = F.lit(False)
    if first:
        shard, offset = F.col("shard"), F.col("offset")
        in_range = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (offset >= first.offset))
            & ((shard < last.shard) | (offset <= last.offset))
        )
    parts = _decode_document_parts(_read_chunks(spark, folder).where(in_range), index)
    begin = F.greatest(parts.start, F.lit(start))
    end = F.least(parts.start + parts.n_tokens, F.lit(stop))
    width = ID_TYPE.itemsize
    ids = parts.ids.substr((begin - parts.start) * width + 1, (end - begin) * width)
    return parts.where(begin < end).select(
        "doc_id", begin.alias("start"), ids.alias("ids")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's index, which has one row per chunk."""
    return spark.read.parquet(f"{folder}/index")


def compress_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Compress a block's planes, least significant first, omitting any above its highest set bit."""
    num_planes = -(-int(ids.max()).bit_length() // plane_bits)
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(len(ids), -1).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes[:num_planes]]


def decompress_planes(
    planes: Sequence[bytes], num_tokens: int, plane_bits: int = 8
) -> np.ndarray:
    """Decode a block of `num_tokens` ids from the output of `compress_planes`."""
    ids = np.zeros(num_tokens, ID_TYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(zstandard.decompress(plane), np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=num_tokens)
        ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    return ids


def _split_into_blocks(
    encoded: Iterable[tuple], size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Split encoded documents into blocks of `size` ids, each with its `DOC_PART_TYPE` entries."""
    buffer, parts, capacity = [], [], size
    for doc_ids, ids, offsets in encoded:
        for doc_id, document in zip(doc_ids.tolist(), np.split(ids, offsets[1:-1])):
            remaining = document
            while len(remaining):
                part = remaining[:capacity]
                remaining = remaining[capacity:]
                buffer.append(part)
                parts.append((doc_id, len(part), len(document)))
                capacity -= len(part)
                if not capacity:
                    yield np.concatenate(buffer), parts
                    buffer, parts, capacity = [], [], size
    if buffer:
        yield np.concatenate(buffer), parts


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(CHUNK_SCHEMA)).parquet(
        f"{folder}/chunks"
    )


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    # There is at most one shard per shuffle partition, which bounds the window and the broadcast.
    sizes = chunks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_starts = sizes.select("shard", shard_start.alias("shard_start"))
    return (
        chunks.withColumn("file", F.col("_metadata.file_name"))
        .join(F.broadcast(shard_starts), "shard")
        .selectExpr(
            "shard",
            "offset",
            "file",
            "shard_start + offset AS first_token",
            "n_tokens",
            "array_min(parts.doc_id) AS first_doc_id",
            "array_max(parts.doc_id) AS last_doc_id",
            "plane_sizes",
        )
    )


def _decode_document_parts(chunks: DataFrame, index: DataFrame) -> DataFrame:
    """Decode chunks into document parts. The broadcast table has one row per shard."""
    shard_starts = index.where(F.col("offset") == 0).selectExpr(
        "shard", "first_token AS shard_start"
    )
    return chunks.join(F.broadcast(shard_starts), "shard").mapInArrow(
        _decompress_chunks, DECODED_PART_SCHEMA
    )


def _decompress_chunks(batches):
    for batch in batches:
        for row in range(len(batch)):
            (chunk,) = batch.drop_columns("parts")[row : row + 1].to_pylist()
            doc_ids, lengths, doc_tokens = batch["parts"][row].values.flatten()
            ids = decompress_planes(
                chunk["planes"], chunk["n_tokens"], chunk["plane_bits"]
            )
            offsets = lengths_to_offsets(lengths)
            parts = from_flat_buffer(ids, offsets * ID_TYPE.itemsize, pa.large_binary())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": chunk["shard_start"] + chunk["offset"] + offsets[:-1],
                    "n_tokens": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": parts.cast(pa.binary()),
                }
            )
