"""Queries that run each operator on a folder's full tables, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe
from tillbook.llm.arrays import WHITESPACE_PATTERN
from tillbook.llm.language import identify_languages, fit_language_model
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.packing import split_documents, assign_pieces_to_sequences
from tillbook.llm.quality import score_quality
from tillbook.llm.secret_scan import PATTERNS, TAGGED, fit_secret_tagger, scan_secrets
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.substrings import remove_repeated_spans
from tillbook.llm.tables import materialize_compressed
from tillbook.llm.token_files import read_documents, write_tokens
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.llm.top_k import top_inner_products
from tillbook.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Vectors whose id is a multiple of this stride are used as queries.
QUERY_STRIDE = 50


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    documents = _read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(folds=4, fold=2), "lang", "text"
    )
    model = fit_language_model(documents.where(~F.col("held_out")))
    return identify_languages(documents.drop("lang"), model).drop("text")


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(*_load_vectors_and_queries(spark, folder), k=5)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizers)
    return bpe.encode_and_decode(
        _read_table(spark, folder, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's sequence id and offset when packed into 1,024-token sequences."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizers)
    pieces = split_documents(
        _read_table(spark, folder, "documents"), tokenizer, max_length=1024
    )
    hashed_pieces = materialize_compressed(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"
    )
    return assign_pieces_to_sequences(hashed_pieces, max_length=1024).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word spans, returning word counts and a hash of each remaining text."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.array_join(
        F.array_remove(F.split("text", WHITESPACE_PATTERN), ""), " "
    )
    return remove_repeated_spans(documents.fillna({"text": ""}), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _is_held_out(folds=3, fold=1)
    labels = _read_table(spark, folder, "labels").where(~held_out)
    return score_quality(_read_table(spark, folder, "documents"), labels).select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its regex spans, and all spans."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return scan_secrets(documents, fit_secret_tagger(documents)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(TAGGED),
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids as compressed planes, read them back, and return per-document checksums."""
    out = out or scratch_folder(spark, "tokens")
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizers)
    write_tokens(_read_table(spark, folder, "documents"), out, tokenizer)
    return read_documents(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five integer inner products for every fiftieth vector."""
    return top_inner_products(*_load_vectors_and_queries(spark, folder), k=5, scale=256)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _load_vectors_and_queries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    queries = _read_table(spark, folder, "embeddings").where(
        F.col("vec_id") % QUERY_STRIDE == 0
    )
    return _read_table(spark, folder, "embeddings"), queries
