"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input schema, passes through extra columns of any name and nulls
in columns other than `doc_id` and `text`, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.language import identify_languages, fit_language_model
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.secret_scan import fit_secret_tagger, redact_secrets
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.substrings import remove_repeated_spans
from tillbook.llm.tables import materialize_compressed
from tillbook.llm.tokenizing import tokenizer_file
from tillbook.sources.scratch import keeping_last_table

MIN_KNOWN_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out rows whose text is null, has no letters, or is mostly in an unknown language.

    The model is trained on rows with a `lang` label. If there are none, any text containing a letter
    is kept. Duplicate rows are kept or dropped together. To reject unseen languages, at least half of
    a text's words must also have a likelihood comparable to the training text of its languages.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        _alias_passthrough_columns(docs), model, familiarity=True
    )
    is_known = F.least("known_share", "familiar_share") >= MIN_KNOWN_SHARE
    return _restore_columns(predictions.where(is_known), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest non-null `doc_id` in each cluster."""
    deduplicated = drop_near_duplicates(
        _alias_passthrough_columns(docs), shingle_words=3, max_distance=3
    )
    return _restore_columns(deduplicated, docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier 20-word spans and drop documents that lose all their words.

    Keeps one row per non-null `doc_id`. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_spans(
        _alias_passthrough_columns(docs), window=20
    ).withColumn("changed", F.col("n_removed") > 0)
    return _restore_columns(
        deduplicated.where(~F.col("changed") | (F.col("n_removed") < F.col("n_words"))),
        docs,
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with a placeholder. No rows are dropped."""
    redacted = redact_secrets(_alias_passthrough_columns(docs), fit_secret_tagger(docs))
    return _restore_columns(
        redacted.withColumn("changed", F.col("n_secrets") > 0), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padded sequences of 1,024 token ids, each listing its source documents.

    Each non-null `doc_id` is packed once, and null text is treated as empty.
    """
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), max_length=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output.

    Once an output is written, the previous output and the stage's intermediate tables are deleted,
    so the shared scratch directory never holds more than two stage outputs.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with keeping_last_table(spark) as drop_previous_tables:
        for name, stage in STAGES:
            docs = materialize_compressed(stage(spark, docs, sf_dir), name)
            drop_previous_tables()
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid collisions with operator columns."""
    return docs.toDF(*_get_safe_column_names(docs))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of `docs`, recomputing `n_chars` for rows flagged as `changed`."""
    aliases = dict(zip(docs.columns, _get_safe_column_names(docs)))
    if "changed" in df.columns and "n_chars" in aliases:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = F.when(F.col("changed"), length).otherwise(
            F.col(aliases["n_chars"])
        )
        df = df.withColumn(aliases["n_chars"], updated_n_chars)
    return df.select(_get_safe_column_names(docs)).toDF(*docs.columns)


def _get_safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"aside_{index}"
        for index, name in enumerate(docs.columns)
    ]
