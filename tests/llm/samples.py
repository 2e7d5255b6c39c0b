"""Small document and vector DataFrames for tests. All texts are synthetic."""

from random import Random

from pyspark.sql import functions as F

from tillbook.session import summary_frame

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score spans spans_ turn rank count key node root block words start length offset ids"
    " fingerprint component_id n_words n_removed lang_pred known_share sequence_id shard changed"
).split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioukstnm")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    " it's they'll I'M 1234 -- !!!'s  \n\n  end \n",
    "nul\0byte \x1c\x1f \x7f \x85 no-break   space   　 wide  line",
    "Straße İstanbul ΟΔΟΣ é ́e K ﬁ é  è   × ÷",
    "漢字 かな 한글 😀 👩‍👩‍👧 \U0010ffff �",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "again " * 3000,
    "x" * 20_000,
    generate_text(150_000, seed=1),
    generate_text(60, seed=2),
    generate_text(60, seed=2),
]
# Use widely spaced ids, both negative and positive.
EDGE_CASE_TEXTS_BY_ID = {
    (index - 3) * 10**17 + index: text for index, text in enumerate(EDGE_CASE_TEXTS)
}
EDGE_CASE_TEXTS_BY_ID[5] = "the smaller text"


def documents(spark, texts):
    """Create a DataFrame of `doc_id` and `text` from a dict or an iterable of pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return summary_frame(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return the `EDGE_CASE_TEXTS_BY_ID` rows plus an exact duplicate, duplicate ids and a null id."""
    duplicate_id_rows = [
        (5, EDGE_CASE_TEXTS_BY_ID[5]),
        (5, "the taller text"),
        (5, None),
    ]
    return [*EDGE_CASE_TEXTS_BY_ID.items(), *duplicate_id_rows, (None, "no id")]


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        documents(spark, make_edge_case_rows()).repartition(3)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def vectors(spark, rows):
    return summary_frame(spark, rows, "vec_id bigint, embedding array<double>")
