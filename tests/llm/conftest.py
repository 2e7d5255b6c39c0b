import pyarrow.parquet as pq
import pytest

from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def corpus(medium_tables) -> dict[int, str]:
    table = pq.read_table(f"{medium_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(WORD_TOKENIZER)
