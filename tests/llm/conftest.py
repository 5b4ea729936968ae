import pytest

from gistmill.llm.kernels.tokens import Tokenizer
from gistmill.llm.tables import scan


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return {
        row.doc_id: row.text or ""
        for row in scan(spark, sample_dir, "documents").collect()
    }
