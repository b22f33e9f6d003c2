import pytest

from moatlog.llm.corpus import tokenizer_file
from moatlog.llm.plans import PIECE_MODEL_FILE, RANK_FILE


@pytest.fixture(scope="session")
def rank_file() -> str:
    return tokenizer_file(RANK_FILE)


@pytest.fixture(scope="session")
def piece_model_file() -> str:
    return tokenizer_file(PIECE_MODEL_FILE)
