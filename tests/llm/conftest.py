import pytest

from meterwise.llm.jobs import WORD_TOKENIZER
from meterwise.llm.subwords import SubwordEncoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def encoder() -> SubwordEncoder:
    return SubwordEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
