import pytest
from tokenizers import Tokenizer

from deedbook.llm.byte_bpe import ByteBpe
from deedbook.llm.corpus import tokenizer_file
from deedbook.llm.queries import BYTE_BPE_FILE


@pytest.fixture(scope="session")
def byte_bpe() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_bpe() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
