import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from freightmart.llm.queries import VOCABULARY_FILE
from freightmart.llm.tokenization import BytePairCodec


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.named(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
