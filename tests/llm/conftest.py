import os
from pathlib import Path

import pytest

from starwake.llm.bpe import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: Path) -> Vocabulary:
    return Vocabulary.load(str(tokenizer_dir / DEFAULT_FILE))
