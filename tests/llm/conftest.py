import os
from pathlib import Path

import pytest


@pytest.fixture
def corpus(frame):
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: frame("doc_id bigint, text string", rows)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
