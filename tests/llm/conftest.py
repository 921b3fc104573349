"""Additional fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """The folder with the vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
