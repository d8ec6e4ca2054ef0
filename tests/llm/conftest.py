"""Fixture for the public tokenizer used in the tests."""

import os

import pytest

from hoopmart.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    """The BPE model loaded from `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return PieceModel.load()
