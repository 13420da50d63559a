from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from logloom.llm.tokenizing import DEFAULT_TOKENIZER, BroadcastTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that passes the whole text directly to the tokenizers library."""
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids
