from __future__ import annotations

import pytest

from marketmill.llm.queries import BYTE_TOKENIZER
from marketmill.llm.tables import resolve_tokenizer_path
from marketmill.llm.tokenizing import JsonTokenizer


@pytest.fixture
def tokenizer() -> JsonTokenizer:
    return JsonTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
