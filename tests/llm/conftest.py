"""Shared fixtures for the tokenizer vocabularies and the labelled corpus."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import junk, prose
from tierflow.llm.queries import BPE_VOCABULARY, PIECE_VOCABULARY
from tierflow.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def bpe() -> str:
    return get_tokenizer_path(BPE_VOCABULARY)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_VOCABULARY)


@pytest.fixture(scope="session")
def labelled(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write 400 ``documents`` (25% low quality) and their ``labels`` (a few null), and return the directory."""
    corpus_dir = tmp_path_factory.mktemp("labelled")
    doc_ids = range(400)
    texts = [(prose if n % 4 else junk)(n, 30 + n * 7 % 300) for n in doc_ids]
    quality = [None if n % 50 == 7 else int(n % 4 > 0) for n in doc_ids]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": quality}), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)
