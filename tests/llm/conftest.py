"""Tokenizer and sample data fixtures shared by the operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that tokenizes a whole text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture(params=["sample", "odd", "empty"])
def rows(request, sample_rows) -> list[tuple]:
    """Return ``(doc_id, text)`` pairs for the sample, edge-case or empty corpus."""
    return {"sample": sample_rows, "odd": EDGE_CASE_ROWS, "empty": []}[request.param]
