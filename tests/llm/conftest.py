"""Sample corpus fixtures shared by the corpus operator tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory with 1,000 documents and their labels, pages and benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> list[str]:
    """Return the sample document texts sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
