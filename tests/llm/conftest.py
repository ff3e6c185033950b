"""Tokenizer and sample data fixtures for the text processing tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import get_env_folder_or_skip


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return get_env_folder_or_skip("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
