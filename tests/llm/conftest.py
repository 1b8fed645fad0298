"""Shared tokenizer and edge-case fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.support import add_file, load


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library():
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "pages", "embeddings", "labels"):
        add_file(data_dir, table_name, load(tiny_dir, table_name).slice(0, 0))
    return str(data_dir)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so that small inputs exercise the large-table join path."""
    monkeypatch.setattr("riskloom.llm.tables.MAX_BROADCAST_BYTES", -1)
