"""Helpers for the corpus tests: small documents written out by the test."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of (doc_id, text) rows, with columns whose names
    operators also use."""
    def make(rows):
        rows = [(i, t, "kept", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return make
