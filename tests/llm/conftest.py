"""Small document tables for the corpus jobs. All texts and personal data are made up for the tests."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    "A plain line of text.\nAnd another one, with more words in it.",
    None,
    "",
    " ",
    "\n\n  \t tabs and  double spaces \r\n at odd places\n",
    "x" * 30_000,
    "word " * 20_000,
    "é é 漢字 🙂 don't <|endoftext|> \x1f \x1c 1234 5'6",
    "A plain line of text.\nAnd another one, with more words in it.",
]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return ODD_TEXTS


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and long texts, a repeated row, a repeated and a null id, and clashing extra columns."""
    rows = [(i, t, None if i % 3 else "en", "s", len(t or ""), "own", 7) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[0], (3, "second text of id three", "en", None, 1, None, None), (None, "no id", "en", "s", 5, "own", 7)]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, ids STRING, start INT"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
