"""Token counts equal the lengths the tokenizers library gives for whole texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from sendwatch.llm.token_counts import balanced, document_token_counts, segments, with_token_counts
from sendwatch.llm.words import length_encoder

PARTS = ["a", "The", " ", "\n", "  ", "\t", "'s", "12", ".", "é", "漢字", "<|endoftext|>", "<|endof", "\r\n", "\x1c", "\x85", " x "]


@pytest.fixture(scope="module")
def definition(tokenizer_dir) -> str:
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        return f.read()


def test_counts_of_split_texts_equal_those_of_whole_texts(definition):
    whole = Tokenizer.from_str(definition)
    lengths = length_encoder(definition)
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 60))) for _ in range(1500)] + ["a " * 9000, " " * 60_000 + "b"]
    for text in texts:
        expected = len(whole.encode(text, add_special_tokens=False))
        assert sum(lengths(list(segments(text, 20)))) == expected, text[:80]


def test_batches_hold_about_the_same_bytes_and_lose_nothing():
    texts = ["w " * 500, "", "short", "x" * 3000, "word " * 2000]
    batches = list(balanced(texts, [len(t) for t in texts], 1000))
    joined = [""] * len(texts)
    for owners, pieces in batches:
        assert len(pieces) == 1 or sum(map(len, pieces)) <= 1100
        for owner, piece in zip(owners, pieces):
            joined[owner] += piece
    assert joined == texts


def test_odd_rows_keep_their_columns(odd_documents, no_documents, definition):
    whole = Tokenizer.from_str(definition)
    counted = with_token_counts(odd_documents, definition, name="found", batch_bytes=5000)
    assert counted.columns == [*odd_documents.columns, "found"]
    rows = counted.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = row.text or ""
        assert row.found.n_bytes == len(text.encode())
        assert row.found.n_tokens == len(whole.encode(text, add_special_tokens=False))
    assert with_token_counts(no_documents, definition).collect() == []


def test_every_document_is_counted(spark, tiny, definition):
    whole = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    counts = {r.doc_id: r for r in document_token_counts(spark, tiny).collect()}
    assert counts.keys() == texts.keys()
    for doc_id, text in texts.items():
        n = len(whole.encode(text, add_special_tokens=False))
        assert tuple(counts[doc_id])[1:] == (len(text.encode()), n, n > 512)
