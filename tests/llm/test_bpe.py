"""Prefix dynamic programming against the tiktoken library, for appends and edits too."""

from __future__ import annotations

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from sendwatch.llm import bpe


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


def test_random_strings(ranks, library):
    pick = random.Random(2)
    vocabulary = bpe.vocabulary_of(ranks)
    tokens = list(vocabulary.tokens.values())
    for _ in range(1500):
        data = b"".join(pick.choices(tokens, k=pick.randint(1, 6))) if pick.random() < 0.7 else pick.randbytes(12)
        assert bpe.PrefixTable(vocabulary, data).ids() == vocabulary.encode(data) == library._encode_single_piece(data)


def test_appends_and_edits_equal_a_fresh_table(ranks):
    pick = random.Random(3)
    vocabulary = bpe.vocabulary_of(ranks)
    word = lambda: "".join(pick.choices("aeinrst hel", k=pick.randint(0, 30))).encode()
    for _ in range(60):
        table = bpe.PrefixTable(vocabulary, word())
        table.append(word())
        start = pick.randint(0, len(table.data))
        table.replace(start, pick.randint(start, len(table.data)), word())
        fresh = bpe.PrefixTable(vocabulary, table.data)
        assert table.ids() == fresh.ids()
        table.fill()
        fresh.fill()
        assert table.last == fresh.last


def test_an_edit_redoes_only_its_surroundings(ranks):
    table = bpe.PrefixTable(bpe.vocabulary_of(ranks), b"some words " * 400)
    assert table.replace(100, 101, b"X") < 1000


def test_documents(odd_documents, no_documents, ranks, library):
    encoded = bpe.encode_texts(odd_documents.drop("ids"), ranks)
    for row in bpe.decode_ids(encoded, ranks).collect():
        text = row.text or ""
        assert list(row.ids) == library.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()
    assert bpe.encode_texts(no_documents, ranks, name="tokens").count() == 0


def test_decoding_null_and_empty_rows_and_unknown_ids(ranks):
    decode = bpe._decoder(ranks)
    column = lambda rows: pa.array(rows, pa.list_(pa.int32()))
    rows = column([[72], None, [], [72, 73, 300], None])
    tokens = bpe.vocabulary_of(ranks).tokens
    expected = [b"".join(map(tokens.get, row or ())) for row in rows.to_pylist()]
    assert decode(rows).to_pylist() == expected
    assert decode(rows.slice(2)).to_pylist() == expected[2:]
    assert decode(column([None, []])).to_pylist() == [b"", b""]
    assert decode(column([])).to_pylist() == []
    with pytest.raises(IndexError):
        decode(column([[max(tokens) + 1000]]))


def test_digests(spark, tiny, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = bpe.document_token_digests(spark, tiny).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
