"""Token files give back exactly what was written."""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from sendwatch.llm import token_files
from sendwatch.llm.words import library_encoder
from sendwatch.runtime import new_run_dir


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 9000])
@pytest.mark.parametrize("highest", [1, 2, 300, 49_408, 2**32])
def test_payload_round_trip(size, highest):
    draw = np.random.default_rng(size + highest)
    ids = (draw.random(size) ** 6 * highest).astype("<u4")
    payload = token_files.Payload(token_files.encode_payload(ids))
    assert np.array_equal(payload.read(), ids)
    for number in range(-(-size // 1024)):
        assert np.array_equal(payload.read_block(number), ids[1024 * number : 1024 * (number + 1)])


def test_rare_high_ids_do_not_widen_a_block():
    ids = np.arange(1024, dtype="<u4") % 16
    plain = len(token_files.encode_payload(ids))
    ids[[5, 700]] = 4_000_000_000
    assert len(token_files.encode_payload(ids)) == plain + 2 * 6


def test_documents(spark, odd_documents, no_documents, tokenizer):
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(odd_documents.repartition(5), path, tokenizer, 2, segment_ids=5000)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    encode = library_encoder(tokenizer).encode
    source = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_documents.collect())
    assert [r.doc_id for r in rows] == [i if known else None for known, i, _ in source]
    assert [bytes(r.ids) for r in rows] == [encode(t) + b"\2\0\0\0" for *_, t in source]
    starts = np.cumsum([0, *(len(r.ids) // 4 for r in rows)])
    assert [r.start for r in rows] == starts[:-1].tolist()
    empty = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(no_documents, empty, tokenizer, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_document_token_files_against_the_library(spark, tiny, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    expected, start = [], 0
    for row in spark.read.parquet(f"{tiny}/documents.parquet").orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), crc32(array("I", ids).tobytes())))
        start += len(ids)
    found = token_files.document_token_files(spark, tiny).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == expected
