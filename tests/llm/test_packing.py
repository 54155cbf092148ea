"""Packed sequences hold every token once and need next to no padding."""

from __future__ import annotations

import random
from array import array
from collections import defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from sendwatch.llm import packing
from sendwatch.llm.words import library_encoder


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        return f.read()


def check(rows, documents: dict, tokenizer: str) -> dict:
    """Every document's pieces join to its ids; every sequence is gapless. Returns sequence lengths."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length, row.sequence_length))
    assert set(pieces) == set(documents)
    for doc_id, text in documents.items():
        assert b"".join(ids for _, ids in sorted(pieces[doc_id])) == library_encoder(tokenizer).encode(text or "") + b"\1\0\0\0"
    for placed in sequences.values():
        end = 0
        for offset, length, _ in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert {size for *_, size in placed} == {end} and end <= 2048
    return {k: v[0][2] for k, v in sequences.items()}


def test_packer_fills_every_sequence():
    pick = random.Random(1)
    packer = packing.TierPacker()
    lengths = [pick.choice([1, 5, 200, 256, 257, 700, 2048, 5000, pick.randint(1, 3000)]) for _ in range(3000)]
    sequences = [s for doc, n in enumerate(lengths) for s in packer.route(doc, 0, n)]
    sequences += packer.pack()
    assert all(s.size in packing.TIERS and s.size == sum(p.length for p in s.pieces) for s in sequences)
    rest = list(packer.rest())
    assert sum(s.size for s in rest) < 2048 and sum(s.size not in packing.TIERS for s in rest) <= 1
    taken = defaultdict(list)
    for piece in (p for s in sequences + rest for p in s.pieces):
        taken[piece.doc] += range(piece.start, piece.start + piece.length)
    assert all(sorted(taken[doc]) == list(range(n)) for doc, n in enumerate(lengths))
    assert sum(len(s.pieces) for s in sequences) < 1.6 * len(lengths)


def test_documents_in_small_pools(spark, tokenizer, odd_texts):
    documents = {i: t for i, t in enumerate(odd_texts * 5)}
    frame = spark.createDataFrame(list(documents.items()), "doc_id BIGINT, text STRING").coalesce(2)
    rows = packing.pack_documents(frame, tokenizer, 1, pool_tokens=3000).collect()
    sizes = check(rows, documents, tokenizer)
    assert sum(size not in packing.TIERS for size in sizes.values()) <= 2


def test_step_groups_are_balanced(spark, tiny, tokenizer):
    documents = spark.read.parquet(f"{tiny}/documents.parquet").coalesce(1)
    rows = packing.pack_documents(documents, tokenizer, 1, group_tokens=8192).collect()
    check(rows, {r.doc_id: r.text for r in documents.collect()}, tokenizer)
    groups = defaultdict(int)
    for row in rows:
        groups[row.step_group] += row.length
    assert sum(size != 8192 for size in groups.values()) <= 1


def test_step_groups_fill_up_over_pools(spark, tiny, tokenizer):
    documents = spark.read.parquet(f"{tiny}/documents.parquet").coalesce(1)
    rows = packing.pack_documents(documents, tokenizer, 1, pool_tokens=20_000, group_tokens=8192).collect()
    groups = defaultdict(int)
    for row in rows:
        groups[row.step_group] += row.length
    assert len(groups) > 20 and max(groups.values()) == 8192
    assert sum(size != 8192 for size in groups.values()) <= len(packing.TIERS)


def test_open_groups_stay_few():
    pick = random.Random(4)
    groups, sizes = packing.StepGroups(10, 8192), defaultdict(int)
    for _ in range(5000):
        size = pick.choice(packing.TIERS)
        sizes[groups.place(size)] += size
        assert len(groups.open) <= len(packing.TIERS)
    assert min(sizes) == 10 and sum(size != 8192 for size in sizes.values()) == len(groups.open)


def test_packed_documents_against_the_library(spark, tiny, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    ends, placed = defaultdict(int), defaultdict(list)
    for row in packing.packed_documents(spark, tiny).orderBy("doc_id", "start").collect():
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == ends[row.doc_id] and row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == crc32(array("I", piece).tobytes())
        ends[row.doc_id] += row.length
        placed[row.sequence_id].append((row.offset, row.length))
    assert ends == {i: len(tokens) for i, tokens in ids.items()}
    for pieces in placed.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_repeated_rows_null_ids_and_no_rows(odd_documents, no_documents, tokenizer):
    rows = packing.pack_documents(odd_documents, tokenizer, 1).collect()
    expected = sum(len(library_encoder(tokenizer).encode(r.text or "")) // 4 + 1 for r in odd_documents.collect())
    assert sum(r.length for r in rows) == expected
    assert any(r.doc_id is None for r in rows)
    assert packing.pack_documents(no_documents, tokenizer, 1).count() == 0
