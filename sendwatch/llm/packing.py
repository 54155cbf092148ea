"""Hierarchical multi-length packing of tokenised documents into training sequences.

Documents are routed to tiers of context sizes (2048, 1024, 512 and 256 tokens by default): full
long windows are cut off first, and what is left goes to the smallest tier that holds it. Each tier
is then packed, longest first. A gap behind a document is filled with whole documents of shorter
tiers that fit, and the last bit with a part of one more. Every sequence therefore holds exactly a
tier's size, a power of two, and needs no padding; only the last few tokens of a task's input do.
Sequences are gathered into step groups of equal token counts, so training steps are balanced; a
task's groups stay open from pool to pool until they are full.

Each task packs its own documents in pools of bounded size, so there is no shuffle, no group that
meets in one task, and a lost task is simply repeated with the same result.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.llm.frames import id_and_text, read_corpus
from sendwatch.llm.words import library_encoder

TIERS = (2048, 1024, 512, 256)
POOL_TOKENS = 2_000_000
GROUP_TOKENS = 65_536
PIECES = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, `offset` BIGINT, "
    "sequence_length BIGINT, step_group BIGINT, ids BINARY"
)


@dataclass(order=True)
class Piece:
    """Tokens ``[start, start + length)`` of document number ``doc`` of a pool."""

    length: int
    doc: int
    start: int


@dataclass
class Sequence:
    size: int
    pieces: list[Piece] = field(default_factory=list)


class TierPacker:
    """Packs pieces into sequences that are exactly as long as a tier."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers, reverse=True))
        self.waiting: dict[int, list[Piece]] = {t: [] for t in self.tiers}

    def route(self, doc: int, start: int, tokens: int) -> Iterator[Sequence]:
        """Yields the full longest windows of a document and keeps the rest in its tier."""
        longest = self.tiers[0]
        while tokens >= longest:
            yield Sequence(longest, [Piece(longest, doc, start)])
            start, tokens = start + longest, tokens - longest
        if tokens:
            self._keep(Piece(tokens, doc, start))

    def _keep(self, piece: Piece) -> None:
        insort(self.waiting[min(t for t in self.tiers if t >= piece.length)], piece)

    def _best_fit(self, gap: int) -> Piece | None:
        """The longest waiting piece that fits, else the shortest one, else none."""
        for tier in self.tiers:
            pieces = self.waiting[tier]
            if pieces and pieces[0].length <= gap:
                return pieces.pop(bisect_right(pieces, gap, key=lambda p: p.length) - 1)
        shortest = next((t for t in reversed(self.tiers) if self.waiting[t]), None)
        return self.waiting[shortest].pop(0) if shortest else None

    def pack(self) -> Iterator[Sequence]:
        """Yields every sequence that the waiting pieces fill; fewer tokens than the last one's tier stay."""
        left = sum(p.length for pieces in self.waiting.values() for p in pieces)
        for tier in self.tiers:
            while self.waiting[tier] and left >= tier:
                sequence, gap = Sequence(tier), tier
                piece = self.waiting[tier].pop()
                while piece:
                    if piece.length > gap:
                        self._keep(Piece(piece.length - gap, piece.doc, piece.start + gap))
                        piece = Piece(gap, piece.doc, piece.start)
                    sequence.pieces.append(piece)
                    gap -= piece.length
                    piece = self._best_fit(gap) if gap else None
                left -= tier
                yield sequence

    def rest(self) -> Iterator[Sequence]:
        """Yields what ``pack`` left: as full sequences of ever shorter tiers, then one that is not full."""
        pieces = [p for tier in self.tiers for p in self.waiting[tier]]
        self.waiting = {t: [] for t in self.tiers}
        left = sum(p.length for p in pieces)
        while left:
            size = next((t for t in self.tiers if t <= left), left)
            sequence, gap = Sequence(size), size
            while gap:
                piece = pieces.pop()
                if piece.length > gap:
                    pieces.append(Piece(piece.length - gap, piece.doc, piece.start + gap))
                    piece = Piece(gap, piece.doc, piece.start)
                sequence.pieces.append(piece)
                gap -= piece.length
            left -= size
            yield sequence


class StepGroups:
    """Gathers sequences into groups of equal token counts.

    A sequence goes to the open group that it fills best, and only to a new one if it fits in none.
    Sizes are powers of two, so there are never more open groups than sizes.
    """

    def __init__(self, first: int, tokens: int):
        self.next = first
        self.tokens = tokens
        self.open: list[tuple[int, int]] = []

    def place(self, size: int) -> int:
        """The number of the group that takes a sequence of this size."""
        best = bisect_left(self.open, (size, 0))
        if best < len(self.open):
            room, group = self.open.pop(best)
        else:
            room, group = self.tokens, self.next
            self.next += 1
        if room > size:
            insort(self.open, (room - size, group))
        return group


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = POOL_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    ``tokenizer`` is a tokenizer definition (JSON). Every document is its ids and ``end_id``; a null
    or empty text is ``end_id`` alone. Each id lies in exactly one piece: ``start`` is the piece's
    place in its document and ``offset`` its place in the sequence. ``ids`` holds the tokens as
    little-endian unsigned 32-bit numbers. Repeated rows are packed as often as they occur, null
    document ids are kept, other columns are left out, and an empty table gives no rows.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]
    end = end_id.to_bytes(4, "little")

    def rows(docs_of_pool, sequences, first, groups) -> Iterator[pa.RecordBatch]:
        """Longer sequences come first, so that shorter ones fill what is left of a step group."""
        columns, ids = [[] for _ in names], []
        for number, sequence in enumerate(sorted(sequences, key=lambda s: -s.size)):
            offset, group = 0, groups.place(sequence.size)
            for piece in sequence.pieces:
                doc_id, packed = docs_of_pool[piece.doc]
                row = (doc_id, piece.start, piece.length, len(packed) // 4, first + number, offset, sequence.size, group)
                for column, value in zip(columns, row):
                    column.append(value)
                ids.append(packed[4 * piece.start : 4 * (piece.start + piece.length)])
                offset += piece.length
        arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(ids, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, [*names, "ids"])

    def run(batches):
        encoder = library_encoder(tokenizer)
        packer = TierPacker(tiers)
        first = TaskContext.get().partitionId() << 40
        groups = StepGroups(first, group_tokens)
        pool: list[tuple[int | None, bytes]] = []
        sequences: list[Sequence] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, packed in zip(part.column(0).to_pylist(), encoder.encode_many(part.column(1).to_pylist())):
                    pool.append((doc_id, packed + end))
                    sequences += packer.route(len(pool) - 1, 0, len(packed) // 4 + 1)
                    size += len(packed) // 4 + 1
                if size >= pool_tokens:
                    sequences += packer.pack()
                    waiting = sorted(p for pieces in packer.waiting.values() for p in pieces)
                    yield from rows(pool, sequences, first, groups)
                    first += len(sequences)
                    pool = _carry_over(packer, pool, waiting)
                    sequences, size = [], 0
        sequences += [*packer.pack(), *packer.rest()]
        if sequences:
            yield from rows(pool, sequences, first, groups)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)


def _carry_over(packer: TierPacker, pool: list, waiting: list[Piece]) -> list:
    """The documents that still have waiting pieces, which are renumbered to the new pool."""
    kept = {doc: number for number, doc in enumerate(sorted({p.doc for p in waiting}))}
    for piece in waiting:
        piece.doc = kept[piece.doc]
    for pieces in packer.waiting.values():
        pieces.sort()
    return [pool[doc] for doc in kept]


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        pieces = pack_documents(read_corpus(spark, data_dir, "documents"), f.read(), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
