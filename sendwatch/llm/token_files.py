"""Token files: ids in patched frame-of-reference blocks, stored in document order.

A data set is a Parquet folder, so it lies on any storage Spark reaches and task retries are safe.
Each row is a segment: whole documents in ascending id order, their lengths, the number of ids that
its part of the data holds before it, and one payload.

Payload (little-endian):

* magic ``PFR1``, block size, number of ids, number of exceptions (4 x uint32);
* per block of ids: its least id (uint32), bit width (uint8), number of exceptions (uint16), and
  the byte where its packed ids start (uint32): the index that lets one block be read alone;
* the blocks: every id less the block's least id, in ``width`` bits each;
* the exceptions of all blocks: their places in the block (uint16) and their full ids (uint32).

The width is the smallest one that holds a given share of a block's ids; the few larger ones are
the exceptions, so that a rare high id does not widen a whole block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.llm.frames import id_and_text, read_corpus
from sendwatch.llm.words import library_encoder
from sendwatch.runtime import new_run_dir

BLOCK = 1024
SEGMENT_IDS = 500_000
MAGIC = b"PFR1"
SEGMENTS = "part BIGINT, ids_before BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, payload BINARY"


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.ceil(np.log2(values.astype("f8") + 1)).astype("u1")


def _pack(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows of numbers as rows of bytes with ``width`` bits a number."""
    if width in (8, 16, 32):
        return rows.astype(f"<u{width // 8}").view("u1")
    bits = np.unpackbits(rows.astype("<u4").view("u1").reshape(*rows.shape, 4), axis=2, bitorder="little")
    return np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    if width in (8, 16, 32):
        return packed.view(f"<u{width // 8}").astype("<u4")
    bits = np.zeros((len(packed), packed.shape[1] * 8 // width, 32), "u1")
    bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), -1, width)
    return np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]


def encode_payload(ids: np.ndarray, share: float = 0.95, block: int = BLOCK) -> bytes:
    """The payload of a run of ids; ``share`` of each block's ids fit its bit width."""
    n_blocks = -(-len(ids) // block)
    padded = np.full(n_blocks * block, ids[-1] if len(ids) else 0, "<u4")
    padded[: len(ids)] = ids
    rows = padded.reshape(n_blocks, block)
    least = rows.min(axis=1) if n_blocks else np.empty(0, "<u4")
    above = rows - least[:, None]
    width = _widths(np.partition(above, int(share * (block - 1)), axis=1)[:, int(share * (block - 1))]) if n_blocks else np.empty(0, "u1")
    outlier = above >> width.astype("u8")[:, None] > 0
    sizes = width.astype("i8") * (block // 8)
    starts = np.cumsum(sizes) - sizes
    body = np.empty(int(sizes.sum()), "u1")
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        body[starts[same][:, None] + np.arange(sizes[same[0]])] = _pack(above[same], int(w))
    at = np.nonzero(outlier)
    head = np.array([block, len(ids), len(at[0])], "<u4")
    index = (least.astype("<u4"), width, outlier.sum(axis=1).astype("<u2"), starts.astype("<u4"))
    return b"".join([MAGIC, *(a.tobytes() for a in (head, *index, body, at[1].astype("<u2"), rows[at]))])


class Payload:
    """Reads a payload whole or block by block."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token payload")
        self.data, self.at = data, 4
        self.block, self.n_ids, n_exceptions = map(int, self._take("<u4", 3))
        n = -(-self.n_ids // self.block)
        self.least, self.width = self._take("<u4", n), self._take("u1", n)
        self.exceptions, self.starts = self._take("<u2", n), self._take("<u4", n)
        self.body = self._take("u1", int(self.width.astype("i8").sum()) * (self.block // 8))
        self.places, self.values = self._take("<u2", n_exceptions), self._take("<u4", n_exceptions)

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def _blocks(self, which: np.ndarray) -> np.ndarray:
        """The ids of blocks of one width, without their exceptions."""
        width = int(self.width[which[0]])
        if not width:
            return np.repeat(self.least[which][:, None], self.block, axis=1)
        packed = self.body[self.starts[which].astype("i8")[:, None] + np.arange(width * self.block // 8)]
        return _unpack(packed, width) + self.least[which][:, None]

    def read_block(self, number: int) -> np.ndarray:
        """The ids of one block, found through the index."""
        ids = self._blocks(np.array([number]))[0]
        first = int(self.exceptions[:number].sum())
        mine = slice(first, first + int(self.exceptions[number]))
        ids[self.places[mine]] = self.values[mine]
        return ids[: self.n_ids - number * self.block]

    def read(self) -> np.ndarray:
        rows = np.empty((len(self.width), self.block), "<u4")
        for width in np.unique(self.width):
            same = np.flatnonzero(self.width == width)
            rows[same] = self._blocks(same)
        rows[np.repeat(np.arange(len(rows)), self.exceptions), self.places] = self.values
        return rows.reshape(-1)[: self.n_ids]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Writes the token ids of all documents, each followed by ``end_id``, in ascending id order.

    ``tokenizer`` is a tokenizer definition (JSON). Null texts are empty. Null document ids come
    first, repeated ids stay side by side, and an empty table gives an empty data set. A segment
    closes at ``segment_ids`` ids; a longer document has one of its own.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            lengths = [len(p) // 4 for p in parts]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            values = (part, before, len(ids), doc_ids, lengths, encode_payload(ids))
            names = ["part", "ids_before", "n_ids", "doc_ids", "lengths", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for doc_id, packed in zip(rows.column(0).to_pylist(), encoder.encode_many(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(packed + end)
                    size += len(packed) // 4 + 1
                    if size >= segment_ids:
                        yield row()
                        before, size = before + size, 0
                        doc_ids, parts = [], []
        if parts:
            yield row()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, with the end id. Only the totals of the parts,
    one row for each task that wrote, are needed beside the segments themselves.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                data = Payload(row["payload"]).read().tobytes()
                ends = np.cumsum(row["lengths"]).tolist()
                begins = [0, *ends[:-1]]
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["ids_before"] + a for a in begins], pa.int64()),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "at", "ids"])

    documents = segments.mapInArrow(run, "part BIGINT, doc_id BIGINT, at BIGINT, ids BINARY")
    placed = documents.join(F.broadcast(starts), "part")
    return placed.select("doc_id", (F.col("part_start") + F.col("at")).alias("start"), "ids")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns, per document, what is read back from them."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
