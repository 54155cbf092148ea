"""Token counts of whole texts, for budgets and limits, without ever shipping token ids.

Texts are encoded in batches inside Arrow functions that return lengths only. Batches hold about the
same number of bytes, whatever the texts' lengths: short texts share one, and a long text is split
over several at boundaries no token can cross.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import id_and_text, read_corpus, with_computed
from sendwatch.llm.words import length_encoder

BATCH_BYTES = 1 << 20
# A single space or line break between two other characters always starts a new token.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n](?=\S)")


def segments(text: str, size: int) -> Iterator[str]:
    """The text in pieces of ``size`` bytes or a little more, cut at safe boundaries only.

    A piece is longer where the text has no such boundary; short texts stay whole.
    """
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(texts: list[str], sizes: list[int], target: int) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``target`` bytes: for each piece the number of its text, and the piece."""
    owners: list[int] = []
    pieces: list[str] = []
    filled = 0
    for number, (text, size) in enumerate(zip(texts, sizes)):
        for piece in segments(text, target) if size > target else (text,):
            if filled and filled + min(size, target) > target:
                yield owners, pieces
                owners, pieces, filled = [], [], 0
            owners.append(number)
            pieces.append(piece)
            filled += min(size, target)
    if pieces:
        yield owners, pieces


def with_token_counts(
    docs: DataFrame, tokenizer: str, text_col: str = "text", name: str = "counts", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Adds struct column ``name`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer`` is the definition (JSON text) of a byte-level BPE tokenizer. Its special tokens count as one where a
    text spells them; nothing is added, cut or padded. A null or empty text has no bytes and no
    tokens. All rows and columns are kept; no rows give no rows.
    """

    def start():
        lengths = length_encoder(tokenizer)

        def compute(texts: pa.Array) -> pa.Array:
            texts = pc.fill_null(texts, "")
            sizes = pc.binary_length(texts).cast(pa.int64())
            counts = np.zeros(len(texts), np.int64)
            for owners, pieces in balanced(texts.to_pylist(), sizes.to_pylist(), batch_bytes):
                np.add.at(counts, owners, lengths(pieces))
            return pa.StructArray.from_arrays([sizes, pa.array(counts)], ["n_bytes", "n_tokens"])

        return compute

    result = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return with_computed(docs, [text_col], start, result, name)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counted = with_token_counts(id_and_text(read_corpus(spark, data_dir, "documents")), f.read())
    return counted.select("doc_id", "counts.*", (F.col("counts.n_tokens") > limit).alias("over_limit"))
