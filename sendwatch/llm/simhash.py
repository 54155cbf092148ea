"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits; similar texts differ in few of them. Two fingerprints link
when they differ in at most ``max_bits`` bits, and linked documents form groups.

Finding the links:

1. Documents are first reduced to distinct fingerprints, so exact copies cost nothing later.
2. Each fingerprint's Hamming distances to many fixed reference fingerprints (pivots) are computed
   once. By the triangle inequality two fingerprints whose distances to any pivot differ by more
   than ``max_bits`` cannot link.
3. Fingerprints meet in buckets. The 64 bits are cut into blocks, of which all but ``max_bits`` are
   equal for any linking pair, so that pair shares a bucket. Within one, the largest difference of
   pivot distances discards pairs, and the survivors are verified bit by bit.

The join emits verified links only, never the pairs of a bucket, and a fingerprint has a bounded
number of possible partners. Groups are then the connected components of the links.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import read_corpus, with_computed
from sendwatch.operators.components import components
from sendwatch.runtime import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
N_PIVOTS = 16
N_BLOCKS = 4
SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Each run of
    ``shingle_words`` words is hashed (XXH64); a text with fewer words is hashed whole, and one
    without words has fingerprint zero. A bit is set if it is set in over half of the hashes.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at : at + 100_000].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the SimHash of a text column; a null text has fingerprint zero."""

    def start():
        return lambda texts: pa.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return with_computed(docs, [text_col], start, T.LongType(), name)


def pivots(n: int = N_PIVOTS) -> list[int]:
    """Fixed reference fingerprints, drawn once from a seeded generator."""
    return np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, n).tolist()


def distance_table(prints: DataFrame, n_pivots: int = N_PIVOTS) -> DataFrame:
    """Adds ``distances``: the Hamming distance of each fingerprint to every pivot."""
    distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots(n_pivots)]
    return prints.withColumn("distances", F.array(*distances))


def _buckets(fp: Column, max_bits: int, n_blocks: int) -> Column:
    """One bucket for each choice of blocks that a linking pair may have in common."""
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    chosen = combinations(range(n_blocks), n_blocks - max_bits)
    kept = [reduce(int.__or__, (masks[i] for i in choice)) for choice in chosen]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    return F.array(*(F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))


def links(prints: DataFrame, max_bits: int = MAX_BITS, n_blocks: int = N_BLOCKS, n_pivots: int = N_PIVOTS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints (column ``fp``) within ``max_bits`` bits."""
    table = distance_table(prints.select("fp"), n_pivots).select(
        "fp", "distances", F.explode(_buckets(F.col("fp"), max_bits, n_blocks)).alias("bucket")
    )
    a, b = table.alias("a"), table.alias("b")
    apart = [F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) for i in range(n_pivots)]
    pairs = a.join(
        b,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.greatest(*apart) <= max_bits)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits),
    )
    return pairs.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def _stored(df: DataFrame) -> DataFrame:
    """The frame written to the shared work folder and read back, so that it is computed once."""
    path = new_run_dir(df.sparkSession, "simhash")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the document's own included.
    Documents without words all have fingerprint zero and link like any others. Repeated rows give
    repeated results. A row without an id is in no group: its ``component_id`` is null. An empty
    table gives no rows, and other columns are ignored.
    """
    printed = with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "fp", shingle_words)
    documents = _stored(printed.select("doc_id", "fp"))
    distinct = _stored(documents.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first")))
    first_of = lambda side: distinct.select(F.col("fp").alias(side), F.col("first").alias(f"first_{side}"))
    pairs = links(distinct, max_bits).join(first_of("a"), "a").join(first_of("b"), "b").select("first_a", "first_b")
    members = F.explode(F.array("first_a", "first_b")).alias("node")
    linked = _stored(pairs.select(members, F.col("first_a").alias("hub")))
    groups = components(linked.select("node"), linked).withColumnRenamed("node", "first")
    component = F.coalesce("label", "first").alias("component_id")
    of_print = distinct.join(groups, "first", "left").select("fp", component)
    return documents.join(of_print, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
