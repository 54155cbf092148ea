"""Byte-level BPE with prefix dynamic programming.

Every prefix of a byte string has exactly one BPE encoding, and so exactly one last token. Knowing
the last token of every prefix is knowing the encoding: walk back from the end, one token at a
time. The last token ``t`` of a prefix is the one vocabulary entry that ends there and that may
follow the last token of the prefix before it, which is the case when BPE leaves the two tokens'
joined bytes as exactly these two tokens.

The table of last tokens makes two things cheap and exact: appending bytes (earlier entries never
change) and editing (only entries from the edit until old and new tables agree again are redone).
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import id_and_text, read_corpus, with_computed
from sendwatch.llm.words import WordEncoder, ids_array

# The published split pattern of the rank files: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 60
SHORT_BYTES = 48
PREFIXES = 400_000


def read_ranks(path: str) -> str:
    """The text of a rank file: one base64 token and its rank per line."""
    with open(path, encoding="ascii") as lines:
        return lines.read()


class Vocabulary:
    """Token ranks, and which tokens may stand next to each other.

    While BPE merges two neighbouring tokens' bytes, each token grows along an edge: from the byte
    at the border up to the whole token. The tokens stay apart if at no time the two pieces at the
    border have a merge that comes before both of their next steps.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._adjacent: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._prefixes: dict[bytes, int] = {}

    def merge(self, data: bytes, stop: int = 1) -> list[bytes]:
        """Plain BPE: merge the neighbours of lowest rank, leftmost first, until ``stop`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > stop:
            candidates = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not candidates:
                break
            at = min(candidates)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges_of(self, token: int) -> tuple[list, list] | None:
        """The pieces at a token's left and right edge, smallest first, each with the rank of its
        next step; None if BPE never makes this token."""
        if token not in self._edges:
            data = self.tokens[token]
            halves = self.merge(data, stop=2)
            if len(data) == 1:
                found = [(data, NEVER)], [(data, NEVER)]
            elif len(halves) == 2 and (inner := [self._edges_of(self.ranks[h]) for h in halves]) and None not in inner:
                grown = [side[:-1] + [(side[-1][0], token), (data, NEVER)] for side in (inner[0][0], inner[1][1])]
                found = grown[0], grown[1]
            else:
                found = None
            self._edges[token] = found
        return self._edges[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the bytes of two tokens as these two."""
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) >= 300_000:
                self._adjacent.clear()
            known = self._adjacent[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        before, after = self._edges_of(left), self._edges_of(right)
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            (a, next_a), (b, next_b) = before[1][i], after[0][j]
            joined = self.ranks.get(a + b, NEVER)
            if joined < next_a and joined <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def may_start(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        return self._edges_of(token) is not None

    def last_token(self, data: bytes) -> int:
        """The last token of a short byte string, remembered for all words that begin with it."""
        known = self._prefixes.get(data)
        if known is not None:
            return known
        token_of = self.ranks.get
        for start in range(len(data)):
            token = token_of(data[start:])
            if token is None:
                continue
            if self.may_follow(self.last_token(data[:start]), token) if start else self.may_start(token):
                if len(self._prefixes) >= PREFIXES:
                    self._prefixes.clear()
                self._prefixes[data] = token
                return token
        raise ValueError("the vocabulary lacks a token for a single byte")

    def encode(self, data: bytes) -> list[int]:
        """The encoding of a byte string, from the last token of ever shorter prefixes."""
        if len(data) > SHORT_BYTES:
            return PrefixTable(self, data).ids()
        found = []
        while data:
            found.append(self.last_token(data))
            data = data[: -len(self.tokens[found[-1]])]
        return found[::-1]


class PrefixTable:
    """The last token of every prefix of a byte string that grows and changes.

    Entries are filled from the start when they are first needed.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = data
        self.last: list[int | None] = [None] * len(data)

    def last_token(self, end: int) -> int:
        """The last token of the first ``end`` bytes."""
        known = self.last[end - 1]
        if known is not None:
            return known
        vocabulary, data = self.vocabulary, self.data
        token_of = vocabulary.ranks.get
        for start in range(max(0, end - vocabulary.longest), end):
            token = token_of(data[start:end])
            if token is None:
                continue
            if vocabulary.may_follow(self.last_token(start), token) if start else vocabulary.may_start(token):
                self.last[end - 1] = token
                return token
        raise ValueError("the vocabulary lacks a token for a single byte")

    def fill(self) -> None:
        """Works out every entry, from the start."""
        for end, known in enumerate(self.last, 1):
            if known is None:
                self.last_token(end)

    def append(self, data: bytes) -> None:
        """Adds bytes at the end; the entries so far stay as they are."""
        self.data += data
        self.last += [None] * len(data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replaces ``[start, end)`` and returns how many entries were worked out anew.

        An entry depends on the bytes and entries of one longest token before it. Once that many
        entries in a row equal the old ones, all later ones do too, and are taken over.
        """
        self.fill()
        old = self.last
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start] + [None] * (len(self.data) - start)
        same = 0
        for at in range(start, len(self.data)):
            before = at - (start + len(data)) + end
            same = same + 1 if self.last_token(at + 1) == (old[before] if before >= end else None) else 0
            if same >= self.vocabulary.longest:
                self.last[at + 1 :] = old[before + 1 :]
                return at + 1 - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding: last tokens, followed from the end to the start."""
        self.fill()
        found, end = [], len(self.data)
        while end:
            found.append(self.last_token(end))
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


@lru_cache(maxsize=2)
def vocabulary_of(rank_lines: str) -> Vocabulary:
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=2)
def prefix_encoder(rank_lines: str, split_pattern: str = SPLIT_PATTERN) -> WordEncoder:
    """Encodes whole texts: split by the pattern, each distinct match encoded by its prefix table."""
    vocabulary = vocabulary_of(rank_lines)
    find = regex.compile(split_pattern).findall

    @lru_cache(maxsize=100_000)
    def of_match(match: str) -> list[int]:
        return vocabulary.encode(match.encode())

    def encode_all(strings: list[str]) -> list[list[int]]:
        return [[token for match in find(s) for token in of_match(match)] for s in strings]

    return WordEncoder(encode_all, capacity=1_500_000)


def _encoder(rank_lines: str):
    """A function from an Arrow column of texts to one of ids."""
    encoder = prefix_encoder(rank_lines)
    return lambda texts: ids_array(encoder.encode_many([t or "" for t in texts.to_pylist()]))


def encode_texts(docs: DataFrame, rank_lines: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Adds the token ids of a text column as ``ARRAY<INT>``; a null or empty text has none.

    Whole texts are encoded, whatever their length. Other columns pass through unchanged, and rows
    are handled one by one, so repeated rows or keys give repeated results.
    """
    return with_computed(docs, [text_col], lambda: _encoder(rank_lines), T.ArrayType(T.IntegerType()), name)


def _decoder(rank_lines: str):
    """A function from an Arrow column of ids to one of bytes.

    The tokens of all rows are looked up at once. They then lie end to end in one buffer, in which
    each row only needs its bounds.
    """
    tokens = vocabulary_of(rank_lines).tokens
    by_id = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def decode(ids: pa.Array) -> pa.Array:
        found = by_id.take(ids.flatten())
        if found.null_count:
            raise ValueError("an id stands for no token")
        _, bounds, data = found.buffers()
        row_ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        row_bounds = np.frombuffer(bounds, np.int32)[row_ends] if len(found) else np.zeros(len(ids) + 1, np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(row_bounds), data or pa.py_buffer(b"")])

    return decode


def decode_ids(docs: DataFrame, rank_lines: str, ids_col: str = "ids", name: str = "bytes") -> DataFrame:
    """Adds the bytes that a column of token ids stands for; null ids give no bytes."""
    return with_computed(docs, [ids_col], lambda: _decoder(rank_lines), T.BinaryType(), name)


def round_trip(docs: DataFrame, rank_lines: str, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """Adds a struct of a text's ``ids`` and the ``bytes`` decoded from them, both made in one pass."""

    def start():
        encode, decode = _encoder(rank_lines), _decoder(rank_lines)

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "bytes"])

        return both

    result = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("bytes", T.BinaryType())])
    return with_computed(docs, [text_col], start, result, name)


def document_token_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Per document: its token count, a digest of its ids, and a digest of the bytes decoded from them.

    Comparing the last with a digest of the text shows that the encoding loses nothing.
    """
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return round_trip(id_and_text(read_corpus(spark, data_dir, "documents")), ranks).select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
