"""Word-wise tokenisation: exact token ids of whole texts, with each distinct word encoded once.

Tokenizers that split text before merging never merge across an isolated space or line break. A
text can therefore be cut there, each piece encoded on its own, and the ids joined. Natural text
repeats its words, so most pieces come from a dictionary and the tokenizer sees only new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

CUT = "\x1f"
CACHED_CHARS = 48
# How byte-level BPE splits a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How tokenizers with word ends do, after lower-casing; what matches nowhere is dropped.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Texts with longer runs of white space exceed what the rank encoder's pattern search can hold.
LONG_SPACE = re.compile(r"\s{50000}")


def pieces_of(text: str) -> list[str]:
    """The text cut before every space and line break; the pieces joined give the text again."""
    if CUT in text:
        return [text]
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").split(CUT)


def _stands_alone(piece: str) -> bool:
    """Whether the cuts around the piece touch no other white space, so it can be encoded alone."""
    if not piece:
        return True
    return not piece[-1].isspace() and not (piece[0] in " \n" and piece[1].isspace())


# Finds every piece that does not stand alone, in pieces with a zero character behind each.
TOUCHES_SPACE = re.compile(r"\s\0|[ \n]\s")


def _all_stand_alone(pieces: Iterable[str]) -> bool:
    """Whether ``_stands_alone`` holds for all pieces; most need only one search through them together."""
    return not TOUCHES_SPACE.search("\0".join(pieces) + "\0") or all(map(_stands_alone, pieces))


def _join_white_space(pieces: list[str]) -> list[str]:
    """Pieces whose borders lie inside a run of white space are put together again."""
    groups: list[list[str]] = []
    before = "x"
    for piece in pieces:
        if not groups or before.isspace() or len(piece) < 2 or piece[1].isspace():
            groups.append([piece]) if not groups else groups[-1].append(piece)
        else:
            groups.append([piece])
        before = piece[-1:] or before
    return ["".join(g) for g in groups]


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    ``encode_all`` maps a list of strings to their id lists. Up to ``capacity`` distinct words are
    remembered per worker process; the dictionary is emptied when it is full, so memory is bounded.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[list[int]]], capacity: int = 1_300_000):
        self.encode_all = encode_all
        self.capacity = capacity
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.encode_many([text])[0]

    def encode_many(self, texts: list[str], group_chars: int = 500_000) -> list[bytes]:
        """The packed ids of each text; texts are handled in groups of about ``group_chars``."""
        packed: list[bytes] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= group_chars:
                packed += self._encode_group(group)
                group, size = [], 0
        return packed + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        cut = [pieces_of(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        alone = _all_stand_alone(new)
        if not alone:
            cut = [p if all(map(_stands_alone, new.intersection(p))) else _join_white_space(p) for p in cut]
            new = set().union(*cut).difference(self.known)
        words = list(new)
        fresh = {w: array("I", ids).tobytes() for w, ids in zip(words, self.encode_all(words))} if words else {}
        if len(self.known) + len(fresh) > self.capacity:
            fresh.update((w, self.known[w]) for w in set().union(*cut).intersection(self.known))
            self.known.clear()
        self.known.update(fresh)
        packed = [b"".join(map(self.known.__getitem__, p)) for p in cut]
        if not alone or max(map(len, words), default=0) > CACHED_CHARS:
            for word in words:
                if len(word) > CACHED_CHARS or not _stands_alone(word):
                    del self.known[word]
        return packed


@lru_cache(maxsize=8)
def library_tokenizer(definition: str, special_as_text: bool):
    """The tokenizers library's own encoder, single-threaded, for the JSON text of a definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


@lru_cache(maxsize=4)
def rank_encoding(definition: str):
    """A tokenizer definition as a rank encoding, which gives the same ids several times faster.

    None unless the tokenizer is plain byte-level BPE whose ids follow the order of its merges.
    """
    parsed = json.loads(definition)
    model, split = parsed["model"], parsed["pre_tokenizer"] or {}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unusual = [parsed["normalizer"], parsed["post_processor"], model.get("end_of_word_suffix"), model.get("dropout")]
    if any(unusual) or any(split.get(k) != v for k, v in plain.items()):
        return None
    import tiktoken

    as_byte = token_bytes()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    order = [model["vocab"][m] for m in merges]
    if len(ranks) != 256 + len(merges) or order != sorted(order) or order[0] != 256:
        return None
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def length_encoder(definition: str) -> Callable[[list[str]], list[int]]:
    """A function from a batch of texts to their token counts, special tokens recognised."""
    encoding = rank_encoding(definition)
    library = library_tokenizer(definition, special_as_text=False)

    def lengths(texts: list[str]) -> list[int]:
        if encoding is None or any(len(t) >= 50_000 and LONG_SPACE.search(t) for t in texts):
            return [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        return list(map(len, encoding.encode_batch(texts, num_threads=1, allowed_special="all", disallowed_special=())))

    return lengths


class RankEncoder:
    """Token ids of whole texts by a rank encoding, with the interface of ``WordEncoder``."""

    def __init__(self, definition: str):
        self.encoding = rank_encoding(definition)
        self.library = library_tokenizer(definition, special_as_text=True)

    def encode(self, text: str) -> bytes:
        if len(text) >= 50_000 and LONG_SPACE.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return self.encoding.encode_to_numpy(text, disallowed_special=()).tobytes()

    def encode_many(self, texts: list[str]) -> list[bytes]:
        return list(map(self.encode, texts))


# Western European letters. Each takes one or two bytes, and their small and capital forms differ in the last.
SMALL, CAPITAL = "a-zß-öø-þ", "A-ZÀ-ÖØ-Þ"
# A word of such letters and the punctuation behind it, if any; the apostrophe may belong to either.
WORD_AND_MARKS = re.compile(rf"[ \n]?([{SMALL}{CAPITAL}]+)([!-&(-/:-@\[-`{{-~]*)")
# The last letter of a word, as a capital. The sharp s has none of two bytes and takes a letter that is not used.
LAST_LETTER = {c: c.upper() for c in map(chr, [*range(97, 123), *range(224, 247), *range(248, 255)])} | {"ß": "ÿ"}
AS_LAST = LAST_LETTER | {c: c for c in LAST_LETTER.values() if c != "ÿ"}


def token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class LetterWords:
    """Ids of words of letters in any case, many words in one call.

    The vocabulary marks tokens that end a word. Here a capital last letter does, so that a run
    of words needs no separators and every token that ends in one closes a word.
    """

    def __init__(self, vocabulary: dict[str, int], word_end: str):
        import tiktoken

        as_byte = token_bytes()
        last = {small.encode()[-1]: capital.encode()[-1] for small, capital in LAST_LETTER.items()}
        inner = {b for small in LAST_LETTER for b in small.encode()}
        ranks, closing = {}, []
        for token, number in vocabulary.items():
            body = [as_byte.get(c, -1) for c in token.removesuffix(word_end)]
            if not body or not inner.issuperset(body):
                continue
            if token.endswith(word_end):
                if body[-1] not in last:
                    continue
                body[-1] = last[body[-1]]
                closing.append(number)
            ranks[bytes(body)] = number
        pattern = f"[{SMALL}]*[{CAPITAL}ÿ]"
        self.encoding = tiktoken.Encoding("letters", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[closing] = True

    def encode_all(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word."""
        ids = self.encoding.encode_to_numpy("".join([w[:-1].lower() + AS_LAST[w[-1]] for w in words]))
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        packed = ids.astype("<u4").tobytes()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


def _folded(strings: list[str], encode_all: Callable[[list[str]], Iterable[list[int]]], letters: LetterWords) -> list[bytes]:
    """The packed ids of strings: letters in bulk, the punctuation behind them and all other strings by ``encode_all``.

    For tokenizers that lower-case texts, drop white space and never join letters and punctuation.
    """
    found = [(m[1], m[2]) if m else ("", s) for s, m in zip(strings, map(WORD_AND_MARKS.fullmatch, strings))]
    others = list({rest for _, rest in found if rest})
    known = {"": b""} | {s: array("I", ids).tobytes() for s, ids in zip(others, encode_all(others))}
    words = iter(letters.encode_all([word for word, _ in found if word]))
    return [next(words) + known[rest] if word else known[rest] for word, rest in found]


@lru_cache(maxsize=4)
def library_encoder(definition: str) -> WordEncoder | RankEncoder:
    """An encoder over a tokenizer definition (the JSON text of the tokenizers library).

    Strings that spell special tokens are ordinary text. No special token is added.
    """
    if rank_encoding(definition) is not None:
        return RankEncoder(definition)
    tokenizer = library_tokenizer(definition, special_as_text=True)

    def encode_all(strings: list[str]) -> Iterable[list[int]]:
        return (e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False))

    if _ignores_case_and_space(definition):
        model = json.loads(definition)["model"]
        letters = LetterWords(model["vocab"], model["end_of_word_suffix"])
        return WordEncoder(lambda strings: _folded(strings, encode_all, letters))
    return WordEncoder(encode_all)


def _ignores_case_and_space(definition: str) -> bool:
    """Whether a tokenizer lower-cases texts and keeps only what matches its split pattern: letters
    or punctuation, never both in one token and never white space."""
    parsed = json.loads(definition)
    steps = (parsed["normalizer"] or {}).get("normalizers", [])
    splits = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])
    patterns = [s["pattern"].get("Regex") for s in splits if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
    return bool(any(s["type"] == "Lowercase" for s in steps) and WORD_SPLIT in patterns and parsed["model"]["end_of_word_suffix"])


def ids_array(packed: list[bytes]) -> pa.Array:
    """An Arrow ``list<int32>`` column over packed ids, without a Python object per id."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
    values = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
