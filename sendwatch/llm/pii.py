"""Personal data in texts: exact patterns, and a character-level tagger that finds what they miss.

The tagger is a bidirectional LSTM with CRF transitions, written and trained in numpy. It reads every
character of every text in overlapping windows, so texts of any length are read whole in bounded
memory. Where windows overlap, each character takes its label from the window in which it lies
deeper; runs of one label over the whole text are then its spans.

Spans of the patterns always stay. A span of the tagger is added if it overlaps none of them and
passes the same checks as they do (Luhn sum, address parts, number of digits), so it adds unusual
spellings, not lookalikes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import id_and_text, read_corpus, with_computed

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 256
MARGIN = 24
BLOCK_WINDOWS = 1024
Span = tuple[int, int, str]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_ip(text: str) -> bool:
    parts = re.findall(r"[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def is_phone(text: str) -> bool:
    return 10 <= len(digits_of(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a local part before it and a domain behind it, without overlaps."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` of the exact patterns, by start and then in the order of kinds."""
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if is_ip(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if is_phone(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


MARKS = "@.+-()[]:/"


def _alphabet() -> np.ndarray:
    """The tagger's alphabet: letters, digits and white space by class, telling marks on their own."""
    codes = np.full(256, 1, "u1")
    for i in range(256):
        c = chr(i)
        if "0" <= c <= "9":
            codes[i] = 2
        elif c.isalpha():
            codes[i] = 3 + c.isupper()
        elif c.isspace():
            codes[i] = 5 + (c != " ")
        elif c in MARKS:
            codes[i] = 7 + MARKS.index(c)
    return codes


ALPHABET = _alphabet()
N_CODES = 7 + len(MARKS)
N_TAGS = len(KINDS) + 1


def codes_of(text: str) -> np.ndarray:
    """One code per character; characters beyond Latin-1 (and question marks) read as letters."""
    return ALPHABET[np.frombuffer(text.encode("latin-1", "replace").replace(b"?", b"a"), "u1")]


@dataclass
class Tagger:
    """Weights of the network. Gates are in the order input, forget, output, candidate."""

    inputs: list[np.ndarray]  # per direction: codes x 4 hidden
    recurrent: list[np.ndarray]  # per direction: hidden x 4 hidden
    outputs: list[np.ndarray]  # per direction: hidden x tags
    bias: np.ndarray
    transitions: np.ndarray  # from tag x to tag

    @classmethod
    def fresh(cls, hidden: int, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: draw.normal(0, scale, shape).astype("f4")
        gates = np.repeat(np.array([0, 1, 0, 0], "f4"), hidden)
        return cls(
            [normal(0.3, N_CODES, 4 * hidden) + gates for _ in range(2)],
            [normal(0.3, hidden, 4 * hidden) for _ in range(2)],
            [normal(0.3, hidden, N_TAGS) for _ in range(2)],
            np.zeros(N_TAGS, "f4"),
            np.zeros((N_TAGS, N_TAGS), "f4"),
        )

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, *self.outputs, self.bias, self.transitions]

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores for windows of codes (time x windows), as tags x time x windows.

        Every gate is a row of all windows, and the input is a one-hot code below the hidden state,
        so a step is one product and a few passes over whole rows.
        """
        n, m = codes.shape
        scores = np.repeat(self.bias, n * m).reshape(N_TAGS, -1)
        classes = np.arange(N_CODES, dtype="u1")[:, None]
        for way in (0, 1):
            hidden = len(self.recurrent[way])
            # Gates are tanh of half their input, plus one, halved; the halves of h go to the weights.
            half = np.repeat(np.array([0.5, 0.5, 0.5, 1], "f4"), hidden)
            weights = np.ascontiguousarray((np.vstack([0.5 * self.recurrent[way], self.inputs[way]]) * half).T)
            state = np.zeros((hidden + N_CODES, m), "f4")
            h, one_hot = state[:hidden], state[hidden:]
            c, z = np.zeros((hidden, m), "f4"), np.empty((4 * hidden, m), "f4")
            inward, forget, outward, candidate = z.reshape(4, hidden, m)
            said = np.empty((hidden, n, m), "f4")
            for t in range(n) if way == 0 else range(n - 1, -1, -1):
                np.equal(codes[t], classes, out=one_hot)
                np.matmul(weights, state, out=z)
                np.tanh(z, out=z)
                z[: 3 * hidden] += 1
                c *= forget
                candidate *= inward
                c += candidate
                c *= 0.5
                np.tanh(c, out=h)
                h *= outward
                said[:, t] = h
            scores += (0.5 * self.outputs[way].T) @ said.reshape(hidden, -1)
        return scores.reshape(N_TAGS, n, m)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (time x windows).

        Windows for which ``_may_hold_data`` rules out any data need no search.
        """
        scores = self.emissions(codes)
        tags = np.zeros(codes.shape, "u1")
        search = np.flatnonzero(self._may_hold_data(scores))
        if len(search):
            tags[:, search] = self._viterbi(scores[:, :, search])
        return tags

    def _may_hold_data(self, scores: np.ndarray) -> np.ndarray:
        """Whether the best path of a window can leave the tag "no data" at all.

        A run of other tags wins at most ``lead`` at each character and pays for coming and going.
        If all that a window's characters could win is less than the cheapest run costs, the path
        that never leaves is the best one.
        """
        stay, among = self.transitions[0, 0], self.transitions[1:, 1:].max()
        enter, leave = self.transitions[0, 1:].max(), self.transitions[1:, 0].max()
        lead = scores[1:].max(axis=0) - scores[0] + (among - stay)
        cheapest = min(among + stay - enter - leave, among - enter, among - leave)
        return (np.maximum(lead, 0).sum(axis=0) >= cheapest) | (lead.sum(axis=0) >= among - stay)

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Best tags (time x windows) for scores of tags x time x windows."""
        best = np.empty_like(scores)
        best[:, 0] = scores[:, 0]
        for t in range(1, scores.shape[1]):
            best[:, t] = (best[:, t - 1, None] + self.transitions[:, :, None]).max(axis=0) + scores[:, t]
        tags = np.empty(scores.shape[1:], "i8")
        tags[-1] = best[:, -1].argmax(axis=0)
        for t in range(len(tags) - 2, -1, -1):
            tags[t] = (best[:, t] + self.transitions[:, tags[t + 1]]).argmax(axis=0)
        return tags


def tag_text(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """A tag for every character of each text, from overlapping windows."""
    step = WINDOW - 2 * MARGIN
    windows, counts = [], []
    for text in texts:
        codes = codes_of(text)
        n = max(1, -(-(len(codes) - 2 * MARGIN) // step))
        padded = np.zeros(n * step + 2 * MARGIN, "u1")
        padded[: len(codes)] = codes
        windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step])
        counts.append(n)
    every = np.concatenate(windows) if windows else np.empty((0, WINDOW), "u1")
    blocks = range(0, len(every), BLOCK_WINDOWS)
    tags = [tagger.decode(np.ascontiguousarray(every[i : i + BLOCK_WINDOWS].T)).T for i in blocks]
    tags = np.concatenate(tags) if tags else every
    found, first = [], 0
    for text, n in zip(texts, counts):
        own = tags[first : first + n]
        deepest = [own[0, :MARGIN], own[:, MARGIN : WINDOW - MARGIN].ravel(), own[-1, WINDOW - MARGIN :]]
        found.append(np.concatenate(deepest)[: len(text)])
        first += n
    return found


CHECKS = {
    "email": lambda t: re.search(r"\w\s?@\s?\w[^@]*\.\s?\w+$", t) is not None,
    "ip": is_ip,
    "card": is_card,
    "phone": lambda t: is_phone(t) and not t.isdigit(),
}


def tagged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """Runs of one tag that begin and end with a whole word and pass their kind's check."""
    if not tags.any():
        return []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    spans = []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        if not tags[start]:
            continue
        kind = KINDS[tags[start] - 1]
        if kind == "email":
            start -= len(before := text[max(0, start - 64) : start]) - len(before.rstrip(LOCAL))
            end += len(after := text[end : end + 64]) - len(after.lstrip(LOCAL))
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if text[start:end].startswith("(") and ")" not in text[start:end]:
            start += 1
        whole = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        if start < end and whole and CHECKS[kind](text[start:end]):
            spans.append((start, end, kind))
    return spans


def find_spans(tagger: Tagger, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text: the pattern spans, and all spans including those that the tagger adds."""
    for text, tags in zip(texts, tag_text(tagger, texts)):
        base = pattern_spans(text)
        added = [s for s in tagged_spans(text, tags) if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
        yield base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def with_personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text", name: str = "personal_data") -> DataFrame:
    """Adds a struct column with two arrays of spans: ``base`` (exact patterns) and ``spans`` (all).

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``. Null and empty texts have
    none. Rows are judged one by one, and other columns pass through.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
    result = T.StructType([T.StructField("base", T.ArrayType(span)), T.StructField("spans", T.ArrayType(span))])
    arrow_span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    arrow = pa.struct([("base", pa.list_(arrow_span)), ("spans", pa.list_(arrow_span))])

    def start():
        def find(texts: pa.Array) -> pa.Array:
            named = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in spans]
            found = find_spans(tagger, [t or "" for t in texts.to_pylist()])
            return pa.array([{"base": named(base), "spans": named(spans)} for base, spans in found], arrow)

        return find

    return with_computed(docs, [text_col], start, result, name)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def with_redacted(docs: DataFrame, tagger: Tagger, text_col: str = "text", name: str = "redacted") -> DataFrame:
    """Adds the text without its personal data; a null text stays null."""

    def start():
        def clean(texts: pa.Array) -> pa.Array:
            given = texts.to_pylist()
            found = find_spans(tagger, [t or "" for t in given])
            return pa.array([None if t is None else redact(t, spans) for t, (_, spans) in zip(given, found)], pa.string())

        return clean

    return with_computed(docs, [text_col], start, T.StringType(), name)


def background(docs: DataFrame, text_col: str = "text", samples: int = 1000, chars: int = 96) -> list[str]:
    """At most ``samples`` short pieces of texts, to learn what surrounds personal data.

    Texts are dealt into ``samples`` groups by checksum, and each group gives its first. So the same
    corpus gives the same pieces however it is stored, and only those ever reach the driver.
    """
    text, checksum = F.col(text_col), F.xxhash64(text_col)
    place = F.pmod(checksum, F.greatest(F.length(text) - chars, F.lit(1)).cast("long")).cast("int") + 1
    piece = F.struct(checksum.alias("checksum"), F.substring(text, place, F.lit(chars)).alias("piece"))
    groups = docs.where(F.length(text) > 0).groupBy(F.pmod(checksum, F.lit(samples)).alias("number")).agg(F.min(piece).alias("first"))
    return [r.piece for r in groups.select("number", "first.piece").orderBy("number").collect()]


def learned_tagger(docs: DataFrame, text_col: str = "text") -> Tagger:
    """A tagger trained on a bounded sample of the documents' own text."""
    from sendwatch.llm.pii_training import labelled_examples, train

    return train(labelled_examples(background(docs, text_col)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: numbers of personal data by kind, a digest of the pattern spans, and all spans."""
    docs = id_and_text(read_corpus(spark, data_dir, "documents"))
    found = with_personal_data(docs, learned_tagger(docs)).select("doc_id", "personal_data.*")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(written("base").cast("binary"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
