"""Runs of repeated word sequences in texts: finding them all, and cutting each down to one copy.

A run is a stretch of words that repeats with some smallest period and cannot be extended on either
side. Every run holds a Lyndon word of its period's length, the longest one that starts at its
place, either under the order of the words or under the reverse order. So the runs follow from two
Lyndon arrays:

1. Grouping of suffixes, the first phase of Baier's suffix sorting, gives the longest Lyndon word at
   every place while it sorts; no suffix array is needed.
2. Each such word is a candidate root. Common extensions to both sides, looked up in tables of
   equal blocks, show how far its period reaches.

Words that are too rare in their stretch to be part of a wanted run are set aside first. That drops
most natural text and loses nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwatch.llm.frames import with_computed

LEAST_LENGTH = 6
LEAST_REPEATS = 4
PRUNING_ROUNDS = 6

RUNS = T.StructType(
    [
        T.StructField("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))),
        T.StructField("collapsed", T.StringType()),
    ]
)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word starting at each place.

    Suffixes are grouped by the Lyndon word known to start them, lowest group first. The highest group
    not yet handled is final. Each of its members belongs behind the nearest earlier suffix of a lower
    group, whose word grows by the group's word and which moves up behind its old group.
    """
    n = len(symbols)
    sorted_places = np.argsort(symbols, kind="stable")
    ordered = symbols[sorted_places]
    starts = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], np.arange(n), 0))
    place, group = np.empty(n, np.int64), np.empty(n, np.int64)
    place[sorted_places], group[sorted_places] = np.arange(n), starts
    sizes = np.bincount(starts, minlength=n + 1).tolist()
    suffixes, place, group = sorted_places.tolist(), place.tolist(), group.tolist()
    lengths, before = [1] * n, [-1] * n

    end = n
    while end:
        start = group[suffixes[end - 1]]
        grown: dict[int, int] = {}
        for suffix in sorted(suffixes[start:end]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= start:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                grown[lower] = grown.get(lower, 0) + 1
        word = lengths[suffixes[end - 1]]
        end = start
        by_times: dict[int, list[int]] = {}
        for suffix, times in grown.items():
            lengths[suffix] += times * word
            by_times.setdefault(times, []).append(suffix)
        # A word followed by more copies ranks higher, so those move up first and stay on top.
        for times in sorted(by_times, reverse=True):
            moved = by_times[times]
            for suffix in moved:
                old = group[suffix]
                sizes[old] -= 1
                here, last = place[suffix], old + sizes[old]
                other = suffixes[last]
                suffixes[here], suffixes[last] = other, suffix
                place[other], place[suffix] = here, last
            tops = [group[suffix] + sizes[group[suffix]] for suffix in moved]
            for suffix, top in zip(moved, tops):
                group[suffix] = top
                sizes[top] += 1
    return np.array(lengths, np.int64)


class Extensions:
    """How far two places of a sequence agree, forwards or backwards.

    For every power of two up to ``longest``, equal blocks of that length have equal names.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self.names = [np.unique(symbols, return_inverse=True)[1]]
        while 2 << (len(self.names) - 1) <= longest:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            pairs = last[:-half] * (last.max() + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def _extend(self, a: np.ndarray, b: np.ndarray, forwards: bool) -> np.ndarray:
        reached = np.zeros(len(a), np.int64)
        # Twice per level: blocks of the top level may fit more than once.
        for level in sorted([*range(len(self.names))] * 2, reverse=True):
            names, block = self.names[level], 1 << level
            at = (a + reached, b + reached) if forwards else (a - reached - block + 1, b - reached - block + 1)
            inside = (np.minimum(*at) >= 0) & (np.maximum(*at) < len(names))
            same = inside & (names[np.where(inside, at[0], 0)] == names[np.where(inside, at[1], 0)])
            reached += same * block
        return reached

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._extend(a, b, True)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreement of the stretches that end just before the two places."""
        return self._extend(a - 1, b - 1, False)


def find_runs(symbols: np.ndarray, longest: int, least_length: int, least_repeats: int) -> np.ndarray:
    """Rows of start, length and period of all runs with at least these lengths and repeats.

    ``longest`` bounds the length of any stretch that occurs twice.
    """
    if len(symbols) < 2:
        return np.empty((0, 3), np.int64)
    extensions = Extensions(symbols, longest)
    found = []
    for order in (symbols, -symbols):
        period = lyndon_lengths(order)
        start = np.arange(len(symbols))
        root = start + period < len(symbols)
        start, period = start[root], period[root]
        after, before = extensions.after(start, start + period), extensions.before(start, start + period)
        length = before + period + after
        wanted = length >= np.maximum(least_length, least_repeats * period)
        found.append(np.stack([start - before, length, period], axis=1)[wanted])
    return np.unique(np.concatenate(found), axis=0)


def frequent_stretches(owner: np.ndarray, words: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Places of words that may lie in a wanted run.

    A run holds each of its words at least ``least_repeats`` times. Rarer words therefore split the
    texts into stretches, in which other words become rare, and so on. Stretches shorter than
    ``least_length`` hold no run. Stopping early only leaves more places.
    """
    places, stretch = np.arange(len(words)), owner
    for _ in range(PRUNING_ROUNDS):
        if not len(places):
            break
        _, number, count = np.unique(stretch * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        kept = count[number] >= least_repeats
        rest, old = places[kept], stretch[kept]
        new = np.cumsum(np.r_[True, (np.diff(rest) > 1) | (np.diff(old) != 0)][: len(rest)]) - 1
        long_enough = np.bincount(new)[new] >= least_length if len(new) else np.empty(0, bool)
        settled = len(rest) == len(places) and long_enough.all()
        places, stretch = rest[long_enough], new[long_enough]
        if settled:
            break
    return places


def runs_of_texts(owner: np.ndarray, words: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Runs within texts laid end to end; ``owner`` numbers the text of each word."""
    places = frequent_stretches(owner, words, least_length, least_repeats)
    if not len(places):
        return np.empty((0, 3), np.int64)
    # Stretches are joined with separators that occur once, which no run can contain.
    new = np.r_[False, (np.diff(places) > 1) | (np.diff(owner[places]) != 0)]
    index = np.arange(len(places)) + np.cumsum(new)
    symbols = np.empty(index[-1] + 1, np.int64)
    origin = np.zeros(index[-1] + 1, np.int64)
    symbols[:] = words.max() + 1 + np.arange(len(symbols))
    symbols[index], origin[index] = words[places], places
    stretch = np.bincount(np.cumsum(new)).max()
    runs = find_runs(symbols, int(stretch), least_length, least_repeats)
    runs[:, 0] = origin[runs[:, 0]]
    return runs


def _analyse(texts: pa.Array, least_length: int, least_repeats: int) -> pa.Array:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    if len(words):
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = runs_of_texts(owner, numbers, least_length, least_repeats)
    else:
        runs = np.empty((0, 3), np.int64)

    # Every word of a run after its first period repeats an earlier one.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.r_[0, np.cumsum(kept)][first]
    left = pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)))
    collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())

    text = owner[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
    columns = [pa.array(c) for c in (runs[:, 0] - first[text], runs[:, 1], runs[:, 2])]
    rows = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([listed, collapsed], ["runs", "collapsed"])


def with_runs(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "periodic",
    least_length: int = LEAST_LENGTH,
    least_repeats: int = LEAST_REPEATS,
) -> DataFrame:
    """Adds struct column ``name`` with all ``runs`` of a text and the ``collapsed`` text.

    Words are stretches without ASCII white space. ``runs`` lists start (word number from 0), length and
    period in words, by start and then period: every run of at least ``least_length`` words and
    ``least_repeats`` (2 or more) times its period. In ``collapsed``, each run is cut to its first period and words are joined by
    one space. A null, empty or blank text has no runs and collapses to the empty text. All rows and
    columns are kept; repeated rows give repeated results.
    """

    def start():
        return lambda texts: _analyse(texts, least_length, least_repeats)

    return with_computed(docs, [text_col], start, RUNS, name)


def best_run(runs: Column) -> Column:
    """The run that repeats most often for its period; the first of equals, null if there is none."""
    none = F.lit(None).cast(RUNS["runs"].dataType.elementType)

    def better(best: Column, run: Column) -> Column:
        beats = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | beats, run).otherwise(best)

    return F.aggregate(runs, none, better)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the most repetitive one, and digests of all runs and of the
    collapsed text, which show whether two versions of a corpus repeat themselves alike."""
    found = with_runs(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).select("doc_id", "periodic.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best_run(F.col("runs")).alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    return described.select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
