"""Runs against a brute-force search over all stretches; Lyndon words against their definition."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from sendwatch.llm.periodic_runs import find_runs, lyndon_lengths, run_report, with_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def period_of(stretch) -> int:
    return next(q for q in range(1, len(stretch) + 1) if all(a == b for a, b in zip(stretch, stretch[q:])))


def runs_by_definition(words, least_length, least_repeats) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(least_length, least_repeats * q) and period_of(words[start : start + length]) == q:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    pick = random.Random(1)
    for _ in range(400):
        letters = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randint(1, 24))]
        expected = []
        for i in range(len(letters)):
            words = [letters[i:j] for j in range(i + 1, len(letters) + 1)]
            expected.append(max(len(w) for w in words if all(w < w[k:] for k in range(1, len(w)))))
        assert lyndon_lengths(np.array(letters)).tolist() == expected


@pytest.mark.parametrize(("least_length", "least_repeats"), [(2, 2), (6, 4)])
def test_all_runs_are_found(least_length, least_repeats):
    pick = random.Random(2)
    for _ in range(500):
        letters = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randint(2, 12))] * pick.choice([1, 1, 3, 5])
        expected = runs_by_definition(letters, least_length, least_repeats)
        found = find_runs(np.array(letters), len(letters), least_length, least_repeats)
        assert sorted(map(tuple, found.tolist()), key=lambda r: (r[0], r[2])) == expected


def report_by_definition(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = runs_by_definition(words, 6, 4)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
    milli = 1000 * best[1] // best[2] if runs else None
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    return (len(runs), *best, milli, sha256(lines.encode()).hexdigest(), sha256(collapsed.encode()).hexdigest())


def test_report_of_texts_with_repeated_passages(spark):
    pick = random.Random(4)
    rows = []
    for doc_id in range(300):
        parts = []
        for _ in range(pick.randint(0, 6)):
            passage = [pick.choice(["a", "b", "c.", "é", "\x1c", "\x85"]) for _ in range(pick.randint(1, 5))]
            parts += passage * pick.choice([1, 1, 2, 4, 5, 7])
        rows.append((doc_id, pick.choice([" ", "\n ", "\x0b"]).join(parts) + pick.choice(["", " ", "\t"])))
    found = {r.doc_id: tuple(r)[1:] for r in run_report(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert found == {doc_id: report_by_definition(text) for doc_id, text in rows}


def test_odd_rows(odd_documents, no_documents):
    found = with_runs(odd_documents, name="found")
    assert found.columns == [*odd_documents.columns, "found"]
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        words = WORD.findall(row.text or "")
        assert [tuple(r) for r in row.found.runs] == ([(0, 20_000, 1)] if len(words) == 20_000 else runs_by_definition(words, 6, 4))
    assert with_runs(no_documents).collect() == []


def test_reports_of_whole_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in run_report(docs).collect()}
    short = {r.doc_id: r.text for r in docs.collect() if len(r.text or "") < 4000}
    assert len(short) > 100
    assert {i: found[i] for i in short} == {i: report_by_definition(t) for i, t in short.items()}
