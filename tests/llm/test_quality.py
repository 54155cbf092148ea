"""Quality measurements against a brute force, policies, and ablations."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from sendwatch.llm import quality


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(map(text.count, "#*$%&|<>"))
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated), echoes


def test_measurements(spark, tiny, odd_documents):
    extra = [(i, t) for i, t in enumerate(["a b c d e " * 3, "a b c d e f a b c d e", "# $ <b>\n\x85x y\n#\n#", "a a a a a a"])]
    frames = [odd_documents, spark.read.parquet(f"{tiny}/documents.parquet"), spark.createDataFrame(extra, "doc_id INT, text STRING")]
    for frame in frames:
        rows = quality.with_ledger(frame, name="text").collect()
        assert len(rows) == frame.count()
        for row in rows:
            assert tuple(row[-1])[1:] == measured(row["text"])


def test_verdicts(spark, tiny):
    for row in quality.document_quality(spark, tiny).collect():
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)


def test_most_labelled_documents_are_judged_right(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = rows.where("NOT base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_ablations_count_what_each_rule_rejects_alone(spark):
    policy = quality.Policy("test", ("few_words", "symbols"))
    ledger = spark.createDataFrame([(0,), (1,), (1,), (2,), (4,), (5,), (7,)], "failed BIGINT")
    rows = {r.rule: (r.failing, r.rejected_by_it_alone) for r in quality.ablations(ledger, policy).collect()}
    assert rows == {"few_words": (4, 2), "symbols": (3, 1)}


def test_no_python_in_the_plan(spark, tiny):
    plan = quality.document_quality(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
