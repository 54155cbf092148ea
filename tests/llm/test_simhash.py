"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from sendwatch.llm import simhash


def by_definition(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id per id, from all pairs within two bits."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


@pytest.mark.parametrize("text", ["", "One", "one TWO", "a b c", "É É é A", "a\x0bb\x85c d\x1ce f", "w " * 900, None])
def test_fingerprint(text):
    assert simhash.fingerprint(text or "") % 2**64 == by_definition(text)


def test_links_of_close_fingerprints(spark):
    pick = random.Random(8)
    centres = [pick.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4))) for c in centres for _ in range(15)}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp BIGINT")).collect()
    assert {tuple(r) for r in found} == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_documents(spark, tiny, odd_documents, no_documents):
    real = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    for frame in (real, odd_documents.where("doc_id <> 3")):
        texts = {r.doc_id: r.text for r in frame.collect()}
        prints = {i: by_definition(t) for i, t in texts.items()}
        expected = groups(prints)
        rows = simhash.near_duplicates(frame).collect()
        assert len(rows) == frame.count()
        for row in rows:
            assert row.fingerprint == f"{prints[row.doc_id]:016x}"
            assert row.component_id == expected[row.doc_id]
    assert simhash.near_duplicates(odd_documents).where("doc_id IS NULL AND component_id IS NULL").count() == 1
    assert simhash.near_duplicates(no_documents).count() == 0


def test_pairs_are_verified_inside_the_join(spark):
    frame = spark.range(100).select(F.xxhash64("id").alias("fp"))
    plan = simhash.links(frame)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
