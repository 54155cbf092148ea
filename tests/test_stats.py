"""Exact per-key medians on a skewed key, with a coarse sketch so the narrow band is used."""

from __future__ import annotations

import math
import random

from sendwatch.operators.stats import exact_lower_median


def test_lower_median_on_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up delays: one key holds most rows, with many ties; small keys and a single row too.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(20_000)]
    rows += [("warm", rng.random() * 10) for _ in range(301)]
    rows += [("one", 42.0), ("two", 1.0), ("two", 2.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(16)
    got = {r.k: r.median for r in exact_lower_median(df, "k", "v", accuracy=50).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        want[key] = values[math.ceil(len(values) / 2) - 1]
    assert got == want


def test_median_shared_by_most_rows(spark):
    rows = [("a", 5.0)] * 900 + [("a", float(i)) for i in range(5)] + [("b", 1.0), ("b", 2.0), ("b", 2.0)]
    got = exact_lower_median(spark.createDataFrame(rows, "k string, v double"), "k", "v", accuracy=10)
    assert {r.k: r.median for r in got.collect()} == {"a": 5.0, "b": 2.0}
