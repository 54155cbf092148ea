"""Tree search against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sendwatch.llm import vector_search


def brute_force(ids, vectors, query, k, but):
    scores = vectors @ query
    order = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != but)
    return [(-s, i) for s, i in order[:k]]


@pytest.mark.parametrize("spread", [0, 2, 100])
def test_tree(spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-100, 100, (20, 12))
    vectors = centres[draw.integers(0, 20, 3000)] + draw.integers(-spread, spread + 1, (3000, 12))
    ids = draw.permutation(3000)
    tree = vector_search.MTree(ids, vectors)
    for i in range(60):
        assert tree.search(vectors[i], 5, but=int(ids[i])) == brute_force(ids, vectors, vectors[i], 5, ids[i])


def test_bounds_avoid_most_products():
    draw = np.random.default_rng(1)
    vectors = np.repeat(draw.integers(-1000, 1000, (200, 8)), 20, axis=0) + draw.integers(-3, 4, (4000, 8))
    vectors = (vectors * (3000 / np.sqrt((vectors**2).sum(axis=1)))[:, None]).astype("i8")
    tree = vector_search.MTree(np.arange(4000), vectors)
    seen = 0

    class Counted(np.ndarray):
        def __matmul__(self, other):
            nonlocal seen
            seen += len(self) if self.ndim == 2 else 1
            return np.asarray(self) @ np.asarray(other)

    tree.vectors = vectors.view(Counted)
    for query in vectors[::100]:
        tree.search(query, 5)
    assert seen < 0.5 * 40 * 4000


def test_frames(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-5, 6, (400, 4))
    vectors[200:330] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (None, [1, 2, 3, 4], "x")]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>, score STRING")
    found = vector_search.top_k(frame.where("vec_id % 20 = 0"), frame, 5).collect()
    for query in range(0, 400, 20):
        mine = sorted((r["rank"], r.score, r.vec_id) for r in found if r.query_id == query)
        assert [(s, i) for _, s, i in mine] == brute_force(np.arange(400), vectors, vectors[query], 5, query)
    assert len(found) == 100
    assert vector_search.top_k(frame.where("false"), frame).count() == 0
    assert vector_search.top_k(frame, frame.where("false")).count() == 0
    assert vector_search.top_k(frame.where("vec_id = 0"), frame.where("vec_id < 3")).count() == 2


def test_unusable_embeddings_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (50, None), (1, [None, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    scaled = {r.vec_id: r.v for r in frame.select("vec_id", vector_search.scaled(frame.embedding).alias("v")).collect()}
    assert scaled == {0: [128, -1], 50: None, 1: None, 2: None, 3: None, 4: [256, 0]}


def test_repeated_rows_take_one_place(spark):
    vectors = np.array([[9, 0], [8, 0], [7, 0], [6, 0], [5, 0], [4, 0], [3, 0]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:3] * 8 + [(1, [99, 0])], "vec_id BIGINT, vector ARRAY<BIGINT>")
    found = vector_search.top_k(frame.where("vec_id = 6"), frame, 5).orderBy("rank").collect()
    assert [(r.score, r.vec_id) for r in found] == brute_force(np.arange(7), vectors, vectors[6], 5, 6)


def test_nearest_embeddings(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids = np.array([r.vec_id for r in usable])
    vectors = np.floor(np.array([r.embedding for r in usable], "f8") * 256).astype("i8")
    expected = {
        (i, rank): (vec_id, score)
        for i, query in zip(ids.tolist(), vectors)
        if i % 50 == 0
        for rank, (score, vec_id) in enumerate(brute_force(ids, vectors, query, 5, i), 1)
    }
    found = vector_search.nearest_embeddings(spark, tiny).collect()
    assert len(found) == len(expected) > 0
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected
