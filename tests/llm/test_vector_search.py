"""Exact top-k search against brute force, with ties and unusable vectors."""

from __future__ import annotations

import numpy as np

from carelake.llm import vector_search
from carelake.llm.vector_search import BoxTree, top_matches


def brute(rows, k=5):
    usable = [(i, np.floor(256 * np.array(v, float))) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for q, a in usable:
        if q % 10 == 0:
            scores = sorted((-int(a @ b), i) for i, b in usable if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.2).astype("float32").tolist()) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(1, None), (None, rows[0][1]), (2010, [float("nan")] * 8), (2020, [float("inf")] + [0.0] * 7), (2030, [None] + [0.0] * 7)]
    rows = [r for r in rows if r != (1, None)] + [(3001, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    for size in (4096, 60):
        monkeypatch.setattr(vector_search, "SHARD_ROWS", size)
        got = top_matches(vectors, lambda i: i % 10 == 0).collect()
        assert sorted(map(tuple, got)) == brute(rows)
    assert top_matches(vectors.limit(0), lambda i: i % 10 == 0).count() == 0
    assert [tuple(r) for r in top_matches(vectors.filter("vec_id < 2"), lambda i: i == 0).select("rank", "vec_id").collect()] == [(1, 1)]


def test_tree_boxes_hold_their_points():
    points = np.floor(np.random.default_rng(2).normal(size=(3000, 5)) * 100)
    tree = BoxTree(np.arange(3000), points)
    for (first, last), low, high in zip(tree.spans, tree.low, tree.high):
        assert (tree.points[first:last].min(axis=0) == low).all() and (tree.points[first:last].max(axis=0) == high).all()
    assert (points[tree.ids] == tree.points).all()


def test_query_blocks_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    points = np.random.default_rng(3).normal(size=(400, 4)).tolist()
    found = top_matches(spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>"), lambda i: i % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
