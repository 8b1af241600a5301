"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from carelake.operators.graph import connected_components


def plain_components(edges):
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return sorted((x, root(x)) for x in parent)


def test_random_graphs_long_chains_and_no_edges(spark):
    draw = random.Random(8)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)]
    edges += [(x, x + 1) for x in range(1000, 1130)] + [(2000, x) for x in range(2001, 2300)]
    edges = [(a, b) for a, b in edges if a != b]
    draw.shuffle(edges)
    frame = spark.createDataFrame(edges + [(5000, 5000), (None, 1)], "a long, b long")
    assert sorted(map(tuple, connected_components(frame, "a", "b").collect())) == plain_components(edges)
    assert connected_components(frame.limit(0), "a", "b").count() == 0
