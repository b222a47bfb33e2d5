"""Connected components against union-find on one machine."""

from __future__ import annotations

import random

from courtline.operators.components import connected_components


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graphs_chains_and_odd_edges(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + list(zip(chain[:-1], chain[1:]))
    edges += edges[:5] + [(7, 7), (-3, 5)]
    found = connected_components(spark.createDataFrame([*edges, (None, 4), (4, None)], "a long, b long"))
    rows = found.collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == _components(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
