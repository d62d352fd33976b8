"""Connected components and PageRank against direct computations."""

import random

import numpy as np

from towerlake.operators.graph import connected_components, pagerank


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(45)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(9)
    edges = {}
    for _ in range(80):
        a, b = rng.randint(0, 24), rng.randint(0, 24)
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 5)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()],
                               "src int, dst int, weight long")
    got = {row["node"]: row["rank"] for row in pagerank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-6 * r[idx[node]]
