"""Centroid clustering against plain loops over Python integers."""

import hashlib
import math
import random

import pytest

from towerlake.llm import centroids
from towerlake.llm.corpus import share_package

SCHEMA = "vec_id long, embedding array<float>, cluster string, label int"


def _plain(rows, count, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((r for r in kept if r[0] is not None),
                   key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in named[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))
                for _, v in kept]
    for _ in range(rounds):
        members = [[] for _ in places]
        for (_, v), (_, k) in zip(kept, assign()):
            members[k].append(v)
        places = [[sum(c) // len(m) for c in zip(*m)] if m else old
                  for m, old in zip(members, places)]
    final = assign()
    sums = [sum(d for d, k in final if k == number) for number in range(len(places))]
    return [(i, k, d, sums[k], sum(sums),
             hashlib.sha256(",".join(map(str, places[k])).encode()).hexdigest())
            for (i, _), (d, k) in zip(kept, final)]


@pytest.mark.parametrize("count", [1, 5, 500])
def test_clusters_equal_plain_loops(spark, count):
    share_package(spark)
    draw = random.Random(count)
    # Small multiples of 1/8 make ties between centroids and repeated vectors common.
    rows = [(i, [draw.randint(-4, 4) / 8 for _ in range(3)]) for i in range(150)]
    rows += rows[:5] + [(None, [0.1, 0.2, 0.3]), (900, None), (901, []), (902, [1.0, 2.0]),
                        (903, [1.0, None, 2.0]), (904, [1.0, math.nan, 2.0]),
                        (905, [math.inf, 1.0, 2.0]), (906, [-0.001, 7.7, -90.5])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    got = centroids.cluster_vectors(table, count, rounds=3, dimensions=3).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_plain(rows, count, 3, 3), key=str)


def test_huge_components_count_as_the_limit(spark):
    share_package(spark)
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table, 1, rounds=1, dimensions=2).collect()
    assert [row.distance for row in got] == [centroids.LIMIT ** 2] * 2


def test_no_vectors(spark):
    share_package(spark)
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    bad = spark.createDataFrame([(1, [1.0], "x", 1)], SCHEMA)
    assert centroids.cluster_vectors(bad).columns == centroids.ASSIGNED.names
