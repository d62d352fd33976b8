"""Facts joined to the version of their key that was valid at their time."""

import datetime as dt
import random

from towerlake.operators.state import join_valid_version

START = dt.datetime(2024, 1, 1)


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def _joined(spark, facts, versions):
    facts = spark.createDataFrame([(n, k, None if s is None else _at(s)) for n, k, s in facts],
                                  "n int, who int, at timestamp")
    history = spark.createDataFrame(
        [(k, v, _at(a), None if b is None else _at(b)) for k, v, a, b in versions],
        "k int, version int, valid_from timestamp, valid_to timestamp")
    found = join_valid_version(facts, history, "who", "k", "at")
    assert found.columns == ["n", "who", "at", "version", "valid_from", "valid_to"]
    return sorted((r.n, r.version) for r in found.collect())


def _expected(facts, versions):
    return sorted((n, v) for n, k, s in facts for key, v, a, b in versions
                  if k is not None and s is not None and k == key and a <= s and (b is None or s < b))


def test_same_as_comparing_each_fact_with_each_version(spark):
    rng = random.Random(5)
    versions = []
    for key in range(6):
        times = sorted(rng.choices(range(-200, 2000), k=30))     # some versions last no time at all
        for i, (start, end) in enumerate(zip(times, times[1:] + [None])):
            if rng.random() < 0.8:                               # gaps after deletes
                versions.append((key, 100 * key + i, start, end))
    facts = [(n, rng.randrange(8), rng.randrange(-300, 2500)) for n in range(1000)]
    facts += [(n, k, s) for n, (k, _, s, _) in enumerate(versions, 1000)]     # right at a start
    facts += [(5000, None, 7), (5001, 1, None), (5002, 1, 50), (5002, 1, 50)]
    assert _joined(spark, facts, versions) == _expected(facts, versions)


def test_key_with_many_versions_and_many_facts(spark):
    versions = [(7, i, 10 * i, 10 * i + 10) for i in range(10_000)]
    facts = [(n, 7, n) for n in range(0, 100_000, 3)]
    assert _joined(spark, facts, versions) == [(n, n // 10) for n in range(0, 100_000, 3)]


def test_empty_tables(spark):
    assert _joined(spark, [], [(1, 1, 0, None)]) == []
    assert _joined(spark, [(1, 1, 0)], []) == []
