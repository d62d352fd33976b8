"""Concurrency peaks and over-capacity periods against a direct sweep."""

import datetime as dt
import random

from towerlake.operators.concurrency import over_capacity_periods, peak_concurrency

T0 = dt.datetime(2024, 1, 1, 23, 0, 0)


def calls(seed=1, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        tower = rng.choice([1, 2, 3])
        start = T0 + dt.timedelta(seconds=rng.randint(0, 6 * 3600))   # crosses midnight
        dur = rng.choice([0, 30, 300, 1800, 3600])
        end = None if rng.random() < 0.05 else start + dt.timedelta(seconds=dur)
        rows.append((tower, start, end))
    return rows


def active_at(rows, tower, t):
    return sum(1 for tw, s, e in rows if tw == tower and e is not None and e > s and s <= t < e)


def test_peak_matches_sweep(spark):
    rows = calls()
    df = spark.createDataFrame(rows, "tower_id int, call_start timestamp, call_end timestamp")
    got = {r["tower_id"]: r["peak_concurrent"] for r in
           peak_concurrency(df, ["tower_id"]).collect()}
    for tower in (1, 2, 3):
        instants = {s for tw, s, e in rows if tw == tower} | {e for tw, s, e in rows
                                                              if tw == tower and e}
        assert got[tower] == max(active_at(rows, tower, t) for t in instants)


def test_breaches_match_sweep(spark):
    rows = calls(seed=4, n=400)
    df = spark.createDataFrame(rows, "tower_id int, call_start timestamp, call_end timestamp")
    cap = spark.createDataFrame([(1, 6), (2, 7), (3, 5)], "tower_id int, capacity int")
    got = sorted((r["tower_id"], r["breach_start"], r["breach_end"], r["peak_concurrent"])
                 for r in over_capacity_periods(df, cap, "tower_id").collect())
    expected = []
    for tower, capacity in ((1, 6), (2, 7), (3, 5)):
        instants = sorted({s for tw, s, e in rows if tw == tower}
                          | {e for tw, s, e in rows if tw == tower and e})
        start, peak = None, 0
        for t in instants:
            a = active_at(rows, tower, t)
            if a > capacity and start is None:
                start, peak = t, a
            elif a > capacity:
                peak = max(peak, a)
            elif start is not None:
                expected.append((tower, start, t, peak))
                start = None
    assert got == sorted(expected) and got
