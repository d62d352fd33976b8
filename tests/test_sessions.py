"""Bucketed sessionization and consecutive pairs equal one window per key,
checked against plain Python on random calls with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from towerlake.operators.sessions import consecutive_pairs, sessionize

T0 = dt.datetime(2024, 1, 1, 22, 0, 0)
GAP = 30 * 60


def random_calls(seed=3, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rng.random() < 0.4 else rng.randint(1, 12)   # key 7 is hot
        start = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        dur = rng.choice([0, 5, 60, 600, 3000, 7200])          # some cross buckets and midnight
        end = None if rng.random() < 0.05 else start + dt.timedelta(seconds=dur)
        rows.append((key, f"id{i:04d}", start, end, rng.randint(1, 6)))
    rows += [rows[0], rows[1]]                                  # repeated calls
    return rows


def brute_sessions(rows):
    out = {}
    by_key = {}
    for k, cid, s, e, tw in rows:
        end = s if e is None or e < s else e
        by_key.setdefault(k, []).append((s, end))
    for k, calls in by_key.items():
        calls.sort(key=lambda c: c[0])
        cur_start, cur_end = None, None
        for s, end in calls:
            if cur_start is None or (s - cur_end).total_seconds() > GAP:
                cur_start, cur_end = s, end
            else:
                cur_end = max(cur_end, end)
            out[(k, s, end)] = cur_start
    return out


def test_sessionize_matches_single_pass(spark):
    rows = random_calls()
    df = spark.createDataFrame(rows, "k int, call_id string, s timestamp, e timestamp, tower int")
    end = F.when(F.col("e").isNull() | (F.col("e") < F.col("s")), F.col("s")).otherwise(F.col("e"))
    got = sessionize(df, "k", "s", end, GAP, bucket_seconds=3600)
    expected = brute_sessions(rows)
    got_rows = got.select("k", "s", "_end", "session_start").collect()
    assert len(got_rows) == len(rows)
    for r in got_rows:
        assert expected[(r["k"], r["s"], r["_end"])] == r["session_start"]


def test_consecutive_pairs_match_single_pass(spark):
    rows = random_calls(seed=11)
    df = spark.createDataFrame(rows, "k int, call_id string, s timestamp, e timestamp, tower int")
    got = consecutive_pairs(df, "k", order=["s", "call_id", "tower"], carry=["call_id", "tower"],
                            bucket_ts="s", bucket_seconds=3600)
    by_key = {}
    for k, cid, s, e, tw in rows:
        by_key.setdefault(k, []).append((s, cid, tw))
    expected = []
    for k, calls in by_key.items():
        calls.sort()
        expected += [(k, a[1], a[2], b[1], b[2]) for a, b in zip(calls, calls[1:])]
    actual = [(r["k"], r["a_call_id"], r["a_tower"], r["b_call_id"], r["b_tower"])
              for r in got.collect()]
    assert sorted(actual) == sorted(expected)


def test_session_summaries_match_single_pass(spark):
    from towerlake.operators.sessions import session_summaries

    rows = random_calls(seed=21)
    df = spark.createDataFrame(rows, "k int, call_id string, s timestamp, e timestamp, tower int")
    end = F.when(F.col("e").isNull() | (F.col("e") < F.col("s")), F.col("s")).otherwise(F.col("e"))
    got = session_summaries(df.withColumn("secs", F.lit(2)), "k", "s", end, GAP,
                            seconds="secs", item="tower", bucket_seconds=3600)
    starts = brute_sessions(rows)
    expected = {}
    for k, cid, s, e, tw in rows:
        call_end = s if e is None or e < s else e
        key = (k, starts[(k, s, call_end)])
        agg = expected.setdefault(key, [call_end, 0, 0, set()])
        agg[0] = max(agg[0], call_end)
        agg[1] += 1
        agg[2] += 2
        agg[3].add(tw)
    actual = {(r["k"], r["session_start"]): [r["session_end"], r["calls"], r["total"], r["items"]]
              for r in got.collect()}
    assert actual == {k: [v[0], v[1], v[2], len(v[3])] for k, v in expected.items()}
