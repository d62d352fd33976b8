"""Approximate reports stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from towerlake.plans import traffic, views


def test_quantile_rank_error(spark, sf001):
    silver = views.silver(spark, sf001, None)
    approx = traffic.approx_duration_quantiles(spark, sf001).collect()
    durations = {}
    for r in silver.select("call_date", "tower_id", "duration_sec").collect():
        durations.setdefault((r[0], r[1]), []).append(r[2])
    for row in approx:
        values = durations[(row["call_date"], row["tower_id"])]
        n = len(values)
        for q, col in ((0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")):
            v = row[col]
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_distinct_estimate_error(spark, sf001):
    silver = views.silver(spark, sf001, None)
    exact = {(r[0], r[1]): r[2] for r in silver.groupBy("call_date", "tower_id")
             .agg(F.count_distinct("subscribers_id")).collect()}
    for row in traffic.approx_unique_subscribers(spark, sf001).collect():
        e = exact[(row["call_date"], row["tower_id"])]
        allowed = 1 if e < 20 else math.ceil(0.05 * e)
        assert abs(row["approx_subscribers"] - e) <= allowed


def test_audit_sample_is_a_subset(spark, sf001):
    silver = views.silver(spark, sf001, None)
    sample = traffic.audit_sample(spark, sf001)
    pool = {tuple(r) for r in silver.collect()}
    assert all(tuple(r) in pool for r in sample.collect())
    n, k = silver.count(), sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
