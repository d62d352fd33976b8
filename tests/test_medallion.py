"""Silver and gold on a hand-computed example, and gold's invariants."""

import datetime as dt

from pyspark.sql import functions as F

from towerlake.operators.enrich import silver_calls
from towerlake.operators.metrics import gold_hourly
from towerlake.plans import views

CALL_SCHEMA = ("call_id string, subscribers_id int, call_start timestamp, call_end timestamp, "
               "duration_sec int, call_type string, tower_id int")


def ts(h, m, s, day=2):
    return dt.datetime(2024, 1, day, h, m, s)


def test_hand_computed_gold(spark):
    ids = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(1, 8)]
    calls = spark.createDataFrame([
        (ids[0], 1, ts(10, 0, 0), ts(10, 1, 0), 60, "voice", 1),
        (ids[1], 1, ts(10, 30, 0), ts(10, 30, 10), 10, "sms", 1),
        (ids[2], 2, ts(10, 59, 59), ts(11, 3, 19), 200, "data", 1),
        (ids[3], 2, ts(11, 0, 0), ts(11, 0, 30), 30, "video", 1),
        (ids[4], 9, ts(10, 10, 0), ts(10, 10, 5), 5, "voice", 1),
        (ids[5], 1, ts(10, 10, 0), ts(10, 10, 5), 5, "voice", 9),
        (ids[6], 1, ts(23, 59, 59, day=1), ts(0, 1, 59), 120, "voice", 1),
    ], CALL_SCHEMA)
    subs = spark.createDataFrame([(1, "A", "Prepaid"), (2, "B", "Postpaid")],
                                 "subscriber_id int, name string, plan_type string")
    towers = spark.createDataFrame([(1, "Cairo Area 1", "Cairo")],
                                   "tower_id int, location string, region string")
    gold = gold_hourly(silver_calls(calls, subs, towers, "2024-01-02"))
    got = sorted(tuple(r) for r in gold.collect())
    assert got == [
        ("Cairo", 1, ts(10, 0, 0), 3, 90.0, 200, 10, 2, 1, 0, 1),
        ("Cairo", 1, ts(11, 0, 0), 1, 30.0, 30, 30, 1, 0, 1, 0),
    ]


def test_gold_invariants(spark, sf001):
    silver = views.silver(spark, sf001, "2026-03-05")
    gold = gold_hourly(silver)
    totals = gold.agg(F.sum("total_calls")).first()[0]
    assert totals == silver.count()
    bad = gold.where((F.col("min_duration") > F.col("avg_duration"))
                     | (F.col("avg_duration") > F.col("max_duration"))
                     | (F.col("unique_subscribers") > F.col("total_calls"))
                     | (F.col("voice_calls") + F.col("video_calls") + F.col("sms_calls")
                        > F.col("total_calls")))
    assert bad.count() == 0
