"""Overlaps between places against a check of all pairs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from towerlake.operators.overlaps import open_elsewhere

T0 = dt.datetime(2024, 1, 2, 23, 50)


@pytest.mark.parametrize("slice_seconds", [7, 60, 10_000])
def test_sweep_equals_all_pairs(spark, slice_seconds):
    draw = random.Random(slice_seconds)

    def moment(second):
        return T0 + dt.timedelta(seconds=second)

    rows = []
    for _ in range(700):
        at, length = draw.randint(0, 900), draw.choice([None, -3, 0, 1, 4, 9, 60, 400])
        rows.append((draw.choice([1, 1, 1, 2, 3]), draw.choice("nsew"), moment(at),
                     None if length is None else moment(at + length)))
    rows += rows[:40]
    want = sorted((k, s, str(e)) for i, (k, p, s, e) in enumerate(rows)
                  if any(k == l and p != q and t <= s and f is not None and f > s
                         for l, q, t, f in rows))
    table = spark.createDataFrame(rows, "k int, place string, s timestamp, e timestamp")
    got = open_elsewhere(table, "k", "place", "s", "e", slice_seconds).collect()
    assert sorted((r.k, r.s, str(r.e)) for r in got) == want


def test_slices_of_one_key_are_shared_among_tasks(spark):
    calls = spark.range(4000).select(
        F.lit(1).alias("k"), F.when(F.col("id") % 2 == 0, "n").otherwise("s").alias("place"),
        F.timestamp_seconds(F.col("id") * 60).alias("s"),
        F.timestamp_seconds(F.col("id") * 60 + 90).alias("e"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = open_elsewhere(calls.repartition("k"), "k", "place", "s", "e")
        shares = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert sum(r["count"] for r in shares) == 3999
    assert max(r["count"] for r in shares) < 2000
