"""Models: the classifier learns a planted signal; segments and forecasts
behave on constructed data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from towerlake.operators.features import BILLING_COLUMNS, USAGE_COLUMNS
from towerlake.plans import models


def feature_rows(n=400, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        risky = rng.random() < 0.4
        base = {c: rng.random() for c in USAGE_COLUMNS + BILLING_COLUMNS}
        base["unpaid_bills"] = rng.randint(3, 6) if risky else rng.randint(0, 1)
        base["unpaid_amount"] = base["unpaid_bills"] * 100.0
        rows.append((i, "Prepaid" if i % 2 else "Postpaid", float(rng.randint(30, 900)),
                     "suspended" if risky else "active", *[float(base[c]) for c in
                                                           USAGE_COLUMNS + BILLING_COLUMNS]))
    cols = ["subscriber_id", "plan_type", "tenure_days", "status"] + USAGE_COLUMNS + BILLING_COLUMNS
    return rows, cols


def test_classifier_learns_planted_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows, cols = feature_rows()
    df = spark.createDataFrame(rows, cols).withColumn(
        "label", F.when(F.col("status") == "active", 0.0).otherwise(1.0))
    train, test = df.randomSplit([0.8, 0.2], seed=1)
    model, _ = models.train_status_model(train)
    scored = model.transform(models._log1p(test, models.SKEWED))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_segments_cover_every_subscriber(spark):
    rows, cols = feature_rows(n=200)
    df = spark.createDataFrame(rows, cols)
    seg = models.segment_subscribers(df, k=4)
    got = seg.select("subscriber_id", "segment").collect()
    assert len(got) == 200 and {r["segment"] for r in got} <= {0, 1, 2, 3}


def test_forecast_repeats_a_stable_daily_pattern(spark):
    rows = []
    for day in range(10):
        for hour in (8, 9, 17):
            rows.append(("R", 1, dt.datetime(2024, 1, 1 + day, hour), hour))
    gold = spark.createDataFrame(rows, "tower_region string, tower_id int, call_hour timestamp, "
                                       "total_calls int")
    got = {r["forecast_hour"]: r["forecast_calls"] for r in models.forecast_next_day(gold).collect()}
    assert got == {dt.datetime(2024, 1, 11, h): float(h) for h in (8, 9, 17)}
