"""Per-subscriber usage and billing features for customer analytics.

All features come from grouped aggregations (pre-aggregated map-side), so a
heavy subscriber costs one row, not a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of the UTC day, as (name, first hour, last hour + 1).
DAY_PARTS = (("night", 0, 6), ("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24))
# Call types with their own share feature; anything else counts as "other".
FEATURE_TYPES = ("voice", "sms", "data", "video")


def usage_features(silver: DataFrame) -> DataFrame:
    """Calls, seconds, time-of-day and call-type shares, and mobility per subscriber."""
    hour = F.hour("call_start")
    n = F.count(F.lit(1))
    aggs = [n.alias("calls"),
            F.sum("duration_sec").cast("double").alias("total_seconds"),
            F.count_distinct("tower_id").cast("double").alias("towers_used"),
            F.count_distinct("tower_region").cast("double").alias("regions_used"),
            F.count_distinct("call_date").cast("double").alias("active_days")]
    aggs += [(F.count_if((hour >= lo) & (hour < hi)) / n).alias(f"share_{name}")
             for name, lo, hi in DAY_PARTS]
    aggs += [(F.count_if(F.col("call_type") == t) / n).alias(f"share_{t}") for t in FEATURE_TYPES]
    out = silver.groupBy(F.col("subscribers_id").alias("subscriber_id")).agg(*aggs)
    return (out.withColumn("calls", F.col("calls").cast("double"))
            .withColumn("avg_duration", F.col("total_seconds") / F.col("calls"))
            .withColumn("calls_per_day", F.col("calls") / F.col("active_days")))


def billing_features(bills: DataFrame) -> DataFrame:
    """Billed and unpaid amounts and bill counts per subscriber."""
    unpaid = ~F.col("status").eqNullSafe(F.lit("paid"))
    return (bills.groupBy("subscriber_id")
            .agg(F.sum(F.col("amount").cast("double")).alias("billed_amount"),
                 F.sum(F.when(unpaid, F.col("amount").cast("double"))).alias("unpaid_amount"),
                 F.count(F.lit(1)).cast("double").alias("bills"),
                 F.count_if(unpaid).cast("double").alias("unpaid_bills")))


def subscriber_features(silver: DataFrame, bills: DataFrame) -> DataFrame:
    """Usage features of subscribers with calls, joined with their billing (0 if none)."""
    feats = usage_features(silver).join(billing_features(bills), "subscriber_id", "left")
    return feats.fillna(0.0, subset=["billed_amount", "unpaid_amount", "bills", "unpaid_bills"])


USAGE_COLUMNS = (["calls", "total_seconds", "avg_duration", "calls_per_day", "towers_used",
                  "regions_used"]
                 + [f"share_{name}" for name, _, _ in DAY_PARTS]
                 + [f"share_{t}" for t in FEATURE_TYPES])
BILLING_COLUMNS = ["billed_amount", "unpaid_amount", "bills", "unpaid_bills"]
