"""Enriching calls with subscriber and tower attributes (the silver layer)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions import call_date, is_uuid

SILVER_COLUMNS = ["call_id", "subscribers_id", "subscriber_name", "plan_type", "call_start",
                  "call_end", "duration_sec", "call_type", "tower_id", "tower_location",
                  "tower_region", "call_date"]


def calls_on_day(calls: DataFrame, run_date: str) -> DataFrame:
    """Calls whose ``call_start`` falls on the UTC day ``run_date``.

    Written as a half-open timestamp range so that it prunes Parquet row
    groups on ``call_start`` statistics (and partitions, where the table is
    partitioned by ``call_date``).
    """
    start = F.lit(run_date).cast("date").cast("timestamp")
    end = F.date_add(F.lit(run_date).cast("date"), 1).cast("timestamp")
    return calls.where((F.col("call_start") >= start) & (F.col("call_start") < end))


def uuid_calls(calls: DataFrame) -> DataFrame:
    """Calls with a UUID call id, lower-cased; other ids belong to the rejects."""
    return (calls.where(is_uuid("call_id"))
            .withColumn("call_id", F.lower("call_id")))


def silver_rejects(calls: DataFrame) -> DataFrame:
    return (calls.where(~is_uuid("call_id"))
            .select("partition_id", "msg_offset", "call_id",
                    F.lit("bad_call_id").alias("reject_reason")))


def enrich_calls(calls: DataFrame, subscribers: DataFrame, towers: DataFrame,
                 subscriber_cols: tuple[str, str] = ("name", "plan_type"),
                 tower_cols: tuple[str, str] = ("location", "region")) -> DataFrame:
    """Inner-join calls to one image per subscriber and per tower.

    Calls of unknown subscribers or towers disappear; the region is the
    tower's.  Neither side is hinted: the towers side is small, so adaptive
    execution turns that join into a broadcast once its measured size is
    under the broadcast threshold, and the subscriber join stays a
    sort-merge join whose hot keys adaptive skew handling splits.
    """
    subs = subscribers.select(F.col("subscriber_id").alias("subscribers_id"),
                              F.col(subscriber_cols[0]).alias("subscriber_name"),
                              F.col(subscriber_cols[1]).alias("plan_type"))
    tws = towers.select("tower_id", F.col(tower_cols[0]).alias("tower_location"),
                        F.col(tower_cols[1]).alias("tower_region"))
    joined = calls.join(subs, "subscribers_id", "inner").join(tws, "tower_id", "inner")
    return joined.select(*[c if c != "call_date" else call_date("call_start").alias("call_date")
                           for c in SILVER_COLUMNS])


def silver_calls(calls: DataFrame, subscribers: DataFrame, towers: DataFrame,
                 run_date: str | None = None) -> DataFrame:
    """Silver rows of one day (or of every day with ``run_date=None``)."""
    if run_date is None:
        day_calls = calls.where(F.col("call_start").isNotNull())
    else:
        day_calls = calls_on_day(calls, run_date)
    return enrich_calls(uuid_calls(day_calls), subscribers, towers)
