"""Stored reports that follow the daily job, and the account of its layers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions import is_uuid
from towerlake.plans import daily
from towerlake.plans.capacity import flag_traffic_spikes
from towerlake.plans.views import DEFAULT_RUN_DATE
from towerlake.storage import BRONZE_SCHEMA, Layout

DAY = dt.timedelta(days=1)
REPORT_KEY = ["call_date", "tower_region"]


def region_report(gold: DataFrame, alerts: DataFrame) -> DataFrame:
    """Traffic, busiest hour and number of alerts per day and tower region."""
    hours = gold.groupBy(*REPORT_KEY, "call_hour").agg(
        *[F.sum(c).alias(c) for c in ("total_calls", "voice_calls", "video_calls", "sms_calls")])
    # The most calls first, then the earliest hour.
    busiest = F.struct(F.col("total_calls"), (-F.unix_seconds("call_hour")).alias("early"))
    traffic = hours.groupBy(*REPORT_KEY).agg(
        *[F.sum(c).alias(c) for c in ("total_calls", "voice_calls", "video_calls", "sms_calls")],
        F.max_by("call_hour", busiest).alias("busy_hour"),
        F.max("total_calls").alias("busy_hour_calls"))
    towers = gold.groupBy(*REPORT_KEY).agg(F.count_distinct("tower_id").alias("active_towers"))
    flagged = alerts.groupBy(*REPORT_KEY).agg(F.count("*").alias("alerts"))
    same = [(traffic[c].eqNullSafe(towers[c])) for c in REPORT_KEY]
    joined = traffic.join(towers, same).drop(*[towers[c] for c in REPORT_KEY])
    return (joined.join(flagged, [joined[c].eqNullSafe(flagged[c]) for c in REPORT_KEY], "left")
            .select(*[joined[c] for c in REPORT_KEY], "total_calls", "voice_calls", "video_calls",
                    "sms_calls", "active_towers", "busy_hour", "busy_hour_calls",
                    F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))


def refresh_reports(spark: SparkSession, layout: Layout, rebuilt: list[dt.date]) -> list[dt.date]:
    """Bring the stored alerts and the region report up to date after days were rebuilt.

    An alert compares an hour with the 24 hours before it, so the day after a
    rebuilt one is refreshed too.  Returns the refreshed days.
    """
    if not rebuilt:
        return []
    gold = spark.read.parquet(layout.path("gold"))
    stored = {r[0] for r in gold.select("call_date").distinct().collect()}
    days = sorted(set(rebuilt) | {d + DAY for d in rebuilt} & stored)
    read = [d.isoformat() for d in sorted(set(days) | {d - DAY for d in days})]
    spikes = (flag_traffic_spikes(gold.where(F.col("call_date").isin(read)))
              .withColumn("call_date", F.to_date("call_hour"))
              .where(F.col("call_date").isin([d.isoformat() for d in days])))
    daily.overwrite_days(spikes, layout.path("usage_alerts"), days, ["tower_id", "call_hour"])
    wanted = F.col("call_date").isin([d.isoformat() for d in days])
    alerts = spark.read.schema(spikes.schema).parquet(layout.path("usage_alerts"))
    daily.overwrite_days(region_report(gold.where(wanted), alerts.where(wanted)),
                         layout.path("region_report"), days, ["tower_region"])
    return days


def daily_region_report(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE,
                        first_run_date: str = daily.FIRST_RUN_DATE) -> DataFrame:
    """The stored region report after each daily run from ``first_run_date`` to ``run_date``."""
    layout = daily.new_layout(spark, "region-report")
    daily.ingest_dumps(spark, tables, layout)
    for day in daily.schedule(first_run_date, run_date):
        daily.run_day(spark, layout, day, then=lambda days: refresh_reports(spark, layout, days))
    report = spark.read.parquet(layout.path("region_report"))
    return report.select("call_date", *[c for c in report.columns if c != "call_date"])


class LayersDoNotAddUp(Exception):
    """Some day's bronze calls are neither in silver nor explained, or gold differs."""


def reconcile_layers(spark: SparkSession, layout: Layout) -> DataFrame:
    """Where the stored bronze calls of each day went.

    Counts the stored layers.  A call that silver lacks is put down to the first
    cause that holds: no start time, an id that is no UUID, an unknown subscriber,
    an unknown tower.
    """
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(layout.path("bronze"))
    subscribers, towers = daily.dimensions_at(spark, layout, None)
    known = (bronze.select("call_date", "call_start", "call_id", "subscribers_id", "tower_id")
             .join(subscribers.select(F.col("subscriber_id").alias("subscribers_id"),
                                      F.lit(True).alias("subscriber")), "subscribers_id", "left")
             .join(towers.select("tower_id", F.lit(True).alias("tower")), "tower_id", "left"))
    cause = (F.when(F.col("call_start").isNull(), "no_start")
             .when(~is_uuid("call_id"), "bad_call_id")
             .when(F.col("subscriber").isNull(), "unknown_subscriber")
             .when(F.col("tower").isNull(), "unknown_tower"))
    causes = ("no_start", "bad_call_id", "unknown_subscriber", "unknown_tower")
    counts = [known.withColumn("cause", cause).groupBy("call_date").agg(
        F.count("*").alias("bronze_calls"),
        *[F.count_if(F.col("cause") == c).alias(c) for c in causes])]
    counts.append(spark.read.parquet(layout.path("silver")).groupBy("call_date")
                  .agg(F.count("*").alias("silver_calls")))
    counts.append(spark.read.parquet(layout.path("gold")).groupBy("call_date")
                  .agg(F.sum("total_calls").alias("gold_calls")))
    columns = ["bronze_calls", "silver_calls", "gold_calls", *causes]
    rows = counts[0]
    for layer in counts[1:]:
        rows = rows.unionByName(layer, allowMissingColumns=True)
    return rows.groupBy("call_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def check_layers(account: DataFrame) -> None:
    """Raise if a day's counts do not add up."""
    explained = " + ".join(["silver_calls", "no_start", "bad_call_id", "unknown_subscriber",
                            "unknown_tower"])
    wrong = account.where(f"bronze_calls <> {explained} or gold_calls <> silver_calls")
    if days := wrong.orderBy("call_date").limit(10).collect():
        raise LayersDoNotAddUp("; ".join(str(row.asDict()) for row in days))


def layer_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Build every layer from all landed data and account for each bronze call."""
    layout, prefix = daily.new_layout(spark, "reconciliation"), f"run_{uuid.uuid4().hex[:8]}_"
    daily.ingest_dumps(spark, tables, layout)
    daily.create_layers(spark, layout, prefix)
    units = daily.pending_units(spark, layout).checkpoint()
    days = daily.copy_to_bronze(spark, layout, units)
    daily.rebuild_days(spark, layout, sorted(d for d in days if d is not None))
    daily.record_promoted(layout, units)
    account = reconcile_layers(spark, layout).checkpoint()
    for name in daily.LAYER_DDL:
        spark.sql(f"DROP TABLE {prefix}{name}")      # the names only; the layers stay stored
    check_layers(account)
    return account
