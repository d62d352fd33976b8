"""Recovering quarantined calls whose numbers arrived as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import cdr
from towerlake.operators.enrich import enrich_calls, uuid_calls
from towerlake.operators.metrics import GOLD_COLUMNS, GOLD_KEY, gold_hourly
from towerlake.plans import daily
from towerlake.plans.erasure import build_all_days
from towerlake.session import shared_dir, use_utc
from towerlake.storage import BRONZE_SCHEMA, Layout, replace_partitions

QUARANTINE = (
    "partition_id int, msg_offset long, payload string, reject_reason string, "
    "broker_ts timestamp, batch_id long")


def repair_calls(spark: SparkSession, layout: Layout) -> list[dt.date]:
    """Feed repairable calls back into bronze and rebuild their days; returns those.

    The calls repaired from micro-batch ``b`` have bronze partitions of their own, with
    batch id ``-1 - b``.  They leave the quarantine last: a run that fails before is
    completed by the next, which writes the same partitions again.
    """
    use_utc(spark)
    shared_dir(spark)
    rejects = layout.read(spark, "quarantine_calls", QUARANTINE)
    repaired = cdr.repair_numbers(rejects).checkpoint()
    batches = [r[0] for r in repaired.select("batch_id").distinct().collect()]
    if not batches:
        return []
    calls = repaired.withColumns({"batch_id": -1 - F.col("batch_id"),
                                  "land_date": F.to_date("broker_ts"),
                                  "call_date": F.to_date("call_start")})
    (calls.select(*[f.name for f in BRONZE_SCHEMA.fields]).hint("rebalance", *daily.BRONZE_PARTITIONS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*daily.BRONZE_PARTITIONS).parquet(layout.path("bronze")))
    days = sorted(r[0] for r in calls.where("call_date is not null")
                  .select("call_date").distinct().collect())
    daily.rebuild_days(spark, layout, days)
    left = (rejects.where(F.col("batch_id").isin(batches))
            .join(repaired, ["partition_id", "msg_offset", "batch_id"], "left_anti")
            .select(*rejects.columns).checkpoint())
    replace_partitions(left, layout.path("quarantine_calls"), "batch_id", batches)
    return days


def repaired_hours(spark: SparkSession, layout: Layout) -> DataFrame:
    """Stored gold rows that hold repaired calls, with their number."""
    repaired = (spark.read.schema(BRONZE_SCHEMA).parquet(layout.path("bronze"))
                .where("batch_id < 0 and call_start is not null"))
    counts = (gold_hourly(enrich_calls(uuid_calls(repaired), *daily.dimensions_at(spark, layout, None)))
              .select(*GOLD_KEY, F.col("total_calls").alias("repaired_calls")))
    return (spark.read.parquet(layout.path("gold")).join(counts, GOLD_KEY)
            .select(*GOLD_COLUMNS, "repaired_calls"))


def repair_rejected_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Fill all layers, repair the quarantined calls and return the gold rows they changed."""
    layout = daily.new_layout(spark, "repair")
    daily.ingest_dumps(spark, tables, layout)
    build_all_days(spark, layout)
    repair_calls(spark, layout)
    return repaired_hours(spark, layout)
