"""Removing changelog events that neither current nor later point-in-time reads need.

From a given moment on all events stay.  Of a key's earlier ones the last image stays,
and the last delete if it comes after that image.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from towerlake.operators import cdc
from towerlake.operators.state import EVENT_ORDER
from towerlake.plans import daily
from towerlake.session import shared_dir, use_utc
from towerlake.storage import Layout, replace_partitions

CHANGELOGS = {"subscriber_changes": cdc.SUBSCRIBERS, "tower_changes": cdc.TOWERS,
              "bill_changes": cdc.BILLS}


def changelog_events(spark: SparkSession, layout: Layout) -> DataFrame:
    """Images and deletes of all source tables in common columns."""
    place = ["partition_id", "msg_offset", "ts_ms", "batch_id"]
    images = [spark.read.parquet(layout.path(name)).select(
        F.lit(table.topic).alias("topic"), F.col(table.key).alias("source_id"),
        F.lit(False).alias("is_delete"), *place) for name, table in CHANGELOGS.items()]
    deletes = spark.read.parquet(layout.path("change_deletes")).select(
        "topic", F.col("key_id").alias("source_id"), F.lit(True).alias("is_delete"), *place)
    return reduce(DataFrame.unionByName, [*images, deletes])


def superseded(events: DataFrame, keep_from: str) -> DataFrame:
    """The events before ``keep_from`` that no read from that moment on needs."""
    order = F.struct(*EVENT_ORDER)
    early = events.where(F.col("ts_ms") < F.lit(keep_from).cast("timestamp"))
    last = early.groupBy("topic", "source_id").agg(
        F.max(F.when(~F.col("is_delete"), order)).alias("image"),
        F.max(F.when(F.col("is_delete"), order)).alias("deleted")).checkpoint()
    stays = F.when(F.col("is_delete"), (order == F.col("deleted")) & (order > F.col("image"))
                   ).otherwise(order == F.col("image"))
    return (early.join(last, ["topic", "source_id"]).where(~F.coalesce(stays, F.lit(False)))
            .select("topic", "is_delete", "partition_id", "msg_offset", "batch_id"))


def finish_compaction(spark: SparkSession, layout: Layout) -> None:
    """Put the rows that a compaction set aside in place of the batches they come from.

    The copy is emptied at last.  Until then a failure loses nothing: this runs again
    at the start of the next compaction.
    """
    for name in [*CHANGELOGS, "change_deletes"]:
        copy = f"{layout.path('compaction')}/{name}"
        schema = spark.read.parquet(layout.path(name)).schema
        listed = layout.read(spark, f"compaction/{name}/batches", StructType([schema["batch_id"]]))
        batches = [r[0] for r in listed.collect()]
        if batches:
            rows = spark.read.schema(schema).parquet(f"{copy}/rows")
            replace_partitions(rows.hint("rebalance", "batch_id"), layout.path(name), "batch_id",
                               batches)
            for part in ("batches", "rows"):
                empty = listed.schema if part == "batches" else schema
                spark.createDataFrame([], empty).write.mode("overwrite").parquet(f"{copy}/{part}")


def compact(spark: SparkSession, layout: Layout, keep_from: str) -> int:
    """Remove superseded events from the stored changelogs; returns how many.

    Only batches that hold such events are written again; ones that land meanwhile
    are not touched.
    """
    use_utc(spark)
    shared_dir(spark)
    finish_compaction(spark, layout)
    gone = superseded(changelog_events(spark, layout), keep_from).checkpoint()
    for name, table in [*CHANGELOGS.items(), ("change_deletes", None)]:
        removed = gone.where("is_delete" if table is None else
                             ~F.col("is_delete") & (F.col("topic") == table.topic))
        batches = removed.select("batch_id").distinct()
        touched = [r[0] for r in batches.collect()]
        if not touched:
            continue
        keys = ["partition_id", "msg_offset", *(["topic"] if table is None else [])]
        stored = spark.read.parquet(layout.path(name))
        copy = f"{layout.path('compaction')}/{name}"
        (stored.where(F.col("batch_id").isin(touched)).join(removed, keys, "left_anti")
         .select(*stored.columns).write.mode("overwrite").parquet(f"{copy}/rows"))
        # Listed last: the copy is complete then.
        (spark.createDataFrame([(b,) for b in touched], stored.select("batch_id").schema)
         .write.mode("overwrite").parquet(f"{copy}/batches"))
    finish_compaction(spark, layout)
    return gone.count()


def compact_changelogs(spark: SparkSession, tables: str,
                       keep_from: str = "2026-03-05 00:00:00") -> DataFrame:
    """Fill the changelogs from the dumps, compact them and return the events that stay."""
    layout = daily.new_layout(spark, "compaction")
    daily.ingest_dumps(spark, tables, layout, calls=False)
    compact(spark, layout, keep_from)
    return changelog_events(spark, layout).select(
        F.substring_index("topic", ".", -1).alias("source_table"), "partition_id", "msg_offset",
        "source_id", "is_delete", "ts_ms")
