"""Dimension tables rebuilt from the changelogs: current state, state with
deletes applied, state as of a moment, and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import cdc
from towerlake.operators.state import latest_state, version_history
from towerlake.operators.upsert import current_rows, upsert_newest
from towerlake.plans import views
from towerlake.session import run_folder
from towerlake.sources import snapshots
from towerlake.sources.feeds import SUBSCRIBER_SNAPSHOT, read_table

SUBSCRIBER_ATTRIBUTES = ["subscriber_id", "name", "phone_number", "plan_type", "region",
                         "join_date", "status"]
TOWER_ATTRIBUTES = ["tower_id", "location", "capacity", "region"]


def current_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    return views.current_subscribers(spark, tables)


def current_towers(spark: SparkSession, tables: str) -> DataFrame:
    return views.current_towers(spark, tables)


def current_bills(spark: SparkSession, tables: str) -> DataFrame:
    return views.current_bills(spark, tables)


def live_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    return views.live_subscribers(spark, tables)


def subscribers_as_of(spark: SparkSession, tables: str,
                      as_of: str = "2026-03-05 12:00:00") -> DataFrame:
    """Subscriber dimension as it stood at ``as_of`` (UTC): changes with
    ``ts_ms`` strictly before it, deletes ignored."""
    return latest_state(views.changes(spark, tables, cdc.SUBSCRIBERS), "subscriber_id",
                        views.SUBSCRIBER_COLUMNS, as_of=as_of)


def subscriber_history(spark: SparkSession, tables: str) -> DataFrame:
    decoded = views.change_messages(spark, tables, ("change_feed",))
    return version_history(cdc.table_changes(decoded, cdc.SUBSCRIBERS),
                           cdc.table_deletes(decoded, cdc.SUBSCRIBERS),
                           "subscriber_id", SUBSCRIBER_ATTRIBUTES)


def tower_history(spark: SparkSession, tables: str) -> DataFrame:
    decoded = views.change_messages(spark, tables, ("tower_feed",))
    return version_history(cdc.table_changes(decoded, cdc.TOWERS),
                           cdc.table_deletes(decoded, cdc.TOWERS),
                           "tower_id", TOWER_ATTRIBUTES)


FIRST_SNAPSHOT = "2026-03-02 00:00:00"
SECOND_SNAPSHOT = "2026-03-09 00:00:00"


def snapshot_reads(spark: SparkSession, tables: str, snapshot_at: str = FIRST_SNAPSHOT
                   ) -> DataFrame:
    """One full read of the subscriber table as snapshot-read change rows."""
    snap = snapshots.snapshot_at(read_table(spark, tables, SUBSCRIBER_SNAPSHOT), snapshot_at)
    return snapshots.snapshot_reads(snap, snapshot_at)


def snapshot_diff(spark: SparkSession, tables: str, old_at: str = FIRST_SNAPSHOT,
                  new_at: str = SECOND_SNAPSHOT) -> DataFrame:
    """Create, update and delete events between two full reads of the subscriber table."""
    snaps = read_table(spark, tables, SUBSCRIBER_SNAPSHOT)
    return snapshots.snapshot_changes(snapshots.snapshot_at(snaps, old_at),
                                      snapshots.snapshot_at(snaps, new_at),
                                      "subscriber_id", new_at)


def subscriber_events(spark: SparkSession, tables: str) -> DataFrame:
    """Subscriber images and deletes as one event stream with arrival times."""
    decoded = views.change_messages(spark, tables, ("change_feed",))
    images = cdc.table_changes(decoded, cdc.SUBSCRIBERS).withColumn("deleted", F.lit(False))
    deletes = cdc.table_deletes(decoded, cdc.SUBSCRIBERS)
    tombstones = deletes.select(
        "subscriber_id",
        *[F.lit(None).cast(images.schema[c].dataType).alias(c)
          for c in ("name", "phone_number", "plan_type", "region", "join_date", "status", "op")],
        "ts_ms", "partition_id", "msg_offset", "broker_ts", F.lit(True).alias("deleted"))
    return images.unionByName(tombstones)


def merge_subscriber_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a stored subscriber dimension by upserting each day's landed
    changes (by arrival day, from the earliest), then return its live rows."""
    events = subscriber_events(spark, tables).withColumn("land_date", F.to_date("broker_ts"))
    events = events.checkpoint()
    days = sorted(r[0] for r in events.select("land_date").distinct().collect())
    path = run_folder(spark, "subscriber-dim")
    for day in days:
        increment = events.where(F.col("land_date") == F.lit(day)).drop("land_date", "broker_ts")
        upsert_newest(spark, path, increment, "subscriber_id")
    return current_rows(spark, path).select(*views.SUBSCRIBER_COLUMNS)
