"""Erasing the names and phone numbers of deleted subscribers from the stored layers.

An image is erased when a delete of its subscriber follows it.  The changelog goes
first, so that a later rebuild of silver finds no erased name.  Only partitions that
still hold something to erase are written again, whole, which removes their old files.
What is left to do is asked of the stored tables each time: a run that failed is
completed by the next, and one with nothing to do writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import cdc
from towerlake.plans import daily
from towerlake.plans.views import SUBSCRIBER_COLUMNS
from towerlake.session import run_folder, shared_dir, use_utc
from towerlake.storage import Layout, replace_partitions

ERASED = "NULL"
"""The changelog's word for a missing value."""
PERSONAL_KEYS = "name|phone_number|email"
# A text value may end with the payload, where that was cut short.
PERSONAL_VALUE = (rf'(?s)"({PERSONAL_KEYS})"\s*:\s*'
                  r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?\z)|-?[0-9][0-9.eE+-]*)')
SUBSCRIBER_IN_TEXT = r'"subscriber_id"\s*:\s*"?(-?[0-9]+)'


def last_deletes(spark: SparkSession, layout: Layout) -> DataFrame:
    """``subscriber_id`` and the place of its last delete in event order (``deleted``)."""
    return (spark.read.parquet(layout.path("change_deletes"))
            .where(F.col("topic") == cdc.SUBSCRIBERS_TOPIC)
            .groupBy(F.col("key_id").alias("subscriber_id"))
            .agg(F.max(F.struct("ts_ms", "msg_offset")).alias("deleted")))


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _rewrite(rows: DataFrame, changed: Column, new: dict[str, Column], partition: str,
             write: Callable[[DataFrame, list], None]) -> list:
    """Set ``new`` values where ``changed`` holds, in the partitions that have such rows.

    The rows are stored before the write, which replaces what they were read from: as
    Parquet, much smaller than a checkpoint.  That copy is removed, as it names people.
    """
    touched = [r[0] for r in rows.where(changed).select(partition).distinct().collect()]
    if touched:
        inside = rows.where(F.col(partition).isin(touched)).withColumn("changed", changed)
        folder = run_folder(rows.sparkSession, "rewritten")
        try:
            (inside.withColumns({name: F.when(F.col("changed"), value).otherwise(F.col(name))
                                 for name, value in new.items()}).write.parquet(folder))
            write(rows.sparkSession.read.parquet(folder), touched)
        finally:
            _remove(rows.sparkSession, folder)
    return touched


def _overwrite_batches(path: str, columns: list[str]) -> Callable[[DataFrame, list], None]:
    def write(rows: DataFrame, touched: list) -> None:
        (rows.select(*columns).hint("rebalance", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def erase_from_changelog(spark: SparkSession, layout: Layout, deletes: DataFrame) -> list[int]:
    """Erase images that a delete follows; returns the batches written again."""
    path = layout.path("subscriber_changes")
    stored = spark.read.parquet(path)
    followed = F.coalesce(F.struct("ts_ms", "msg_offset") < F.col("deleted"), F.lit(False))
    personal = (F.col("name") != ERASED) | (F.col("phone_number") != ERASED)
    return _rewrite(stored.join(deletes, "subscriber_id", "left"), followed & personal,
                    {"name": F.lit(ERASED), "phone_number": F.lit(ERASED)}, "batch_id",
                    _overwrite_batches(path, stored.columns))


def erase_from_silver(spark: SparkSession, layout: Layout, deletes: DataFrame) -> list:
    """Replace names that no image holds any more by the newest one; returns the days.

    That is the name which a rebuild of the day would write.
    """
    order = F.struct("ts_ms", "msg_offset", "partition_id")
    names = (spark.read.parquet(layout.path("subscriber_changes"))
             .join(deletes, "subscriber_id", "left_semi")
             .groupBy(F.col("subscriber_id").alias("subscribers_id"))
             .agg(F.collect_set("name").alias("held"), F.max_by("name", order).alias("newest")))
    stored = spark.read.parquet(layout.path("silver"))
    erased = F.coalesce(~F.array_contains("held", F.col("subscriber_name")), F.lit(False))

    def write(rows: DataFrame, days: list) -> None:
        # The rows still lie together by day, as they were stored: sorting needs no shuffle.
        replace_partitions(rows.select(*stored.columns).sortWithinPartitions("call_date", "call_id"),
                           layout.path("silver"), "call_date", days)

    return _rewrite(stored.join(names, "subscribers_id", "left"), erased,
                    {"subscriber_name": F.col("newest")}, "call_date", write)


def erase_from_quarantine(spark: SparkSession, layout: Layout, deletes: DataFrame) -> list[int]:
    """Erase personal values inside rejected messages about deleted subscribers.

    A rejected message may lack a readable time, so it counts as older than a delete
    by its offset, and also if the subscriber does not exist any more.
    """
    path = layout.path("quarantine_changes")
    stored = spark.read.parquet(path)
    newest = (spark.read.parquet(layout.path("subscriber_changes"))
              .groupBy("subscriber_id").agg(F.max(F.struct("ts_ms", "msg_offset")).alias("newest")))
    gone = deletes.join(newest, "subscriber_id", "left").select(
        "subscriber_id", "deleted",
        F.coalesce(F.col("newest") < F.col("deleted"), F.lit(True)).alias("gone"))
    named = stored.withColumn("subscriber_id", F.when(
        F.col("topic") == cdc.SUBSCRIBERS_TOPIC,
        F.expr("try_cast(nullif(regexp_extract(payload, r'%s', 1), '') AS int)" % SUBSCRIBER_IN_TEXT)))
    cleaned = F.regexp_replace("payload", PERSONAL_VALUE, f'"$1":"{ERASED}"')
    older = F.col("gone") | (F.col("msg_offset") < F.col("deleted.msg_offset"))
    return _rewrite(named.join(gone, "subscriber_id", "left"),
                    F.coalesce(older & (cleaned != F.col("payload")), F.lit(False)),
                    {"payload": cleaned}, "batch_id", _overwrite_batches(path, stored.columns))


def erase_deleted(spark: SparkSession, layout: Layout) -> dict[str, list]:
    """Erase deleted subscribers everywhere; returns the partitions written again."""
    use_utc(spark)
    shared_dir(spark)
    deletes = last_deletes(spark, layout).checkpoint()
    return {"subscriber_changes": erase_from_changelog(spark, layout, deletes),
            "silver": erase_from_silver(spark, layout, deletes),
            "quarantine_changes": erase_from_quarantine(spark, layout, deletes)}


def build_all_days(spark: SparkSession, layout: Layout) -> None:
    """Promote every landed call and build silver and gold of all days."""
    units = daily.pending_units(spark, layout).checkpoint()
    days = daily.copy_to_bronze(spark, layout, units)
    daily.rebuild_days(spark, layout, sorted(d for d in days if d is not None))
    daily.record_promoted(layout, units)


def erase_deleted_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Fill all layers from the dumps, erase deleted subscribers and return the changelog."""
    layout = daily.new_layout(spark, "erasure")
    daily.ingest_dumps(spark, tables, layout)
    build_all_days(spark, layout)
    erase_deleted(spark, layout)
    return (spark.read.parquet(layout.path("subscriber_changes"))
            .select("partition_id", "msg_offset", *SUBSCRIBER_COLUMNS))
