"""Traffic metrics per tower-hour, kept current from the call and change streams.

Calls and changes come in through one stream.  A call counts once its subscriber is
known, in whichever order the two arrive: until then it stands in a small table of
waiting calls.  Metrics are stored by tower, and readers add the tower's region from
its newest image.  So a tower may also appear after its calls, and one that moves to
another region takes its hours along without any being rewritten.

Stored tables, all replayed safely when a micro-batch is repeated:

* ``subscribers``, ``towers`` -- the newest image of each key;
* ``waiting`` -- calls of unknown subscribers, in two folders that take turns: each
  micro-batch reads the one that the last wrote;
* ``parts`` -- each micro-batch's calls added up by hour, tower and subscriber;
* ``hours`` -- one row per tower and hour, made from the parts of that hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake.functions import call_hour, is_uuid
from towerlake.operators import cdc, cdr
from towerlake.operators.metrics import COUNTED_TYPES, GOLD_COLUMNS
from towerlake.operators.upsert import upsert_newest
from towerlake.session import shared_dir, use_utc
from towerlake.sources.feeds import MESSAGE_KEY, spread_small_input
from towerlake.storage import Layout
from towerlake.streaming.ledger import note, only_new
from towerlake.streaming.sinks import replace_rows

WAITING = "subscribers_id int, tower_id int, call_start timestamp, duration_sec int, call_type string"
PARTS = ("tower_id int, subscribers_id int, calls long, seconds long, longest int, shortest int, "
         + ", ".join(f"{name} long" for _, name in COUNTED_TYPES) + ", batch_id long, hour long")
TYPE_COLUMNS = [name for _, name in COUNTED_TYPES]


def _merge_images(layout: Layout, changes: DataFrame) -> None:
    """Bring the stored images of subscribers (only who exists) and towers up to date."""
    order = ["ts_ms", "msg_offset", "partition_id"]
    for name, table, columns in (("subscribers", cdc.SUBSCRIBERS, ["subscriber_id"]),
                                 ("towers", cdc.TOWERS, ["tower_id", "region"])):
        images = cdc.table_changes(changes, table).select(*columns, *order)
        upsert_newest(changes.sparkSession, layout.path(name),
                      images.withColumn("deleted", F.lit(False)), table.key)


def _store_parts(layout: Layout, calls: DataFrame, epoch_id: int) -> None:
    """Add a micro-batch's calls up by hour, tower and subscriber."""
    hour = F.floor(F.unix_seconds("call_start") / 3600).alias("hour")
    (calls.groupBy(hour, "tower_id", "subscribers_id")
     .agg(F.count("*").alias("calls"), F.sum("duration_sec").alias("seconds"),
          F.max("duration_sec").alias("longest"), F.min("duration_sec").alias("shortest"),
          *[F.count_if(F.col("call_type") == kind).alias(name) for kind, name in COUNTED_TYPES])
     .hint("rebalance", "hour")
     .write.mode("overwrite").partitionBy("hour").parquet(f"{layout.path('parts')}/batch_id={epoch_id}"))


def _hour_rows(parts: DataFrame) -> DataFrame:
    """Metrics of each tower and hour from all of its parts."""
    start = F.timestamp_seconds(F.col("hour") * 3600)
    return (parts.groupBy("tower_id", call_hour(start).alias("call_hour"))
            .agg(F.sum("calls").cast("int").alias("total_calls"),
                 (F.sum("seconds") / F.sum("calls")).cast("float").alias("avg_duration"),
                 F.max("longest").alias("max_duration"), F.min("shortest").alias("min_duration"),
                 F.count_distinct("subscribers_id").cast("int").alias("unique_subscribers"),
                 *[F.sum(name).cast("int").alias(name) for name in TYPE_COLUMNS])
            .withColumn("call_date", F.to_date("call_hour")))


def write_hourly_batch(layout: Layout) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that counts a micro-batch of calls and changes.

    Only the hours that gained calls are read and written again; there are at most
    as many as hours in the calendar, so their numbers may be literals of the filter.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, ledger = batch.sparkSession, layout.path("counted_messages")
        shared_dir(spark)
        new = (only_new(spread_small_input(batch), ledger, epoch_id)
               .dropDuplicates(MESSAGE_KEY).persist())
        try:
            _merge_images(layout, cdc.decode_changes(new.where("not is_call")))
            calls = (cdr.accepted_calls(cdr.decode_cdr(new.where("is_call"), keep_payload="none"))
                     .where(is_uuid("call_id") & F.col("call_start").isNotNull())
                     .select("subscribers_id", "tower_id", "call_start", "duration_sec", "call_type"))
            if epoch_id:
                calls = calls.unionByName(spark.read.schema(WAITING).parquet(
                    f"{layout.path('waiting')}/{(epoch_id - 1) % 2}"))
            known = (spark.read.schema("subscriber_id int").parquet(layout.path("subscribers"))
                     .select(F.col("subscriber_id").alias("subscribers_id"), F.lit(True).alias("known")))
            calls = calls.join(known, "subscribers_id", "left").checkpoint()
            (calls.where("known is null").drop("known")
             .write.mode("overwrite").parquet(f"{layout.path('waiting')}/{epoch_id % 2}"))
            _store_parts(layout, calls.where("known"), epoch_id)
            hours = [row[0] for row in calls.where("known").select(
                F.floor(F.unix_seconds("call_start") / 3600)).distinct().collect()]
            if hours:
                parts = (spark.read.schema(PARTS).parquet(layout.path("parts"))
                         .where(F.col("hour").isin(hours) & (F.col("batch_id") <= epoch_id)))
                replace_rows(layout.path("hours"), ["tower_id", "call_hour"], ["call_date"])(
                    _hour_rows(parts), epoch_id)
            note(new, ledger, epoch_id)
        finally:
            new.unpersist()

    return write


def start_live_hourly(spark: SparkSession, calls: DataFrame, changes: DataFrame, layout: Layout,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``hours`` current from streams of call messages and of change messages."""
    use_utc(spark)
    source = (calls.withColumn("is_call", F.lit(True))
              .unionByName(changes.withColumn("is_call", F.lit(False))))
    writer = (source.writeStream.option("checkpointLocation", layout.checkpoint("hourly"))
              .foreachBatch(write_hourly_batch(layout)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def read_live_hourly(spark: SparkSession, layout: Layout) -> DataFrame:
    """The metrics as they stand, each tower under its current region."""
    towers = (spark.read.schema("tower_id int, region string").parquet(layout.path("towers"))
              .withColumnRenamed("region", "tower_region"))
    hours = layout.read(spark, "hours", _hour_schema(spark))
    return hours.join(towers, "tower_id").select(*GOLD_COLUMNS, "call_date")


def _hour_schema(spark: SparkSession):
    return _hour_rows(spark.createDataFrame([], PARTS)).schema
