"""Live views kept current from the message streams.

Each view is a streaming aggregation in update mode, written by a
``replace_rows`` sink into a stored table.  None of them sets a watermark on
call time, so a call counts however late it arrives; their state grows with
the number of groups (region windows, bills, call ids), not
with the calls in them.  Repeated dump rows of one message are removed by its
identity, which state keeps for good: a watermark would bound that state, but
also drop every message older than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlake.functions import is_uuid
from towerlake.operators import cdc, cdr
from towerlake.plans.billing import billing_alert_history, ratio_to_mean
from towerlake.session import use_utc
from towerlake.sources.feeds import MESSAGE_KEY
from towerlake.streaming.sinks import append_epochs, replace_rows


def without_copies(source: DataFrame) -> DataFrame:
    """Drop repeated rows of one message (same topic, partition and offset)."""
    return source.dropDuplicates(MESSAGE_KEY)


def live_calls(source: DataFrame, require_start: bool = True) -> DataFrame:
    """Accepted calls (with a start time, by default) from a stream of call messages."""
    decoded = cdr.decode_cdr(without_copies(source), keep_payload="none")
    accepted = decoded.where(F.col("reject_reason").isNull())
    if require_start:
        accepted = accepted.where(F.col("call_start").isNotNull())
    return accepted.select(*cdr.HOT_COLUMNS, "broker_ts")


def _start(df: DataFrame, path: str, checkpoint: str, sink, available_now: bool
           ) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_live_region_load(spark: SparkSession, source: DataFrame, towers: DataFrame,
                           path: str, checkpoint: str, available_now: bool = True
                           ) -> StreamingQuery:
    """Calls and seconds per tower region in 15-minute windows sliding by 5."""
    use_utc(spark)
    calls = live_calls(source).join(towers.select("tower_id", F.col("region").alias("tower_region")),
                                    "tower_id")
    agg = (calls.groupBy("tower_region", F.window("call_start", "15 minutes", "5 minutes"))
           .agg(F.count(F.lit(1)).alias("calls"),
                F.sum("duration_sec").cast("long").alias("total_seconds")))
    sink = replace_rows(path, ["tower_region", "window_start"], ["window_date"],
                        lambda b: b.select("tower_region",
                                           F.col("window.start").alias("window_start"),
                                           F.col("window.end").alias("window_end"),
                                           "calls", "total_seconds",
                                           F.to_date("window.start").alias("window_date")))
    return _start(agg, path, checkpoint, sink, available_now)


def _bucket(col: str, buckets: int = 16):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int").alias("bucket")


DEDUP_ORDER = ("broker_ts", "partition_id", "msg_offset")
DEDUP_COLUMNS = ("subscribers_id", "call_start", "call_end", "duration_sec", "call_type",
                 "tower_id")


def start_dedup_calls(spark: SparkSession, source: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Each UUID call id once: the message with the smallest (broker time,
    partition, offset) among those carrying it (ids compared lower-cased).

    The state keeps the smallest message per id; every micro-batch appends
    the current minimum of the ids it touched (a redelivery repeats an
    unchanged row, an earlier message replaces it).  ``first_messages``
    reads the table back as one row per id.
    """
    use_utc(spark)
    calls = (live_calls(source, require_start=False).where(is_uuid("call_id"))
             .withColumn("call_id", F.lower("call_id")))
    first = (calls.groupBy("call_id")
             .agg(F.min(F.struct(*DEDUP_ORDER, *DEDUP_COLUMNS)).alias("_m")))
    return _start(first, path, checkpoint, append_epochs(path), available_now)


def first_messages(spark: SparkSession, path: str) -> DataFrame:
    """One row per call id from the appended minima: the smallest of them."""
    rows = spark.read.parquet(path)
    best = rows.groupBy("call_id").agg(F.min("_m").alias("_m"))
    return best.select(F.col("_m.partition_id").alias("partition_id"),
                       F.col("_m.msg_offset").alias("msg_offset"), "call_id",
                       *[F.col(f"_m.{c}").alias(c) for c in DEDUP_COLUMNS])


def start_billing_alerts(spark: SparkSession, source: DataFrame, bills: DataFrame,
                         path: str, checkpoint: str, cutoff: str = "2026-03-02 00:00:00",
                         factor: float = 2.0, available_now: bool = True) -> StreamingQuery:
    """Alert on new bills above ``factor`` times the subscriber's mean bill
    before ``cutoff`` (``bills``: current bill states, static).

    A bill's first creation event (lowest offset) decides; the sink keeps one
    row per bill, so redeliveries and restarts never alert twice.
    """
    use_utc(spark)
    decoded = cdc.decode_changes(without_copies(source))
    created = (cdc.table_changes(decoded, cdc.BILLS)
               .where((F.col("op") == "c")
                      & (F.col("bill_date") >= F.lit(cutoff).cast("timestamp"))))
    first = (created.groupBy("bill_id")
             .agg(F.min(F.struct("msg_offset", "partition_id", "subscriber_id", "amount",
                                 "bill_date")).alias("_f")))
    history = billing_alert_history(bills, cutoff)

    def prepare(batch: DataFrame) -> DataFrame:
        rows = batch.select("bill_id", "_f.subscriber_id", "_f.amount", "_f.bill_date")
        scored = (rows.join(history, "subscriber_id", "left")
                  .withColumn("ratio", ratio_to_mean(F.col("amount"), F.col("history_mean"))))
        alert = F.coalesce(F.col("amount").cast("double")
                           > F.lit(factor) * F.col("history_mean"), F.lit(False))
        return scored.select("bill_id", "subscriber_id", "amount", "bill_date", "history_mean",
                             "ratio", _bucket("bill_id"), (~alert).alias("_drop"))

    sink = replace_rows(path, ["bill_id"], ["bucket"], prepare)
    return _start(first, path, checkpoint, sink, available_now)


def start_subscriber_sessions(spark: SparkSession, source: DataFrame, path: str,
                              checkpoint: str, gap_seconds: int = 30 * 60,
                              available_now: bool = True) -> StreamingQuery:
    """Session windows per subscriber, late calls of any age included."""
    from towerlake.streaming.sessions import session_changes

    use_utc(spark)
    changes = session_changes(live_calls(source), gap_seconds)
    # Partitioned by the session's start day: new calls, merges and the
    # tombstones of absorbed sessions touch recent days only.
    sink = replace_rows(path, ["subscribers_id", "session_start"], ["session_date"],
                        lambda b: b.select("subscribers_id", "session_start", "session_end",
                                           "calls", F.to_date("session_start").alias(
                                               "session_date"),
                                           F.col("deleted").alias("_drop")))
    return _start(changes, path, checkpoint, sink, available_now)
