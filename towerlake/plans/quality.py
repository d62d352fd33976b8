"""Data-quality and lifecycle reports: late and duplicate calls, calls the
joins drop, capture delay, invalid phone numbers, churn and plan switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlake.operators import enrich
from towerlake.operators.cdc import CAPTURED_TOPICS, SUBSCRIBERS, table_changes, table_deletes
from towerlake.operators.state import latest_state_with_deletes
from towerlake.plans import dimensions, views
from towerlake.plans.medallion import enrich_as_of
from towerlake.sources.feeds import SUBSCRIBER_SNAPSHOT, read_table
from towerlake.sources.snapshots import snapshot_at as rows_at

# International phone form: '+' and 8 to 15 ASCII digits, nothing else.
PHONE_PATTERN = r"^\+[0-9]{8,15}\z"


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Per call day: calls, calls landing after the day closed, worst delay."""
    calls = views.calls(spark, tables).where(F.col("call_start").isNotNull())
    delay = F.floor((F.unix_micros("broker_ts") - F.unix_micros("call_start")) / 1e6)
    late = F.to_date("broker_ts") > F.to_date("call_start")
    return (calls.groupBy(F.to_date("call_start").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("total_calls"),
                 F.count_if(late).cast("long").alias("late_calls"),
                 F.max(delay).cast("long").alias("max_delay_sec")))


def duplicate_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Call ids (lower-cased, the 'NULL' placeholder left out) carried by two
    or more distinct messages, and whether all copies decoded alike."""
    calls = views.calls(spark, tables).where(F.col("call_id") != "NULL")
    content = F.struct("subscribers_id", "call_start", "call_end", "duration_sec",
                       "call_type", "tower_id")
    grouped = (calls.groupBy(F.lower("call_id").alias("call_id"))
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("broker_ts").alias("first_seen"),
                    F.max("broker_ts").alias("last_seen"),
                    F.count_distinct(F.col("call_id"), F.to_json(content)).alias("_variants")))
    return (grouped.where(F.col("copies") >= 2)
            .select("call_id", "copies", "first_seen", "last_seen",
                    (F.col("_variants") == 1).alias("same_content")))


def orphan_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Calls that the silver inner joins drop, per day and cause.

    Left-anti style flags come from left joins against the key sets of the
    current dimensions; the key sets are one row per key.
    """
    calls = views.calls(spark, tables).where(F.col("call_start").isNotNull())
    subs = views.current_subscribers(spark, tables).select(
        F.col("subscriber_id").alias("subscribers_id"), F.lit(True).alias("_sub"))
    towers = views.current_towers(spark, tables).select("tower_id", F.lit(True).alias("_tower"))
    flagged = calls.join(subs, "subscribers_id", "left").join(towers, "tower_id", "left")
    no_sub, no_tower = F.col("_sub").isNull(), F.col("_tower").isNull()
    reason = (F.when(no_sub & no_tower, F.lit("both"))
              .when(no_sub, F.lit("unknown_subscriber"))
              .when(no_tower, F.lit("unknown_tower")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(F.to_date("call_start").alias("call_date"), "reason")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_distinct("subscribers_id").alias("subscribers")))


def duration_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted calls whose duration disagrees with end minus start."""
    calls = views.calls(spark, tables).where(F.col("call_start").isNotNull()
                                             & F.col("call_end").isNotNull())
    span = (F.unix_seconds("call_end") - F.unix_seconds("call_start")).alias("span_sec")
    return (calls.select("partition_id", "msg_offset", "call_id", "duration_sec", span)
            .where(F.col("span_sec") != F.col("duration_sec")))


def change_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Capture delay (capture time minus source commit) per topic and commit hour."""
    decoded = views.change_messages(spark, tables)
    rows = decoded.where(F.col("topic").isin(*CAPTURED_TOPICS)
                         & F.col("capture_ts_ms").isNotNull()
                         & F.col("source_ts_ms").isNotNull()
                         & (F.col("op") != "r"))
    lag = (F.col("capture_ts_ms") - F.col("source_ts_ms")).alias("lag_ms")
    hour = F.date_trunc("hour", F.timestamp_millis("source_ts_ms")).alias("commit_hour")
    return (rows.select("topic", hour, lag).groupBy("topic", "commit_hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_ms)").cast("long")
                 .alias("p50_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms")))


def invalid_phone_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Live subscribers whose phone number is not '+' and 8 to 15 digits."""
    live = views.live_subscribers(spark, tables)
    valid = F.coalesce(F.col("phone_number").rlike(PHONE_PATTERN), F.lit(False))
    return live.where(~valid).select("subscriber_id", "phone_number", "name")


def calls_from_suspended(spark: SparkSession, tables: str) -> DataFrame:
    """Calls made while the subscriber's valid version was not 'active'."""
    calls = enrich.uuid_calls(views.calls(spark, tables).where(F.col("call_start").isNotNull()))
    enriched = enrich_as_of(calls, dimensions.subscriber_history(spark, tables),
                            dimensions.tower_history(spark, tables), keep_status=True)
    return (enriched.where(~F.col("subscriber_status").eqNullSafe(F.lit("active")))
            .groupBy("subscribers_id", F.col("subscriber_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_sec").cast("long").alias("total_seconds"),
                 F.min("call_start").alias("first_call"),
                 F.max("call_start").alias("last_call")))


def _consecutive_versions(history: DataFrame) -> DataFrame:
    order = Window.partitionBy("subscriber_id").orderBy("valid_from", "version_offset")
    return (history.withColumn("prev_status", F.lag("status").over(order))
            .withColumn("prev_plan", F.lag("plan_type").over(order))
            .withColumn("prev_region", F.lag("region").over(order))
            .withColumn("has_prev", F.lag("version_offset").over(order).isNotNull()))


def plan_switches(spark: SparkSession, tables: str) -> DataFrame:
    """Daily switches between plan types, per direction."""
    v = _consecutive_versions(dimensions.subscriber_history(spark, tables))
    return (v.where(F.col("has_prev") & ~F.col("prev_plan").eqNullSafe(F.col("plan_type")))
            .groupBy(F.to_date("valid_from").alias("switch_date"),
                     F.col("prev_plan").alias("from_plan"), F.col("plan_type").alias("to_plan"))
            .agg(F.count(F.lit(1)).alias("switches")))


def churn_events(spark: SparkSession, tables: str) -> DataFrame:
    """Daily deactivations (leaving 'active') and deletions per region.

    The region is that of the version before the event; a key's repeated
    deletes count once, at the first.
    """
    history = dimensions.subscriber_history(spark, tables)
    v = _consecutive_versions(history)
    deactivations = (v.where(F.col("has_prev") & (F.col("prev_status") == "active")
                             & ~F.col("status").eqNullSafe(F.lit("active")))
                     .select(F.to_date("valid_from").alias("event_date"),
                             F.col("prev_region").alias("region"),
                             F.lit(1).alias("deactivation"), F.lit(0).alias("deletion")))
    decoded = views.change_messages(spark, tables, ("change_feed",))
    first_delete = (table_deletes(decoded, SUBSCRIBERS).groupBy("subscriber_id")
                    .agg(F.min(F.struct("ts_ms", "msg_offset", "partition_id")).alias("_d"))
                    .select("subscriber_id", F.col("_d.ts_ms").alias("at"),
                            F.col("_d.msg_offset").alias("offset"),
                            F.lit(None).cast("string").alias("region"),
                            F.lit(True).alias("is_delete")))
    versions = history.select("subscriber_id", F.col("valid_from").alias("at"),
                              F.col("version_offset").alias("offset"), "region",
                              F.lit(False).alias("is_delete"))
    imaged = versions.select("subscriber_id").distinct()
    events = versions.unionByName(first_delete.join(imaged, "subscriber_id", "left_semi"))
    # The region in force just before the delete is the previous version's.
    order = Window.partitionBy("subscriber_id").orderBy("at", "offset")
    deletions = (events.withColumn("prev_region", F.lag("region").over(order))
                 .where(F.col("is_delete"))
                 .select(F.to_date("at").alias("event_date"),
                         F.col("prev_region").alias("region"),
                         F.lit(0).alias("deactivation"), F.lit(1).alias("deletion")))
    return (deactivations.unionByName(deletions)
            .groupBy("event_date", "region")
            .agg(F.sum("deactivation").cast("long").alias("deactivations"),
                 F.sum("deletion").cast("long").alias("deletions")))


def capture_reconciliation(spark: SparkSession, tables: str,
                           snapshot_at: str = dimensions.SECOND_SNAPSHOT) -> DataFrame:
    """Subscribers whose captured state differs from the source table at ``snapshot_at``.

    Only changes committed by that moment count, by the source's own clock: the
    capture may have been late.  Missing source text reads as 'NULL', as it does in
    the changelog.
    """
    key, columns = "subscriber_id", ["name", "phone_number", "plan_type", "region", "join_date",
                                     "status"]
    decoded = views.change_messages(spark, tables, ("change_feed",)).where(
        F.timestamp_millis("source_ts_ms") <= F.lit(snapshot_at).cast("timestamp"))
    captured = latest_state_with_deletes(table_changes(decoded, SUBSCRIBERS),
                                         table_deletes(decoded, SUBSCRIBERS), key, [key, *columns])
    source = rows_at(read_table(spark, tables, SUBSCRIBER_SNAPSHOT), snapshot_at)
    text = [F.coalesce(F.nullif(c, F.lit("")), F.lit("NULL")).alias(c) if c != "join_date"
            else F.col(c) for c in columns]
    both = (source.select(F.col(key).cast("long").alias(key), F.struct(*text).alias("source"))
            .join(captured.select(F.col(key).cast("long").alias(key),
                                  F.struct(*columns).alias("captured")), key, "full"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"captured.{c}")), F.lit(c)) for c in columns]))
    finding = (F.when(F.col("captured").isNull(), F.lit("not_captured"))
               .when(F.col("source").isNull(), F.lit("not_in_source"))
               .when(F.size("fields") > 0, F.lit("differs")))
    return (both.withColumn("fields", differing).withColumn("finding", finding)
            .where("finding is not null")
            .select(key, "finding", F.when(F.col("finding") == "differs", F.col("fields"))
                    .alias("fields")))
