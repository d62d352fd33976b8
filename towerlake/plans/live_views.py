"""Live views over the message dumps: each job streams a dump until caught
up into a fresh stored table and returns that table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerlake.plans import views
from towerlake.session import run_folder
from towerlake.sources import feeds
from towerlake.storage import Layout
from towerlake.streaming import hourly, live, notices


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dump_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return feeds.stream_feed(spark, feeds.stream_path(tables, name),
                             spread_to=feeds.spread_for_stream(spark, tables, name))


def _folder(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def live_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Gold metrics of every tower-hour, kept current from the call and change streams."""
    layout = Layout(run_folder(spark, "live-hourly"))
    changes = (feeds.stream_feed(spark, feeds.stream_path(tables, feeds.CHANGE_FEED))
               .unionByName(feeds.stream_feed(spark, feeds.stream_path(tables, feeds.TOWER_FEED))))
    calls = feeds.stream_feed(spark, feeds.stream_path(tables, feeds.CDR_FEED))
    _await(hourly.start_live_hourly(spark, calls, changes, layout))
    return hourly.read_live_hourly(spark, layout)


def live_region_load(spark: SparkSession, tables: str) -> DataFrame:
    """Calls per tower region in sliding 15-minute windows, from the call stream."""
    path, checkpoint = _folder(spark, "live-region-load")
    source = _dump_stream(spark, tables, feeds.CDR_FEED)
    _await(live.start_live_region_load(spark, source, views.current_towers(spark, tables),
                                       path, checkpoint))
    return spark.read.parquet(path).select("tower_region", "window_start", "window_end",
                                           "calls", "total_seconds")


def dedup_calls_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each call once, from the call stream, with redeliveries removed."""
    path, checkpoint = _folder(spark, "dedup-calls")
    source = _dump_stream(spark, tables, feeds.CDR_FEED)
    _await(live.start_dedup_calls(spark, source, path, checkpoint))
    return live.first_messages(spark, path)


def billing_alerts(spark: SparkSession, tables: str,
                   cutoff: str = "2026-03-02 00:00:00") -> DataFrame:
    """Bills above twice the subscriber's historical mean, from the change stream."""
    path, checkpoint = _folder(spark, "billing-alerts")
    source = _dump_stream(spark, tables, feeds.CHANGE_FEED)
    _await(live.start_billing_alerts(spark, source, views.current_bills(spark, tables),
                                     path, checkpoint, cutoff))
    return spark.read.parquet(path).select("bill_id", "subscriber_id", "amount", "bill_date",
                                           "history_mean", "ratio")


def live_subscriber_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Session windows (30-minute gap) of each subscriber's calls, from the call stream."""
    path, checkpoint = _folder(spark, "live-sessions")
    source = _dump_stream(spark, tables, feeds.CDR_FEED)
    _await(live.start_subscriber_sessions(spark, source, path, checkpoint))
    return spark.read.parquet(path).select("subscribers_id", "session_start", "session_end",
                                           "calls")


def subscriber_change_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Notices of changed phone numbers, plans and statuses, from the change stream."""
    path, checkpoint = _folder(spark, "change-notices")
    source = _dump_stream(spark, tables, feeds.CHANGE_FEED)
    _await(notices.start_change_notices(source, path, checkpoint))
    return spark.read.parquet(path).drop("batch_id")
