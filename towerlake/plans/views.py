"""Typed views of the raw tables that every job starts from.

Given a folder of tables (``cdr_feed``, ``change_feed``, ``tower_feed``,
``subscriber_snapshot``), these functions decode the message dumps exactly as
the streaming ingest does and rebuild the changelogs and dimensions.  They are
lazy DataFrames; nothing is computed until a job acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import cdc, cdr
from towerlake.operators.enrich import silver_calls
from towerlake.operators.metrics import gold_hourly
from towerlake.operators.state import latest_state, latest_state_with_deletes
from towerlake.session import use_utc
from towerlake.sources import feeds

# Run day used by the day-level reports when the caller gives none: a full
# day in the middle of the sample week, so that late and early data exist on
# both sides of it.
DEFAULT_RUN_DATE = "2026-03-05"

SUBSCRIBER_COLUMNS = ["subscriber_id", "name", "phone_number", "plan_type", "region",
                      "join_date", "status", "op", "ts_ms"]
TOWER_COLUMNS = ["tower_id", "location", "capacity", "region", "op", "ts_ms"]
BILL_COLUMNS = ["bill_id", "subscriber_id", "amount", "bill_date", "status", "op", "ts_ms"]


def call_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded call messages, one row per distinct message (accepted or not)."""
    use_utc(spark)
    return cdr.decoded_messages(feeds.read_feed(spark, tables, feeds.CDR_FEED))


def calls(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted calls: landing rows plus ``broker_ts``."""
    return cdr.accepted_calls(call_messages(spark, tables))


def change_messages(spark: SparkSession, tables: str,
                    names: tuple[str, ...] = (feeds.CHANGE_FEED, feeds.TOWER_FEED)) -> DataFrame:
    """Decoded change events of the given dumps, one row per distinct message."""
    use_utc(spark)
    raw = None
    for name in names:
        part = feeds.read_feed(spark, tables, name)
        raw = part if raw is None else raw.unionByName(part)
    return cdc.decoded_changes(raw)


def _feed_for(table: cdc.ChangeTable) -> tuple[str, ...]:
    return (feeds.TOWER_FEED,) if table is cdc.TOWERS else (feeds.CHANGE_FEED,)


def changes(spark: SparkSession, tables: str, table: cdc.ChangeTable,
            landed_before: str | None = None) -> DataFrame:
    """Typed changelog rows of one table (with ``broker_ts``).

    ``landed_before`` keeps only messages that had arrived by that moment,
    which replays the changelog as a past daily run saw it.
    """
    decoded = change_messages(spark, tables, _feed_for(table))
    rows = cdc.table_changes(decoded, table)
    if landed_before is not None:
        rows = rows.where(F.col("broker_ts") < F.lit(landed_before).cast("timestamp"))
    return rows


def deletes(spark: SparkSession, tables: str, table: cdc.ChangeTable) -> DataFrame:
    return cdc.table_deletes(change_messages(spark, tables, _feed_for(table)), table)


def current_subscribers(spark: SparkSession, tables: str,
                        landed_before: str | None = None) -> DataFrame:
    """Newest image per subscriber; deletes are ignored, as silver joins it."""
    return latest_state(changes(spark, tables, cdc.SUBSCRIBERS, landed_before),
                        "subscriber_id", SUBSCRIBER_COLUMNS)


def current_towers(spark: SparkSession, tables: str,
                   landed_before: str | None = None) -> DataFrame:
    return latest_state(changes(spark, tables, cdc.TOWERS, landed_before),
                        "tower_id", TOWER_COLUMNS)


def current_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Newest state per bill, with deleted bills removed."""
    decoded = change_messages(spark, tables, (feeds.CHANGE_FEED,))
    return latest_state_with_deletes(cdc.table_changes(decoded, cdc.BILLS),
                                     cdc.table_deletes(decoded, cdc.BILLS),
                                     "bill_id", BILL_COLUMNS)


def live_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Newest state per subscriber with deletes applied."""
    decoded = change_messages(spark, tables, (feeds.CHANGE_FEED,))
    return latest_state_with_deletes(cdc.table_changes(decoded, cdc.SUBSCRIBERS),
                                     cdc.table_deletes(decoded, cdc.SUBSCRIBERS),
                                     "subscriber_id", SUBSCRIBER_COLUMNS)


def silver(spark: SparkSession, tables: str, run_date: str | None = None) -> DataFrame:
    """Silver calls of one day, or of every day when ``run_date`` is None."""
    return silver_calls(calls(spark, tables), current_subscribers(spark, tables),
                        current_towers(spark, tables), run_date)


def gold(spark: SparkSession, tables: str, run_date: str | None = None,
         by_day: bool = False) -> DataFrame:
    return gold_hourly(silver(spark, tables, run_date), by_day=by_day)
