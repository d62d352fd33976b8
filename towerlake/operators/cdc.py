"""Decoding change-capture events of the subscriber, tower and bill tables.

An event payload is ``{"before", "after", "source": {..., "ts_ms"}, "op",
"ts_ms"}``.  Only ``after`` (the row image), ``op`` and the envelope
``ts_ms`` (capture time, epoch milliseconds) are used to build changelog
rows; ``before`` supplies the key of a delete.

Outcomes of a message of a captured table:

* ``rejected``: payload null or not a JSON object (``malformed``); envelope
  ``ts_ms`` absent, null or not an integer (``bad_envelope``); a row-image
  field breaks its table's typing rule (``bad_field``);
* ``deleted``: a valid envelope whose ``after`` is null or absent -- no
  changelog row and no reject;
* ``accepted``: one typed changelog row.

Messages of any other topic are ``ignored``.  Typing rules per table (absent
keys take defaults, present keys must type correctly):

* subscribers: ``subscriber_id`` and ``join_date`` (epoch days) integers or
  integer text, absent 0; text fields absent, null or empty become ``'NULL'``;
* towers: ``tower_id`` and ``capacity`` integers, absent 0; ``location`` and
  ``region`` must not be JSON null, absent become ``''``;
* bills: ``bill_id`` and ``subscriber_id`` integers, absent 0; ``amount`` a
  number or numeric text, absent 0.00; ``bill_date`` (epoch microseconds)
  required; ``status`` absent, null or empty becomes ``'unpaid'``.

``op`` absent or null becomes the text ``'None'``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions import (
    amount_from_text,
    from_epoch_days,
    from_epoch_ms,
    from_epoch_us,
    int_from_text,
    json_map,
    parsed_once,
    text_or_default,
)
from towerlake.functions.casting import EPOCH_MS_RANGE
from towerlake.sources import distinct_messages

SUBSCRIBERS_TOPIC = "telecom.public.subscribers"
TOWERS_TOPIC = "telecom.public.cell_towers"
BILLS_TOPIC = "telecom.public.billing_events"
CAPTURED_TOPICS = (SUBSCRIBERS_TOPIC, TOWERS_TOPIC, BILLS_TOPIC)

_ENVELOPE_SCHEMA = "ts_ms long, source struct<ts_ms: long>"
_EVENT_SCHEMA = ("array<struct<before: string, after: map<string,string>, "
                 "source: struct<ts_ms: long>, op: string, ts_ms: long>>")


def _present(m: Column, key: str) -> Column:
    return F.map_contains_key(m, F.lit(key))


def _int_ok(m: Column, key: str, required: bool = False, sql_type: str = "int") -> Column:
    """Absent (unless required), or integer text within the type's range."""
    typed_ok = int_from_text(m[key], sql_type).isNotNull()
    if required:
        return F.coalesce(typed_ok, F.lit(False))
    return ~_present(m, key) | F.coalesce(typed_ok, F.lit(False))


def _int_or_zero(m: Column, key: str) -> Column:
    return F.when(~_present(m, key), F.lit(0)).otherwise(int_from_text(m[key]))


@dataclass(frozen=True)
class ChangeTable:
    """Typing rules of one captured table."""

    topic: str
    key: str
    image_ok: Callable[[Column], Column]
    project: Callable[[Column], list[Column]]
    columns: tuple[str, ...]


def _subscriber_ok(a: Column) -> Column:
    return _int_ok(a, "subscriber_id") & _int_ok(a, "join_date")


def _subscriber_project(a: Column) -> list[Column]:
    return [
        _int_or_zero(a, "subscriber_id").alias("subscriber_id"),
        text_or_default(a, "name", "NULL").alias("name"),
        text_or_default(a, "phone_number", "NULL").alias("phone_number"),
        text_or_default(a, "plan_type", "NULL").alias("plan_type"),
        text_or_default(a, "region", "NULL").alias("region"),
        from_epoch_days(_int_or_zero(a, "join_date")).alias("join_date"),
        text_or_default(a, "status", "NULL").alias("status"),
    ]


def _tower_ok(a: Column) -> Column:
    text_ok = (~(_present(a, "location") & a["location"].isNull())
               & ~(_present(a, "region") & a["region"].isNull()))
    return _int_ok(a, "tower_id") & _int_ok(a, "capacity") & text_ok


def _tower_project(a: Column) -> list[Column]:
    return [
        _int_or_zero(a, "tower_id").alias("tower_id"),
        F.coalesce(a["location"], F.lit("")).alias("location"),
        _int_or_zero(a, "capacity").alias("capacity"),
        F.coalesce(a["region"], F.lit("")).alias("region"),
    ]


def _amount_ok(a: Column) -> Column:
    typed = amount_from_text(a["amount"])
    return ~_present(a, "amount") | F.coalesce(typed.isNotNull(), F.lit(False))


def _bill_ok(a: Column) -> Column:
    return (_int_ok(a, "bill_id") & _int_ok(a, "subscriber_id") & _amount_ok(a)
            & _int_ok(a, "bill_date", required=True, sql_type="long"))


def _bill_project(a: Column) -> list[Column]:
    return [
        _int_or_zero(a, "bill_id").alias("bill_id"),
        _int_or_zero(a, "subscriber_id").alias("subscriber_id"),
        F.when(~_present(a, "amount"), F.lit(0).cast("decimal(12,2)"))
         .otherwise(amount_from_text(a["amount"])).alias("amount"),
        from_epoch_us(int_from_text(a["bill_date"], "long")).alias("bill_date"),
        text_or_default(a, "status", "unpaid").alias("status"),
    ]


SUBSCRIBERS = ChangeTable(SUBSCRIBERS_TOPIC, "subscriber_id", _subscriber_ok, _subscriber_project,
                          ("subscriber_id", "name", "phone_number", "plan_type", "region",
                           "join_date", "status"))
TOWERS = ChangeTable(TOWERS_TOPIC, "tower_id", _tower_ok, _tower_project,
                     ("tower_id", "location", "capacity", "region"))
BILLS = ChangeTable(BILLS_TOPIC, "bill_id", _bill_ok, _bill_project,
                    ("bill_id", "subscriber_id", "amount", "bill_date", "status"))
TABLES = {t.topic: t for t in (SUBSCRIBERS, TOWERS, BILLS)}


def _complete_event(payload: Column) -> Column:
    """The parts of an event that has a row image and both capture times; else null.

    Read as the only item of an array, text with anything after the object is refused,
    except after a ``]``: such text is left to the strict parse, as are repeated names.
    """
    items = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), _EVENT_SCHEMA,
                        {"allowSingleQuotes": "false"})
    # All text stands before the second place of a name that comes once.
    named_once = reduce(Column.__and__, (F.substring_index(payload, f'"{name}"', 2) == payload
                                         for name in ("before", "after", "op")))
    return F.transform(F.array(items), lambda x: F.when(
        (F.size(x) == 1) & ~payload.contains("]") & named_once & x[0]["after"].isNotNull()
        & x[0]["ts_ms"].isNotNull() & x[0]["source"]["ts_ms"].isNotNull(), x[0]))[0]


def decode_changes(feed: DataFrame) -> DataFrame:
    """Decode change events; one row per input row.

    A complete event is parsed once.  Others (deletes, faulty ones) need separate
    parses of the envelope, its times and the row image.

    Output columns: message identity, ``broker_ts``, ``outcome``,
    ``reject_reason``, ``payload`` (rejects only), ``op``, ``ts_ms``
    (timestamp), ``source_ts_ms`` and ``capture_ts_ms`` (raw epoch ms),
    ``after`` and ``before`` (row images as ``map<string,string>``).
    """
    payload = F.col("payload")
    staged = feed.select("topic", "partition_id", "msg_offset", "broker_ts", "payload",
                         _complete_event(payload).alias("_event"))
    event = F.col("_event")
    staged = staged.select("*", F.when(event.isNull(), json_map(payload)).alias("_env"),
                           F.when(event.isNull(), F.from_json(payload, _ENVELOPE_SCHEMA))
                           .alias("_typed"))
    env, typed = F.col("_env"), F.col("_typed")
    capture_ts = F.coalesce(event["ts_ms"], typed["ts_ms"])
    source_ts = F.coalesce(event["source"]["ts_ms"], typed["source"]["ts_ms"])
    captured = F.col("topic").isin(*CAPTURED_TOPICS)

    with_images = staged.select(
        "topic", "partition_id", "msg_offset", "broker_ts", "payload",
        (event.isNull() & env.isNull()).alias("_not_object"),
        (event.isNull() & env["after"].isNull()).alias("_no_image"),
        F.when(event.isNull(), json_map(env["after"])).otherwise(event["after"]).alias("_after"),
        F.coalesce(event["before"], env["before"]).alias("_before_text"),
        F.coalesce(event["op"], env["op"], F.lit("None")).alias("op"),
        F.when(capture_ts.between(*EPOCH_MS_RANGE), capture_ts).alias("capture_ts_ms"),
        F.when(source_ts.between(*EPOCH_MS_RANGE), source_ts).alias("source_ts_ms"),
    ).withColumn("before", F.when(F.col("_before_text").isNotNull(),
                                  json_map(F.col("_before_text"))))
    image_ok = F.lit(True)
    for topic, table in TABLES.items():
        image_ok = (F.when(F.col("topic") == topic, table.image_ok(F.col("_after")))
                    .otherwise(image_ok))
    is_delete = F.col("_no_image")
    reason = (F.when(F.col("_not_object"), F.lit("malformed"))
              .when(F.col("capture_ts_ms").isNull(), F.lit("bad_envelope"))
              .when(is_delete, F.lit(None))
              .when(F.col("_after").isNull(), F.lit("bad_field"))
              .when(~F.coalesce(image_ok, F.lit(False)), F.lit("bad_field")))
    outcome = (F.when(~captured, F.lit("ignored"))
               .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when(is_delete, F.lit("deleted"))
               .otherwise(F.lit("accepted")))
    decoded = (with_images
               .withColumn("reject_reason", F.when(captured, reason))
               .withColumn("outcome", outcome)
               .select("topic", "partition_id", "msg_offset", "broker_ts", "outcome",
                       "reject_reason",
                       F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload"),
                       "op", from_epoch_ms(F.col("capture_ts_ms")).alias("ts_ms"),
                       "capture_ts_ms", "source_ts_ms",
                       F.col("_after").alias("after"), "before"))
    return parsed_once(decoded, ("topic", "partition_id", "msg_offset", "broker_ts"))


def decoded_changes(feed: DataFrame) -> DataFrame:
    """Decode a change dump, one row per distinct message.

    Repeated dump rows are removed before decoding (the decoded row images
    are maps, which cannot be compared), keeping only the columns decoding
    needs.
    """
    raw = feed.select("topic", "partition_id", "msg_offset", "broker_ts", "payload")
    return decode_changes(distinct_messages(raw))


def table_changes(decoded: DataFrame, table: ChangeTable, keep_meta: bool = True) -> DataFrame:
    """Accepted changes of one table as typed changelog rows.

    Columns: ``partition_id``, ``msg_offset``, the table's columns, ``op``,
    ``ts_ms`` and, with ``keep_meta``, ``broker_ts`` (arrival time, used to
    replay what had landed at a past moment).
    """
    rows = decoded.where((F.col("topic") == table.topic) & (F.col("outcome") == "accepted"))
    meta = [F.col("broker_ts")] if keep_meta else []
    return rows.select("partition_id", "msg_offset", *table.project(F.col("after")),
                       "op", "ts_ms", *meta)


def table_deletes(decoded: DataFrame, table: ChangeTable) -> DataFrame:
    """Delete events of one table: the key from ``before`` and the event order."""
    rows = decoded.where((F.col("topic") == table.topic) & (F.col("outcome") == "deleted"))
    return (rows.select(int_from_text(F.col("before")[table.key]).alias(table.key),
                        "partition_id", "msg_offset", "ts_ms", "broker_ts")
            .where(F.col(table.key).isNotNull()))


def change_rejects(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("outcome") == "rejected")
            .select("topic", "partition_id", "msg_offset", "payload", "reject_reason"))
