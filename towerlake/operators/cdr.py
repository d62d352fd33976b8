"""Decoding call detail records (CDRs) from their JSON messages.

A CDR message is ``{"call_id", "subscribers_id", "call_start", "call_end",
"duration_sec", "call_type", "tower_id"}``.  Decoding applies the landing
rules of the call ingest:

* rejected: a null or empty payload (``empty``); text that is not a JSON
  object (``malformed``); an object whose ``subscribers_id``,
  ``duration_sec`` or ``tower_id`` holds anything but a JSON integer within
  32 bits, quoted numbers and empty text included (``bad_number``);
* defaults: those three integers absent or JSON null become 0; ``call_id``
  absent, null or empty becomes the text ``'NULL'``; ``call_type`` absent,
  null or empty becomes null; times are ISO text read as UTC and cut to whole
  seconds, null when absent, empty or unparseable.

Unknown fields are ignored.  Everything is a JVM expression.  A message with
all seven fields is parsed once, into a typed struct.  Only others need two
more parses: a ``map<string,string>`` (presence, nulls, text) and a struct of
the numbers (JSON integers only).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions import json_map, parse_call_time, parsed_once, text_or_default
from towerlake.sources import distinct_messages

CDR_INT_FIELDS = ("subscribers_id", "duration_sec", "tower_id")
CDR_TEXT_FIELDS = ("call_id", "call_start", "call_end", "call_type")
CDR_FIELDS = ("call_id", "subscribers_id", "call_start", "call_end", "duration_sec",
              "call_type", "tower_id")
CALL_COLUMNS = ["call_id", "subscribers_id", "call_start", "call_end", "duration_sec",
                "call_type", "tower_id"]
# Columns of the landing (hot) table, in order.
HOT_COLUMNS = ["partition_id", "msg_offset"] + CALL_COLUMNS

INTEGER_TEXT = r"\A-?[0-9]+\z"
_TYPED_SCHEMA = "subscribers_id int, duration_sec int, tower_id int"
_CALL_SCHEMA = ("array<struct<call_id: string, subscribers_id: int, call_start: string, "
                "call_end: string, duration_sec: int, call_type: string, tower_id: int>>")
# Message columns carried unchanged through decoding.
RAW_COLUMNS = ("topic", "partition_id", "msg_offset", "broker_ts")


def _bad_number(m: Column, typed: Column, field: str) -> Column:
    """Present, not JSON null, yet not readable as a 32-bit JSON integer."""
    return m[field].isNotNull() & typed[field].isNull()


def reject_reason(payload: Column, m: Column, typed: Column) -> Column:
    """First rule a CDR message breaks, or null when it is accepted."""
    bad = _bad_number(m, typed, CDR_INT_FIELDS[0])
    for field in CDR_INT_FIELDS[1:]:
        bad = bad | _bad_number(m, typed, field)
    return (F.when(payload.isNull() | (F.length(payload) == 0), F.lit("empty"))
            .when(m.isNull(), F.lit("malformed"))
            .when(bad, F.lit("bad_number")))


def _complete_call(payload: Column) -> Column:
    """The seven fields of a message that has them all, numbers as integers; else null.

    Read as the only item of an array, text with anything after the object is refused,
    except after a ``]``: such text is left to the strict parse.
    """
    items = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), _CALL_SCHEMA,
                        {"allowSingleQuotes": "false"})
    return F.transform(F.array(items), lambda x: F.when(
        (F.size(x) == 1) & ~payload.contains("]")
        & reduce(Column.__and__, (x[0][f].isNotNull() for f in CDR_FIELDS)), x[0]))[0]


def _call_values(m: Column | dict[str, Column], numbers: dict[str, Column]) -> dict[str, Column]:
    """The call columns of an accepted message, given its three numbers."""
    return {"call_id": text_or_default(m, "call_id", "NULL"),
            "subscribers_id": numbers["subscribers_id"],
            "call_start": parse_call_time(m["call_start"]),
            "call_end": parse_call_time(m["call_end"]),
            "duration_sec": numbers["duration_sec"],
            "call_type": F.nullif(m["call_type"], F.lit("")),
            "tower_id": numbers["tower_id"]}


def repair_numbers(rejects: DataFrame) -> DataFrame:
    """Calls from ``bad_number`` rejects whose faulty numbers are integers sent as text.

    Empty text counts as 0.  A message with any other fault gives no row.  All columns
    but ``payload`` and ``reject_reason`` are kept beside the call's.
    """
    kept = [c for c in rejects.columns if c not in ("payload", "reject_reason")]
    staged = rejects.where("reject_reason = 'bad_number'").select(
        *kept, json_map("payload").alias("_m"),
        F.from_json("payload", _TYPED_SCHEMA).alias("_t"))
    m, typed = F.col("_m"), F.col("_t")
    numbers = {field: F.when(typed[field].isNotNull(), typed[field])
               .when(m[field].isNull() | (m[field] == ""), F.lit(0))
               .when(m[field].rlike(INTEGER_TEXT), m[field].try_cast("int"))
               for field in CDR_INT_FIELDS}
    calls = staged.select(*kept, *[v.alias(name) for name, v in _call_values(m, numbers).items()])
    return parsed_once(calls, tuple(kept)).dropna(subset=list(CDR_INT_FIELDS))


def decode_cdr(messages: DataFrame, keep_payload: str = "rejects") -> DataFrame:
    """Decode CDR messages; one output row per input row.

    Output: the message identity and ``broker_ts``, ``reject_reason`` (null
    for accepted messages), the seven typed call columns (null on rejects)
    and ``payload`` -- kept for rejects only by default (``"rejects"``), for
    all rows (``"all"``) or dropped (``"none"``), so that accepted calls do
    not carry their raw text through later shuffles.
    """
    payload = F.col("payload")
    staged = messages.select("topic", "partition_id", "msg_offset", "broker_ts", "payload",
                             _complete_call(payload).alias("_call"))
    call = F.col("_call")
    staged = staged.select("*", F.when(call.isNull(), json_map(payload)).alias("_map"),
                           F.when(call.isNull(), F.from_json(payload, _TYPED_SCHEMA)).alias("_t"))
    m = {f: F.coalesce(call[f], F.col("_map")[f]) for f in CDR_TEXT_FIELDS}
    typed = {f: F.coalesce(call[f], F.col("_t")[f]) for f in CDR_INT_FIELDS}
    # A column of its own, so that each message is judged once and not for every field.
    judged = staged.withColumn("reject_reason", F.when(
        call.isNull(), reject_reason(payload, F.col("_map"), F.col("_t"))))
    ok = F.col("reject_reason").isNull()
    numbers = {field: F.coalesce(typed[field], F.lit(0)) for field in CDR_INT_FIELDS}
    columns = [
        "topic", "partition_id", "msg_offset", "broker_ts",
        "reject_reason",
        *[F.when(ok, value).alias(name) for name, value in _call_values(m, numbers).items()],
    ]
    if keep_payload == "all":
        columns.append(F.col("payload"))
    elif keep_payload == "rejects":
        columns.append(F.when(~ok, F.col("payload")).alias("payload"))
    elif keep_payload != "none":
        raise ValueError(f"keep_payload must be all, rejects or none, not {keep_payload!r}")
    return parsed_once(judged.select(*columns), RAW_COLUMNS)


def decoded_messages(feed: DataFrame) -> DataFrame:
    """Decode a CDR dump and keep one row per distinct message.

    Decoding is narrow (per row); the dedup shuffle then moves typed columns
    rather than raw payloads, except for the few rejects.
    """
    return distinct_messages(decode_cdr(feed))


def accepted_calls(decoded: DataFrame) -> DataFrame:
    """Accepted messages as landing rows (``HOT_COLUMNS`` plus ``broker_ts``)."""
    return (decoded.where(F.col("reject_reason").isNull())
            .select(*HOT_COLUMNS, "broker_ts"))


def rejected_calls(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: identity, raw payload, reason and ``broker_ts``."""
    return (decoded.where(F.col("reject_reason").isNotNull())
            .select("partition_id", "msg_offset", "payload", "reject_reason", "broker_ts"))


def field_default_flags(feed: DataFrame) -> DataFrame:
    """Per distinct accepted message, how each call field was missing.

    For every field ``f`` the columns ``f__absent``, ``f__json_null``,
    ``f__empty_text`` and ``f__unparseable`` (0 or 1) say why the landing
    rules had to fill in a default.
    """
    m = json_map(F.col("payload"))
    typed = F.from_json(F.col("payload"), _TYPED_SCHEMA)
    staged = feed.select(*["topic", "partition_id", "msg_offset", "payload"],
                         m.alias("_m"), typed.alias("_t"))
    m, typed = F.col("_m"), F.col("_t")
    flags = []
    for field in CDR_FIELDS:
        present = F.map_contains_key(m, F.lit(field))
        value = m[field]
        absent = ~present
        json_null = present & value.isNull()
        if field in CDR_INT_FIELDS:
            empty = F.lit(False)
        else:
            empty = value == F.lit("")
        if field in ("call_start", "call_end"):
            unparseable = (value != F.lit("")) & parse_call_time(value).isNull()
        else:
            unparseable = F.lit(False)
        for name, cond in (("absent", absent), ("json_null", json_null),
                           ("empty_text", empty), ("unparseable", unparseable)):
            flags.append(F.coalesce(cond, F.lit(False)).cast("long").alias(f"{field}__{name}"))
    accepted = reject_reason(F.col("payload"), m, typed).isNull()
    return distinct_messages(staged.where(accepted).select("topic", "partition_id",
                                                           "msg_offset", *flags))


def default_counts(flags: DataFrame) -> DataFrame:
    """Seven rows, one per call field, counting each kind of missing value."""
    sums = [F.sum(c).alias(c) for c in flags.columns if "__" in c]
    totals = flags.agg(*sums)
    stack_args = ", ".join(
        f"'{f}', `{f}__absent`, `{f}__json_null`, `{f}__empty_text`, `{f}__unparseable`"
        for f in CDR_FIELDS)
    return totals.select(F.expr(
        f"stack({len(CDR_FIELDS)}, {stack_args}) as (field, absent, json_null, empty_text, unparseable)"
    )).select("field", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("absent", "json_null", "empty_text", "unparseable")])
