"""Telling subscribers of changes to their phone number, plan or status.

The last known values of each subscriber are kept as state of the stream.  A notice
goes to the phone number known before the change, so that the owner of an account
learns when someone else takes it over.  Calling Python costs about as much for one
subscriber as for many, so those with neighbouring ids share one call and one state.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from towerlake.functions import int_from_text
from towerlake.operators import cdc
from towerlake.session import use_utc

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WATCHED = ("phone_number", "plan_type", "status")
MISSING = "NULL"
"""The changelog's word for a missing value."""
NOTICES = ("subscriber_id int, partition_id int, msg_offset long, field string, old_value string, "
           "new_value string, send_to string, changed_at timestamp")
NEIGHBOUR_BITS = 6
"""Subscribers whose ids differ in these low bits only are handled together."""
_STATE = ("subscriber_id array<int>, msg_offset array<long>, partition_id array<int>, "
          "changed array<long>, phone_number array<string>, plan_type array<string>, "
          "status array<string>")
_EVENT = ["subscriber_id", "msg_offset", "partition_id", "changed", "deleted", *WATCHED]
_UNKNOWN = (-2**63, -2**31, -2**63, *[MISSING] * len(WATCHED))
_FOUND = NOTICES.replace("changed_at timestamp", "changed long")


def _same(a: str, b: str) -> bool:
    return a.strip().lower() == b.strip().lower()


def find_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                 ) -> Iterator[pd.DataFrame]:
    """Notices for neighbouring subscribers' new events, taken in the order of their offsets.

    An event at or before its subscriber's last offset is a repeated message, one with an
    older time is stale; both change nothing.
    """
    states = {who: rest for who, *rest in zip(*state.get)} if state.exists else {}
    found = []
    events = pd.concat(list(batches))[_EVENT].sort_values(["msg_offset", "partition_id"])
    for who, offset, partition, changed, deleted, *values in events.itertuples(index=False, name=None):
        last_offset, last_partition, newest, *known = states.get(who, _UNKNOWN)
        if (offset, partition) <= (last_offset, last_partition):
            continue
        if changed >= newest:
            newest = changed
            if deleted:
                known = [MISSING] * len(WATCHED)
            else:
                send_to = None if known[0] == MISSING else known[0]
                for i, (field, old, new) in enumerate(zip(WATCHED, known, values)):
                    if new == MISSING:
                        continue
                    if old != MISSING and not _same(old, new):
                        found.append((who, partition, offset, field, old, new, send_to, changed))
                    known[i] = new
        states[who] = (offset, partition, newest, *known)
    state.update(tuple(map(list, zip(*((who, *rest) for who, rest in states.items())))))
    yield pd.DataFrame(found, columns=[c.split()[0] for c in _FOUND.split(", ")])


def change_notices(messages: DataFrame) -> DataFrame:
    """A stream of notices from a stream of change messages."""
    decoded = cdc.decode_changes(messages).where(
        (F.col("topic") == cdc.SUBSCRIBERS_TOPIC) & F.col("outcome").isin("accepted", "deleted"))
    events = decoded.select(
        "partition_id", "msg_offset", F.unix_micros("ts_ms").alias("changed"),
        (F.col("outcome") == "deleted").alias("deleted"),
        int_from_text(F.col("before")["subscriber_id"]).alias("deleted_id"),
        *cdc.SUBSCRIBERS.project(F.col("after")))
    events = events.withColumn("subscriber_id", F.when(F.col("deleted"), F.col("deleted_id"))
                               .otherwise(F.col("subscriber_id"))).where("subscriber_id <> 0")
    return (events.select(*_EVENT, F.shiftright("subscriber_id", NEIGHBOUR_BITS).alias("neighbours"))
            .groupBy("neighbours")
            .applyInPandasWithState(find_changes, _FOUND, _STATE, "append", GroupStateTimeout.NoTimeout)
            .withColumn("changed_at", F.timestamp_micros("changed")).drop("changed"))


def start_change_notices(messages: DataFrame, path: str, checkpoint: str,
                         handler: Callable[[DataFrame, int], None] | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Pass each micro-batch's notices to ``handler`` and then store them under ``path``.

    If the handler fails, so does the micro-batch.  It is repeated after a restart with
    the same notices and number, by which a handler can tell what it has already sent.
    """
    use_utc(messages.sparkSession)

    def write(notices: DataFrame, epoch_id: int) -> None:
        notices = notices.persist()
        try:
            if handler is not None:
                handler(notices, epoch_id)
            notices.write.mode("overwrite").parquet(f"{path}/batch_id={epoch_id}")
        finally:
            notices.unpersist()

    writer = (change_notices(messages).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
