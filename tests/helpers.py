"""Builders of small feed tables for tests."""

from __future__ import annotations

import datetime as dt

from towerlake.sources.feeds import FEED_SCHEMA

BASE_TS = dt.datetime(2024, 1, 2, 12, 0, 0)


def feed(spark, topic: str, payloads: list, start_offset: int = 0, partition: int = 0,
         broker_ts: list | None = None):
    """A message dump with one row per payload, consecutive offsets."""
    rows = []
    for i, payload in enumerate(payloads):
        ts = broker_ts[i] if broker_ts else BASE_TS + dt.timedelta(seconds=i)
        rows.append((topic, partition, start_offset + i, None, payload, ts))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def by_offset(df):
    return {r["msg_offset"]: r.asDict() for r in df.collect()}


class State:
    """Keeps a group's streaming state in memory."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value
