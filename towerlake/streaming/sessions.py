"""Streaming session windows per subscriber that accept late calls of any age.

Spark's ``session_window`` needs append mode and a watermark, which would
drop late calls.  Here each subscriber's state is its list of sessions; a
micro-batch merges the new calls into it and emits the sessions that changed
plus a tombstone for every session absorbed by a merge, so the sink can
replace them.  A call covers ``[call_start, call_start + gap)``; calls whose
covers overlap, directly or through other calls, form one session.

State grows with the sessions of a subscriber (no watermark bounds it).  Calling
Python costs about as much for one subscriber as for many, so those with
neighbouring ids share one call and one state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ship this module's functions to Python workers by value, so executors need
# only pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOUR_BITS = 4
"""Subscribers whose ids differ in these low bits only are handled together."""
SESSION_OUTPUT = "subscribers_id int, started long, ended long, calls long, deleted boolean"
SESSION_STATE = ("subscribers array<int>, starts array<long>, lasts array<long>, "
                 "counts array<long>")

Session = tuple[int, int, int, int]
"""Subscriber, first start, last start (both in microseconds) and number of calls."""


def merge_sessions(sessions: list[Session], gap_us: int) -> list[Session]:
    """Merge the sessions of each subscriber whose covers overlap."""
    merged = []
    for who, start, last, calls in sorted(sessions):
        if merged and merged[-1][0] == who and start < merged[-1][2] + gap_us:
            _, first, latest, before = merged[-1]
            merged[-1] = (who, first, max(latest, last), before + calls)
        else:
            merged.append((who, start, last, calls))
    return merged


def session_updater(gap_seconds: int):
    gap_us = gap_seconds * 1_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
               ) -> Iterator[pd.DataFrame]:
        old = list(zip(*state.get)) if state.exists else []
        new = []
        for calls in batches:
            starts = calls["call_start"].astype("datetime64[us]").astype("int64").tolist()
            new += [(who, at, at, 1) for who, at in zip(calls["subscribers_id"].tolist(), starts)]
        sessions = merge_sessions(old + new, gap_us)
        state.update(tuple(map(list, zip(*sessions))))
        changed = [(who, start, last + gap_us, calls, False)
                   for who, start, last, calls in set(sessions).difference(old)]
        gone = {s[:2] for s in old}.difference(s[:2] for s in sessions)
        yield pd.DataFrame(changed + [(who, start, start, 0, True) for who, start in gone],
                           columns=["subscribers_id", "started", "ended", "calls", "deleted"])

    return update


def session_changes(calls: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Streaming session changes of ``calls`` (``subscribers_id``, ``call_start``)."""
    changes = (calls.select("subscribers_id", "call_start",
                            F.shiftright("subscribers_id", NEIGHBOUR_BITS).alias("neighbours"))
               .groupBy("neighbours")
               .applyInPandasWithState(session_updater(gap_seconds), SESSION_OUTPUT, SESSION_STATE,
                                       "update", GroupStateTimeout.NoTimeout))
    return changes.select("subscribers_id", F.timestamp_micros("started").alias("session_start"),
                          F.when(~F.col("deleted"), F.timestamp_micros("ended")).alias("session_end"),
                          "calls", "deleted")
