"""Intervals of one key that are open at the same time in different places.

To know whether another place has an open interval at some moment, two numbers
suffice: the latest end seen so far, and the latest end in any place but that
one's.  A sweep in order of start keeps just these, so no two intervals are ever
joined, however many of a key overlap.

Keys are cut into slices of time.  Each slice starts with the two latest ends of
the slices before it, which come from one small summary per slice, so the
intervals of a very busy key are shared out among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 600


def _latest_ends(rows: DataFrame, group: list[str], at: str) -> DataFrame:
    """Add ``latest`` and ``other``: the latest (end, place) up to and with the row's
    own moment, and the latest of all places but that of ``latest``.

    Whenever an interval in another place meets the latest end so far, the one of
    the two that ends first is the loser; the latest loser is ``other``.
    """
    own = F.struct("end", "place")
    in_order = Window.partitionBy(*group).orderBy(at, "end", "place")
    so_far = Window.partitionBy(*group).orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    before = F.max(own).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", before)
            .withColumn("loser", F.when(F.col("before.place") != F.col("place"),
                                        F.least("before", own)))
            .withColumn("latest", F.max(own).over(so_far))
            .withColumn("other", F.max("loser").over(so_far))
            .drop("before", "loser"))


def _carried_over(rows: DataFrame, key: str) -> DataFrame:
    """For each slice, the two latest ends of different places before it, as rows at its start."""
    ends = rows.groupBy(key, "slice", "place").agg(F.max("end").alias("end"))
    latest = F.slice(F.sort_array(F.collect_list(F.struct("end", "place")), False), 1, 2)
    summary = (ends.groupBy(key, "slice").agg(latest.alias("ends"))
               .select(key, "slice", F.inline("ends")))
    states = (_latest_ends(summary, [key], "slice").groupBy(key, "slice")
              .agg(F.first("latest").alias("latest"), F.first("other").alias("other")))
    following = F.lead("slice").over(Window.partitionBy(key).orderBy("slice"))
    return (states.withColumn("start", following).where("start is not null")
            .select(key, F.col("start").alias("slice"), "start",
                    F.inline(F.array_compact(F.array("latest", "other")))))


def open_elsewhere(intervals: DataFrame, key: str, place: str, start: str, end: str,
                   slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The intervals at whose start another one of the same key is open in another place.

    An interval is open on ``[start, end)``; one whose end is null or not after its
    start is never open, but may start while others are.  Returns ``key``, ``start``
    and ``end`` (as named by the arguments) of each such interval, repeated rows each time.
    """
    starts = F.col(start)
    rows = intervals.select(
        F.col(key), starts.alias("start"), F.greatest(starts, end).alias("end"),
        F.col(place).alias("place"), F.col(end).alias("own_end"),
        F.timestamp_seconds(F.floor(F.unix_seconds(starts) / slice_seconds) * slice_seconds)
        .alias("slice"), F.lit(True).alias("own"))
    # Rows that arrive grouped by key alone would keep all slices of a key in one task.
    rows = rows.repartition(key, "slice")
    swept = _latest_ends(rows.unionByName(_carried_over(rows, key), allowMissingColumns=True),
                         [key, "slice"], "start")
    elsewhere = F.when(F.col("latest.place") != F.col("place"), F.col("latest.end")).otherwise(
        F.col("other.end"))
    return (swept.where(F.col("own") & (elsewhere > F.col("start")))
            .select(key, F.col("start").alias(start), F.col("own_end").alias(end)))
