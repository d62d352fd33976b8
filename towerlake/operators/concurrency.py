"""Concurrent calls per tower over time.

A call is active on ``[call_start, call_end)``; calls without an end, or
ending at or before their start, are never active.  Each call becomes a +1
event at its start and a -1 event at its end.  Times are whole seconds, so
summing events per (tower, second) first bounds every later window by the
number of distinct seconds, however many calls a hot tower carries.  Running
counts are taken inside (tower, day) slices and offset by the net change of
the tower's earlier days, so no window spans a tower's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlake.session import shared_dir


def call_events(calls: DataFrame, keys: list[str]) -> DataFrame:
    """Net +1/-1 events per key and second: ``keys``, ``t``, ``delta``."""
    valid = calls.where(F.col("call_end").isNotNull() & (F.col("call_end") > F.col("call_start")))
    events = valid.select(*keys, F.explode(F.array(
        F.struct(F.col("call_start").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("call_end").alias("t"), F.lit(-1).alias("delta")))).alias("e"))
    return (events.groupBy(*keys, F.col("e.t").alias("t"))
            .agg(F.sum("e.delta").cast("long").alias("delta")))


def active_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Active calls right after each event instant (valid until the next one).

    Adds ``active`` to the events.  Per key, instants are grouped into UTC
    days; the running sum inside a day is offset by the sum of all deltas of
    the key's earlier days.
    """
    e = events.withColumn("_day", F.to_date("t"))
    day_totals = e.groupBy(*keys, "_day").agg(F.sum("delta").alias("_day_delta"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.withColumn("_offset", F.coalesce(F.sum("_day_delta").over(earlier),
                                                          F.lit(0)))
    inside = Window.partitionBy(*keys, "_day").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (e.join(offsets.select(*keys, "_day", "_offset"), [*keys, "_day"])
            .withColumn("active", F.col("_offset") + F.sum("delta").over(inside))
            .drop("_offset"))


def peak_concurrency(calls: DataFrame, keys: list[str], carry: tuple[str, ...] = ()
                     ) -> DataFrame:
    """Largest number of simultaneously active calls per key (0 if none).

    ``carry`` columns are constant per key (such as a tower's region) and are
    returned alongside, taken in the same pass that lists the keys.
    """
    events = call_events(calls, keys)
    running = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    peaks = (events.withColumn("active", F.sum("delta").over(running))
             .groupBy(*keys).agg(F.max("active").alias("peak")))
    present = calls.groupBy(*keys).agg(*[F.max(c).alias(c) for c in carry]) if carry \
        else calls.select(*keys).distinct()
    return (present.join(peaks, keys, "left")
            .select(*keys, *carry,
                    F.coalesce("peak", F.lit(0)).cast("int").alias("peak_concurrent")))


def over_capacity_periods(calls: DataFrame, capacity: DataFrame, key: str) -> DataFrame:
    """Maximal periods in which a key's active calls exceed its capacity.

    ``capacity`` has ``key`` and ``capacity``.  Returns ``key``,
    ``breach_start``, ``breach_end`` (half-open) and ``peak_concurrent``.

    A period starts at an instant where the count goes above capacity and
    ends at the first later instant where it comes back down.  Periods are
    numbered by counting starts (and ends) per key -- inside day slices with
    the counts of earlier days as offsets -- so each instant finds its
    period by number, never by comparing it with every period of the key.
    """
    counts = (active_counts(call_events(calls, [key]), [key])
              .join(capacity.select(key, "capacity"), key))
    over = F.col("active") > F.col("capacity")
    was_over = (F.col("active") - F.col("delta")) > F.col("capacity")
    flagged = (counts.withColumn("_over", over)
               .withColumn("_start", (over & ~was_over).cast("int"))
               .withColumn("_end", (~over & was_over).cast("int")))
    per_day = flagged.groupBy(key, "_day").agg(F.sum("_start").alias("_day_starts"),
                                               F.sum("_end").alias("_day_ends"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        key, "_day",
        F.coalesce(F.sum("_day_starts").over(earlier), F.lit(0)).alias("_start_offset"),
        F.coalesce(F.sum("_day_ends").over(earlier), F.lit(0)).alias("_end_offset"))
    inside = Window.partitionBy(key, "_day").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Stored once: the starts, the ends and the peaks below all read it.
    shared_dir(calls.sparkSession)
    numbered = (flagged.join(offsets, [key, "_day"])
                .withColumn("_run", F.col("_start_offset") + F.sum("_start").over(inside))
                .withColumn("_end_no", F.col("_end_offset") + F.sum("_end").over(inside))
                .select(key, "t", "active", "capacity", "_over", "_start", "_end", "_run",
                        "_end_no")).checkpoint()
    starts = numbered.where(F.col("_start") == 1).select(
        key, "_run", F.col("t").alias("breach_start"), "capacity")
    ends = numbered.where(F.col("_end") == 1).select(
        key, F.col("_end_no").alias("_run"), F.col("t").alias("breach_end"))
    peaks = (numbered.where(F.col("_over")).groupBy(key, "_run")
             .agg(F.max("active").cast("int").alias("peak_concurrent")))
    return (starts.join(ends, [key, "_run"]).join(peaks, [key, "_run"])
            .select(key, "breach_start", "breach_end", F.col("capacity").cast("int"),
                    "peak_concurrent"))
