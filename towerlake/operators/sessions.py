"""Sessionization and consecutive-call pairs per subscriber, without
gathering one subscriber's calls in one task.

A per-subscriber window over all calls would send a fleet account (which may
carry a large share of all calls) to a single task.  Instead the calls are
cut into (subscriber, time bucket) slices:

1. inside each slice, a window applies the rule locally;
2. per-slice summaries -- a handful of rows per slice -- are stitched across
   bucket boundaries with a per-subscriber window whose size is the number of
   slices, not the number of calls;
3. the stitched result is joined back to the calls on the slice key.

Both steps give exactly the result of one window over all of the
subscriber's calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def sessionize(calls: DataFrame, key: str, start: str, end: Column, gap_seconds: int,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Label each call with the start of its activity session.

    Calls of one ``key`` taken in ``start`` order; a call opens a new session
    when it starts more than ``gap_seconds`` after the latest ``end`` among
    the earlier calls of the current session.  Returns the calls with
    ``session_start`` and ``_end`` (the call's end used by the rule).

    Exactness of the stitching: the first call of a slice-local session sees
    as "earlier calls" exactly the earlier slice-local sessions, so applying
    the same rule to slice-local sessions (their first start and latest end)
    in start order decides whether it opens a global session; later calls of
    a local session never do, since the global running maximum of ends is at
    least the local one.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    c = calls.withColumn("_end", end).withColumn("_bucket", _bucket(F.col(start), bucket_seconds))
    # 1. local sessions inside each (key, bucket) slice
    local = Window.partitionBy(key, "_bucket").orderBy(start).rowsBetween(
        Window.unboundedPreceding, -1)
    prev_end = F.max("_end").over(local)
    c = c.withColumn("_opens", F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1)
                     .otherwise(0))
    running = Window.partitionBy(key, "_bucket").orderBy(start).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_local", F.sum("_opens").over(running))
    # 2. stitch local sessions across slices, per key, in start order
    summary = (c.groupBy(key, "_bucket", "_local")
               .agg(F.min(start).alias("_first"), F.max("_end").alias("_last")))
    across = Window.partitionBy(key).orderBy("_first", "_bucket", "_local")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("_last").over(before)
    summary = summary.withColumn(
        "_global_opens",
        F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0))
    summary = summary.withColumn(
        "_global", F.sum("_global_opens").over(across.rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)))
    starts = Window.partitionBy(key, "_global")
    summary = summary.withColumn("session_start", F.min("_first").over(starts))
    # 3. back to the calls on the slice key
    mapping = summary.select(key, "_bucket", "_local", "session_start")
    return c.join(mapping, [key, "_bucket", "_local"]).drop("_bucket", "_local", "_opens")


def consecutive_pairs(calls: DataFrame, key: str, order: list[str], carry: list[str],
                      bucket_ts: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each call of a ``key`` paired with the next one in ``order``.

    Output columns ``key``, ``a_<c>`` and ``b_<c>`` for each carried column.
    Pairs inside a slice come from ``lead``; the pair across a slice boundary
    joins the last call of a slice with the first call of the key's next
    non-empty slice, found with a window over per-slice summaries.
    """
    c = calls.withColumn("_bucket", _bucket(F.col(bucket_ts), bucket_seconds))
    row = F.struct(*[F.col(x) for x in carry])
    ordering = F.struct(*[F.col(x) for x in order])
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = (c.withColumn("_next", F.lead(row).over(w))
             .where(F.col("_next").isNotNull())
             .select(key, *[F.col(x).alias(f"a_{x}") for x in carry],
                     *[F.col(f"_next.{x}").alias(f"b_{x}") for x in carry]))
    edges = (c.groupBy(key, "_bucket")
             .agg(F.min_by(row, ordering).alias("_first"), F.max_by(row, ordering).alias("_last")))
    across = Window.partitionBy(key).orderBy("_bucket")
    boundary = (edges.withColumn("_next_first", F.lead("_first").over(across))
                .where(F.col("_next_first").isNotNull())
                .select(key, *[F.col(f"_last.{x}").alias(f"a_{x}") for x in carry],
                        *[F.col(f"_next_first.{x}").alias(f"b_{x}") for x in carry]))
    return inner.unionByName(boundary)


def session_summaries(calls: DataFrame, key: str, start: str, end: Column, gap_seconds: int,
                      seconds: str, item: str, bucket_seconds: int = BUCKET_SECONDS
                      ) -> DataFrame:
    """Sessions per ``key`` with their first start, latest end, call count,
    summed ``seconds`` and distinct ``item`` count, without labelling calls.

    Slice-local sessions are aggregated where the calls are (one shuffle of
    the calls), then stitched across slices as in ``sessionize``.  Distinct
    items are counted from (session, item) pairs, so a long session never
    gathers its item sets in one place.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    c = calls.withColumn("_end", end).withColumn("_bucket", _bucket(F.col(start), bucket_seconds))
    local = Window.partitionBy(key, "_bucket").orderBy(start).rowsBetween(
        Window.unboundedPreceding, -1)
    prev_end = F.max("_end").over(local)
    c = c.withColumn("_opens", F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1)
                     .otherwise(0))
    running = Window.partitionBy(key, "_bucket").orderBy(start).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_local", F.sum("_opens").over(running))
    summary = (c.groupBy(key, "_bucket", "_local")
               .agg(F.min(start).alias("_first"), F.max("_end").alias("_last"),
                    F.count(F.lit(1)).alias("_calls"),
                    F.sum(seconds).cast("long").alias("_seconds"),
                    F.collect_set(item).alias("_items")))
    across = Window.partitionBy(key).orderBy("_first", "_bucket", "_local")
    prev_last = F.max("_last").over(across.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn(
        "_global_opens",
        F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0))
    summary = summary.withColumn(
        "_global", F.sum("_global_opens").over(across.rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)))
    totals = (summary.groupBy(key, "_global")
              .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                   F.sum("_calls").alias("calls"), F.sum("_seconds").cast("long").alias("total")))
    items = (summary.select(key, "_global", F.explode("_items").alias("_item"))
             .groupBy(key, "_global").agg(F.count_distinct("_item").alias("items")))
    return (totals.join(items, [key, "_global"], "left")
            .select(key, "session_start", "session_end", "calls", "total",
                    F.coalesce("items", F.lit(0)).cast("long").alias("items")))
