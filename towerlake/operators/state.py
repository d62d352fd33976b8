"""Current and historical state of a table rebuilt from its changelog.

Changelog rows are ordered per key by ``(ts_ms, msg_offset)``: capture time
first, then the position in the topic partition (changes to one key stay in
one partition in commit order), so two changes with the same ``ts_ms`` are
ordered by offset.  ``partition_id`` only makes the order total.

All functions here are per-key aggregations or per-key windows: they shuffle
once on the key, and the per-key work is bounded by the number of changes of
that key, never by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_ORDER = ("ts_ms", "msg_offset", "partition_id")
SLICE_SECONDS = 60
"""Length of the slices of time in which facts and versions of a key are merged."""


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def latest_state(changes: DataFrame, key: str, columns: list[str],
                 as_of: str | Column | None = None) -> DataFrame:
    """Newest changelog row per key, optionally among changes before ``as_of``.

    ``max_by`` runs as a partial (map-side) aggregation, so a key with many
    changes never gathers them in one place.
    """
    if as_of is not None:
        bound = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
        changes = changes.where(F.col("ts_ms") < bound)
    row = F.struct(*[F.col(c) for c in columns])
    return (changes.groupBy(key)
            .agg(F.max_by(row, _order_struct()).alias("_latest"))
            .select("_latest.*"))


def latest_state_with_deletes(changes: DataFrame, deletes: DataFrame, key: str,
                              columns: list[str]) -> DataFrame:
    """Newest event per key among images and deletes; keys whose newest event
    is a delete give no row.  Deletes of keys never imaged give nothing."""
    images = changes.select(*columns, *[c for c in EVENT_ORDER if c not in columns],
                            F.lit(False).alias("_deleted"))
    tombstones = deletes.select(
        *[F.col(c) if c == key or c in EVENT_ORDER
          else F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in columns],
        *[c for c in EVENT_ORDER if c not in columns],
        F.lit(True).alias("_deleted"))
    events = images.unionByName(tombstones)
    row = F.struct(*[F.col(c) for c in columns], F.col("_deleted"))
    latest = (events.groupBy(key)
              .agg(F.max_by(row, _order_struct()).alias("_latest"),
                   F.max(F.when(~F.col("_deleted"), F.lit(1))).alias("_imaged"))
              .where(F.col("_imaged").isNotNull() & ~F.col("_latest._deleted")))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in columns])


def version_history(changes: DataFrame, deletes: DataFrame, key: str,
                    attributes: list[str]) -> DataFrame:
    """Validity intervals of every distinct version of each key.

    Events per key (images and deletes) are taken in event order.  An image
    equal in ``attributes`` to the previous event's image is a redelivery or
    a no-op update and is dropped; an image after a delete always starts a
    new version.  Each kept image is valid from its ``ts_ms`` until the next
    kept image or delete of the key (``valid_to`` null when none).

    Output: ``key``, ``version_offset`` (the image's ``msg_offset``), the
    attributes, ``valid_from``, ``valid_to``, ``is_current``.
    """
    images = changes.select(key, *[c for c in attributes if c != key],
                            *EVENT_ORDER, F.lit(False).alias("_deleted"))
    tombstones = deletes.select(
        key, *[F.lit(None).cast(changes.schema[c].dataType).alias(c)
               for c in attributes if c != key],
        *EVENT_ORDER, F.lit(True).alias("_deleted"))
    events = images.unionByName(tombstones)
    attrs = F.struct(*[F.col(c) for c in attributes if c != key])
    by_key = Window.partitionBy(key).orderBy(*EVENT_ORDER)
    staged = (events.withColumn("_prev_attrs", F.lag(attrs).over(by_key))
              .withColumn("_prev_deleted", F.lag("_deleted").over(by_key)))
    repeated = (~F.col("_deleted") & F.col("_prev_deleted").isNotNull()
                & ~F.col("_prev_deleted") & F.col("_prev_attrs").eqNullSafe(attrs))
    kept = staged.where(~repeated)
    valid_to = F.lead("ts_ms").over(by_key)
    versions = kept.withColumn("valid_to", valid_to).where(~F.col("_deleted"))
    return versions.select(
        key, F.col("msg_offset").alias("version_offset"),
        *[c for c in attributes if c != key],
        F.col("ts_ms").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def _slice(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / SLICE_SECONDS)


def sliced_versions(looked_up: DataFrame, history: DataFrame, fact_key: str, key: str, at: str
                    ) -> DataFrame:
    """Versions by key and slice of time: those that start in it and the one it starts with.

    The first version of a slice is added only where ``looked_up`` has a row.  It is
    found in a line of all versions and looked-up slices of a key, whose length is
    bounded by time, not by the number of facts.
    """
    version = F.struct(*[F.col(c) for c in history.columns if c != key])
    starts = history.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_at"), version.alias("_version"))
    wanted = (looked_up.where(F.col(fact_key).isNotNull() & F.col(at).isNotNull())
              .select(F.col(fact_key).alias("_key"), _slice(F.col(at)).alias("_slice")).distinct()
              .withColumn("_at", F.timestamp_seconds(F.col("_slice") * SLICE_SECONDS)))
    in_order = (Window.partitionBy("_key")
                .orderBy("_at", F.col("_slice").asc_nulls_first(),
                         F.col("_version.valid_to").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = (wanted.unionByName(starts, allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(in_order))
             .where(F.col("_slice").isNotNull() & F.col("_version").isNotNull()))
    return first.unionByName(starts.withColumn("_slice", _slice(F.col("_at"))))


def join_valid_version(facts: DataFrame, history: DataFrame, fact_key: str, key: str,
                       at: str, looked_up: DataFrame | None = None) -> DataFrame:
    """Attach to each fact row the version of ``key`` valid at time ``at``.

    Facts and versions are merged in time order, within slices of a key's time: each
    fact takes the last version that started by then, if it is still valid.  So a fact
    never meets all versions of its key, and a key with very many facts is spread over
    many tasks.  Facts with no valid version, key or time are dropped.  ``looked_up``
    may name a cheaper table that holds the keys and times of all ``facts``.
    """
    versions = sliced_versions(facts if looked_up is None else looked_up, history,
                               fact_key, key, at)
    rows = facts.where(F.col(fact_key).isNotNull() & F.col(at).isNotNull()).withColumns(
        {"_key": F.col(fact_key), "_slice": _slice(F.col(at)), "_at": F.col(at),
         "_fact": F.lit(True)})
    in_order = (Window.partitionBy("_key", "_slice")
                .orderBy("_at", F.col("_fact").asc_nulls_first(),
                         F.col("_version.valid_to").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.unionByName(versions, allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(in_order))
             .where(F.col("_fact") & F.col("_version").isNotNull()))
    ends = F.col("_version.valid_to")
    return (found.where(ends.isNull() | (F.col("_at") < ends))
            .select(*facts.columns, "_version.*"))
