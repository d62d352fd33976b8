"""Traffic reports over the silver calls of every day.

Most reports are one grouped aggregation, which Spark runs with map-side
partial aggregation: a hot tower or subscriber is pre-aggregated before the
shuffle.  Exact distinct counts become a two-level aggregation (also
pre-aggregated); per-day top lists use ``row_number`` filters, which Spark
turns into a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlake.functions import call_hour
from towerlake.plans import views

# Percentiles reported for call duration, as (fraction, column).
DURATION_PERCENTILES = ((0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec"))


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return views.silver(spark, tables, None)


def duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of duration per
    tower and day.

    ``percentile_disc`` is the smallest value whose cumulative share reaches
    the fraction, i.e. the nearest rank.  Its buffer is a value-to-count map,
    so a busy tower costs memory in distinct durations, not in calls.
    """
    aggs = [F.count(F.lit(1)).alias("calls")] + [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY duration_sec)").cast("int").alias(name)
        for q, name in DURATION_PERCENTILES]
    return _silver(spark, tables).groupBy("call_date", "tower_id").agg(*aggs)


def approx_duration_quantiles(spark: SparkSession, tables: str,
                              accuracy: int = 1000) -> DataFrame:
    """Duration percentiles per tower and day from a fixed-size quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error
    is at most ``1/accuracy`` of the group's rows (0.1 percent by default)
    and always returns a value that occurs in the group.
    """
    fractions = F.array(*[F.lit(q) for q, _ in DURATION_PERCENTILES])
    q = F.percentile_approx("duration_sec", fractions, accuracy)
    out = (_silver(spark, tables).groupBy("call_date", "tower_id")
           .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")))
    return out.select("call_date", "tower_id", "calls",
                      *[F.col("_q")[i].cast("int").alias(name)
                        for i, (_, name) in enumerate(DURATION_PERCENTILES)])


def approx_unique_subscribers(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Distinct subscribers per tower and day estimated with HyperLogLog++.

    The sketch has a fixed size per group (about 16k registers at 1 percent
    relative standard deviation) and merges map-side, so a hot tower costs
    no more than a quiet one.
    """
    return (_silver(spark, tables).groupBy("call_date", "tower_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct("subscribers_id", rsd).cast("long")
                 .alias("approx_subscribers")))


def plan_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, seconds and distinct subscribers per plan type and call type."""
    return (_silver(spark, tables).groupBy("plan_type", "call_type")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_sec").cast("long").alias("total_seconds"),
                 F.count_distinct("subscribers_id").alias("unique_subscribers")))


def subscriber_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Per subscriber over the whole period: calls, seconds, towers, first and last call."""
    return (_silver(spark, tables)
            .groupBy("subscribers_id", "subscriber_name", "plan_type")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_sec").cast("long").alias("total_seconds"),
                 F.count_distinct("tower_id").alias("towers_used"),
                 F.min("call_start").alias("first_call"),
                 F.max("call_start").alias("last_call")))


def region_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, seconds and distinct subscribers by day, tower region and call
    type, with subtotals per region and day and a grand total.

    ``level`` is the grouping id: 0 for (day, region, type), 1 for (day,
    region), 3 for day and 7 for all rows, so that a null call type in the
    data stays apart from a subtotal.
    """
    return (_silver(spark, tables)
            .rollup("call_date", "tower_region", "call_type")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_sec").cast("long").alias("total_seconds"),
                 F.count_distinct("subscribers_id").alias("unique_subscribers"))
            .select("call_date", "tower_region", "call_type", "level", "calls",
                    "total_seconds", "unique_subscribers"))


def tower_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traffic per tower with its busiest hour (earliest on ties)."""
    silver = _silver(spark, tables)
    hourly = (silver.groupBy("call_date", "tower_id", call_hour("call_start").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The largest (calls, -hour) picks the busiest hour, the earliest on ties.
    busy = (hourly.groupBy("call_date", "tower_id")
            .agg(F.max(F.struct("n", (-F.unix_seconds("hour")).alias("neg_hour"))).alias("_b"))
            .select("call_date", "tower_id",
                    F.timestamp_seconds(-F.col("_b.neg_hour")).alias("busy_hour"),
                    F.col("_b.n").alias("busy_hour_calls")))
    daily = (silver.groupBy("call_date", "tower_id", "tower_region")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.sum("duration_sec").cast("long").alias("total_seconds"),
                  F.avg("duration_sec").alias("avg_duration"),
                  F.count_distinct("subscribers_id").alias("unique_subscribers")))
    return (daily.join(busy, ["call_date", "tower_id"])
            .select("call_date", "tower_id", "tower_region", "calls", "total_seconds",
                    "avg_duration", "unique_subscribers", "busy_hour", "busy_hour_calls"))


def hourly_region_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per tower region and hour: calls, seconds, distinct subscribers, active towers."""
    return (_silver(spark, tables)
            .groupBy("tower_region", call_hour("call_start").alias("call_hour"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_sec").cast("long").alias("total_seconds"),
                 F.count_distinct("subscribers_id").alias("unique_subscribers"),
                 F.count_distinct("tower_id").alias("active_towers")))


def hour_of_day_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Average calls per hour of the day and region over the days with calls."""
    silver = _silver(spark, tables)
    days = silver.agg(F.count_distinct("call_date")).scalar()
    counts = (silver.groupBy("tower_region", F.hour("call_start").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("calls")))
    return counts.select("tower_region", "hour_of_day", "calls",
                         (F.col("calls") / days).cast("double").alias("avg_calls_per_day"))


def busiest_tower_hours(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """Top tower-hours by call count for each day (ties: tower, then hour)."""
    gold = views.gold(spark, tables, None, by_day=True)
    order = Window.partitionBy("call_date").orderBy(F.col("total_calls").desc(),
                                                    F.col("tower_id").asc(),
                                                    F.col("call_hour").asc())
    ranked = gold.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= top)
            .select("call_date", F.col("rank").cast("int"), "tower_id", "tower_region",
                    "call_hour", "total_calls", "unique_subscribers"))


def top_subscribers(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """Top subscribers by talk time for each day (ties: lower id first)."""
    daily = (_silver(spark, tables).groupBy("call_date", "subscribers_id")
             .agg(F.sum("duration_sec").cast("long").alias("total_seconds"),
                  F.count(F.lit(1)).alias("calls")))
    order = Window.partitionBy("call_date").orderBy(F.col("total_seconds").desc(),
                                                    F.col("subscribers_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= top)
            .select("call_date", F.col("rank").cast("int"), "subscribers_id",
                    "total_seconds", "calls"))


def roaming_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each subscriber's calls made from towers outside the home region."""
    home = views.current_subscribers(spark, tables).select(
        F.col("subscriber_id").alias("subscribers_id"), F.col("region").alias("home_region"))
    calls = _silver(spark, tables).join(home, "subscribers_id")
    away = F.when(F.col("tower_region") != F.col("home_region"), 1).otherwise(0)
    return (calls.groupBy("subscribers_id", "home_region")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum(away).cast("long").alias("away_calls"))
            .withColumn("away_share", (F.col("away_calls") / F.col("calls")).cast("double")))


def daily_active_subscribers(spark: SparkSession, tables: str, days: int = 7) -> DataFrame:
    """Distinct active subscribers per day and region, and over a trailing week.

    Each (subscriber, region, day) activity is spread to the ``days`` dates
    whose trailing window contains it, so the weekly count is one more
    grouped distinct count rather than a per-row window over subscribers.
    """
    active = (_silver(spark, tables).select("call_date", "tower_region", "subscribers_id")
              .distinct())
    daily = active.groupBy("call_date", "tower_region").agg(
        F.count(F.lit(1)).alias("active"))
    spread = active.select(
        F.explode(F.sequence(F.col("call_date"),
                             F.date_add(F.col("call_date"), days - 1))).alias("call_date"),
        "tower_region", "subscribers_id")
    weekly = spread.groupBy("call_date", "tower_region").agg(
        F.count_distinct("subscribers_id").alias("active_7d"))
    return daily.join(weekly, ["call_date", "tower_region"]).select(
        "call_date", "tower_region", F.col("active").cast("long"), "active_7d")


def approx_top_towers(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Towers carrying at least ``share`` of a day's calls.

    Per-tower daily counts are small (towers x days rows after map-side
    aggregation), so the heavy hitters are found from exact counts, which
    meets any approximation bound.
    """
    per_tower = (_silver(spark, tables).groupBy("call_date", "tower_id")
                 .agg(F.count(F.lit(1)).alias("approx_calls")))
    per_day = per_tower.groupBy("call_date").agg(F.sum("approx_calls").alias("day_calls"))
    return (per_tower.join(per_day, "call_date")
            .where(F.col("approx_calls") >= F.lit(share) * F.col("day_calls"))
            .select("call_date", "tower_id", "approx_calls", F.col("day_calls").cast("long")))


def audit_sample(spark: SparkSession, tables: str, fraction: float = 0.01,
                 seed: int | None = 17) -> DataFrame:
    """Keep each enriched call independently with probability ``fraction``."""
    return _silver(spark, tables).sample(withReplacement=False, fraction=fraction, seed=seed)
