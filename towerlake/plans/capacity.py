"""Capacity planning: concurrency against tower capacity, and traffic alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlake.operators.concurrency import over_capacity_periods, peak_concurrency
from towerlake.plans import views

ALERT_BASELINE_SECONDS = 24 * 3600
ALERT_MIN_BASELINE_ROWS = 6
ALERT_SIGMAS = 3.0


def tower_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Daily peak of concurrent calls per tower (among calls starting that
    day) against the tower's capacity."""
    silver = views.silver(spark, tables, None)
    peaks = peak_concurrency(silver, ["call_date", "tower_id"], carry=("tower_region",))
    capacity = views.current_towers(spark, tables).select("tower_id", "capacity")
    util = F.when(F.col("capacity") == 0, F.lit(None)).otherwise(
        F.col("peak_concurrent") / F.col("capacity"))
    return (peaks.join(capacity, "tower_id")
            .select("call_date", "tower_id", "tower_region", "peak_concurrent",
                    F.col("capacity").cast("int"), util.cast("double").alias("utilization")))


def capacity_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """Periods when a tower carried more concurrent calls than its capacity
    (towers of capacity 0 left out)."""
    silver = views.silver(spark, tables, None)
    capacity = (views.current_towers(spark, tables).where(F.col("capacity") != 0)
                .select("tower_id", "capacity"))
    return over_capacity_periods(silver.join(capacity.select("tower_id"), "tower_id"),
                                 capacity, "tower_id")


def flag_traffic_spikes(gold: DataFrame, baseline_seconds: int = ALERT_BASELINE_SECONDS,
                        min_rows: int = ALERT_MIN_BASELINE_ROWS,
                        sigmas: float = ALERT_SIGMAS) -> DataFrame:
    """Tower-hours whose calls exceed mean + ``sigmas`` sample deviations of
    the tower's rows in the preceding ``baseline_seconds``.

    The window is per tower over its hourly rows, so its size is bounded by
    hours, whatever the call volume.
    """
    t = F.unix_seconds("call_hour")
    w = (Window.partitionBy("tower_id").orderBy(t)
         .rangeBetween(-baseline_seconds, -1))
    scored = (gold.withColumn("baseline_hours", F.count("total_calls").over(w).cast("int"))
              .withColumn("baseline_mean", F.avg(F.col("total_calls").cast("double")).over(w))
              .withColumn("baseline_std", F.stddev_samp(F.col("total_calls").cast("double")).over(w)))
    return (scored.where((F.col("baseline_hours") >= min_rows)
                         & (F.col("total_calls") > F.col("baseline_mean")
                            + F.lit(sigmas) * F.col("baseline_std")))
            .select("tower_region", "tower_id", "call_hour", "total_calls", "baseline_mean",
                    "baseline_std", "baseline_hours"))


def usage_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic spikes over the gold rows of every day."""
    return flag_traffic_spikes(views.gold(spark, tables, None))


OUTAGE_MIN_EXPECTED_CALLS = 2.0


def find_outage_windows(gold: DataFrame, min_expected: float = OUTAGE_MIN_EXPECTED_CALLS
                        ) -> DataFrame:
    """Runs of consecutive hours in which a tower that normally carries calls
    at that hour of the day carried none.

    A tower's expectation for an hour of the day is its mean calls in that
    hour over all days from the first to the last of ``gold`` (hours without a
    row count as zero, and so do days on which the whole network was silent).
    Every hour of the covered days whose expectation reaches
    ``min_expected`` and which has no gold row is an outage hour; consecutive
    outage hours of a tower form one window.  The hour grid is towers x hours
    of the covered days, bounded by the network and the period, not by calls.
    """
    day = F.to_date("call_hour")
    first_day = gold.agg(F.min(day)).scalar()
    days = gold.agg(F.date_diff(F.max(day), F.min(day)) + 1).scalar()
    regions = gold.groupBy("tower_id").agg(F.max("tower_region").alias("tower_region"))
    expected = (gold.groupBy("tower_id", F.hour("call_hour").alias("hour_of_day"))
                .agg((F.sum("total_calls") / days).alias("expected"))
                .where(F.col("expected") >= min_expected))
    offsets = F.sequence(F.lit(0), (days - 1).cast("int"))
    hours = (expected.select("tower_id", "hour_of_day", "expected",
                             F.explode(offsets).alias("day_no"))
             .select("tower_id", "expected",
                     (F.date_add(first_day, F.col("day_no")).cast("timestamp")
                      + F.make_interval(hours=F.col("hour_of_day"))).alias("call_hour")))
    silent = hours.join(gold.select("tower_id", "call_hour"), ["tower_id", "call_hour"],
                        "left_anti")
    # Consecutive hours share (hour number - position in the tower's list).
    hour_no = F.floor(F.unix_seconds("call_hour") / 3600)
    position = F.row_number().over(Window.partitionBy("tower_id").orderBy("call_hour"))
    runs = silent.withColumn("_run", hour_no - position)
    return (runs.groupBy("tower_id", "_run")
            .agg(F.min("call_hour").alias("outage_start"),
                 F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum("expected").alias("expected_calls"))
            .join(regions, "tower_id")
            .select("tower_id", "tower_region", "outage_start",
                    (F.col("outage_start") + F.make_interval(hours=F.col("hours")))
                    .alias("outage_end"), "hours", "expected_calls"))


def tower_outage_windows(spark: SparkSession, tables: str,
                         min_expected: float = OUTAGE_MIN_EXPECTED_CALLS) -> DataFrame:
    """Outage windows of every tower over the gold rows of every day."""
    return find_outage_windows(views.gold(spark, tables, None), min_expected)
