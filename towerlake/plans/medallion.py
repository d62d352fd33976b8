"""Silver and gold reports for one run day, computed from the raw tables.

These are the read side of the daily job: the same operators the stored
layers are built with, evaluated directly so a day can be inspected without
touching the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import enrich
from towerlake.operators.metrics import gold_hourly as gold_metrics
from towerlake.operators.state import join_valid_version
from towerlake.plans import dimensions, views
from towerlake.plans.views import DEFAULT_RUN_DATE
from towerlake.session import shared_dir


def silver_calls(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's calls joined to the latest subscriber and tower images."""
    return views.silver(spark, tables, run_date)


def silver_rejects(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's calls kept out of silver because the call id is not a UUID."""
    return enrich.silver_rejects(enrich.calls_on_day(views.calls(spark, tables), run_date))


def gold_hourly(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The flagship: traffic metrics per tower region, tower and hour of one day."""
    return views.gold(spark, tables, run_date)


def gold_hourly_all_types(spark: SparkSession, tables: str,
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The flagship plus ``data_calls``, so per-type counts cover every type sent."""
    return gold_metrics(views.silver(spark, tables, run_date),
                        extra_types=(("data", "data_calls"),))


def silver_calls_as_of(spark: SparkSession, tables: str,
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's calls joined to the subscriber and tower versions valid when
    each call started."""
    calls = enrich.uuid_calls(enrich.calls_on_day(views.calls(spark, tables), run_date))
    return enrich_as_of(calls, dimensions.subscriber_history(spark, tables),
                        dimensions.tower_history(spark, tables))


def enrich_as_of(calls: DataFrame, subscriber_versions: DataFrame,
                 tower_versions: DataFrame, keep_status: bool = False) -> DataFrame:
    """Point-in-time enrichment of calls with versioned dimensions.

    The calls are stored first, because the joins read their keys and times as well.
    """
    shared_dir(calls.sparkSession)
    calls = calls.checkpoint()
    subs = subscriber_versions.select(
        "subscriber_id", F.col("name").alias("subscriber_name"), "plan_type",
        F.col("status").alias("subscriber_status"), "valid_from", "valid_to")
    with_subs = join_valid_version(calls, subs, "subscribers_id", "subscriber_id", "call_start")
    with_subs = with_subs.drop("valid_from", "valid_to")
    towers = tower_versions.select(
        "tower_id", F.col("location").alias("tower_location"),
        F.col("region").alias("tower_region"), "valid_from", "valid_to")
    both = join_valid_version(with_subs, towers, "tower_id", "tower_id", "call_start",
                              looked_up=calls)
    cols = list(enrich.SILVER_COLUMNS)
    out = both.withColumn("call_date", F.to_date("call_start"))
    if keep_status:
        cols.append("subscriber_status")
    return out.select(*cols)
