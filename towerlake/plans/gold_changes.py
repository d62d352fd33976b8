"""Publishing what each daily run changed in gold, so that consumers keep an exact copy.

Publications are numbered.  What consumers hold follows from the publications so far,
and the next one is the difference between that and stored gold.  A publication counts
once it stands in the list of publications, which is written last.  One that failed is
made again under the same number, from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators.metrics import GOLD_COLUMNS, GOLD_KEY
from towerlake.plans import daily
from towerlake.plans.views import DEFAULT_RUN_DATE
from towerlake.storage import Layout

METRICS = [c for c in GOLD_COLUMNS if c not in GOLD_KEY]
CHANGE_COLUMNS = ["run_date", "op", *GOLD_COLUMNS]
CHANGE_SCHEMA = (
    "run_date date, op string, tower_region string, tower_id int, call_hour timestamp, "
    "total_calls int, avg_duration float, max_duration int, min_duration int, "
    "unique_subscribers int, voice_calls int, video_calls int, sms_calls int, "
    "publication int, call_date date")
PUBLICATIONS = "run_date date, publication int"


def apply_changes(changes: DataFrame) -> DataFrame:
    """The gold rows that a consumer of all ``changes`` holds."""
    newest = F.max_by(F.struct("op", *METRICS), "publication").alias("newest")
    return (changes.groupBy(*GOLD_KEY).agg(newest).where("newest.op = 'upsert'")
            .select(*GOLD_KEY, *[f"newest.{c}" for c in METRICS]))


def gold_difference(held: DataFrame, gold: DataFrame) -> DataFrame:
    """``op`` and gold columns of the rows that turn ``held`` into ``gold``."""
    sides = held.select(*GOLD_KEY, F.struct(*METRICS).alias("old")).unionByName(
        gold.select(*GOLD_KEY, F.struct(*METRICS).alias("new")), allowMissingColumns=True)
    rows = sides.groupBy(*GOLD_KEY).agg(F.first("old", ignorenulls=True).alias("old"),
                                        F.first("new", ignorenulls=True).alias("new"))
    return (rows.where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.when(F.col("new").isNull(), "delete").otherwise("upsert").alias("op"),
                    *GOLD_KEY, "new.*"))


def publish_changes(spark: SparkSession, layout: Layout, run_date: dt.date,
                    rebuilt: list[dt.date]) -> None:
    """Publish how the gold rows of rebuilt days differ from those published before.

    The changes go to the table ``gold_changes`` and, as JSON messages without null
    fields, one in a line, to text files in ``gold_messages``.
    """
    done = layout.read(spark, "gold_publications", PUBLICATIONS).agg(F.max("publication")).first()[0]
    number = 0 if done is None else done + 1
    inside = F.col("call_date").isin(rebuilt)
    earlier = (layout.read(spark, "gold_changes", CHANGE_SCHEMA)
               .where(inside & (F.col("publication") < number)))
    changes = (gold_difference(apply_changes(earlier),
                               spark.read.parquet(layout.path("gold")).where(inside))
               .withColumns({"run_date": F.lit(run_date), "call_date": F.to_date("call_hour")}))
    path = f"{layout.path('gold_changes')}/publication={number}"
    (changes.select(*CHANGE_COLUMNS, "call_date").write.mode("overwrite")
     .partitionBy("call_date").parquet(path))
    stored = layout.read(spark, "gold_changes", CHANGE_SCHEMA).where(F.col("publication") == number)
    (stored.select(F.to_json(F.struct(*CHANGE_COLUMNS)))
     .write.mode("overwrite").text(f"{layout.path('gold_messages')}/publication={number}"))
    (spark.createDataFrame([(run_date,)], "run_date date").write.mode("overwrite")
     .parquet(f"{layout.path('gold_publications')}/publication={number}"))


def publish_gold_changes(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE,
                         first_run_date: str = daily.FIRST_RUN_DATE) -> DataFrame:
    """All changes published after the daily runs from ``first_run_date`` to ``run_date``."""
    layout = daily.new_layout(spark, "gold-changes")
    daily.ingest_dumps(spark, tables, layout)
    for day in daily.schedule(first_run_date, run_date):
        daily.run_day(spark, layout, day,
                      then=lambda days, day=day: publish_changes(spark, layout, day, days))
    return layout.read(spark, "gold_changes", CHANGE_SCHEMA).select(*CHANGE_COLUMNS)
