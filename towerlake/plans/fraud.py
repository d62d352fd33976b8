"""Signs of fraud in call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators.overlaps import open_elsewhere
from towerlake.plans import views


def clone_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribers who start calls in one region while another region still carries one.

    One phone cannot be in two places, so such calls point to a copied SIM card.
    One row per subscriber and day of the suspect calls.  Calls without a
    subscriber or a region tell nothing and are left out.
    """
    region = F.lower(F.trim("tower_region"))
    calls = (views.silver(spark, tables).where("subscribers_id <> 0")
             .select("subscribers_id", "call_start", "call_end", region.alias("region"))
             .where("region <> ''"))
    suspects = open_elsewhere(calls, "subscribers_id", "region", "call_start", "call_end")
    return (suspects.groupBy("subscribers_id", F.to_date("call_start").alias("call_date"))
            .agg(F.count("*").alias("suspect_calls"), F.min("call_start").alias("first_suspect")))
