"""Releasing calls without identities, coarse enough that many subscribers share each place.

A call is released with its tower and hour if enough subscribers called there then,
else with its region and hour, else with its region and day, else not at all.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions import call_hour
from towerlake.plans import views
from towerlake.session import run_folder, shared_dir

LEAST_SUBSCRIBERS = 10
SECRET_SETTING = "spark.towerlake.sharing.secret"
PLACE = ["call_date", "tower_region", "tower_id", "call_hour"]
LEVELS = [PLACE, ["call_date", "tower_region", "call_hour"], ["call_date", "tower_region"]]


def released_places(calls: DataFrame, least: int = LEAST_SUBSCRIBERS) -> DataFrame:
    """``PLACE`` and the ``level`` at which its calls are released; no row if never.

    Works on the distinct subscribers of each place, not on calls.
    """
    left = calls.select(*PLACE, "subscribers_id").distinct().checkpoint()
    released = []
    for level, columns in enumerate(LEVELS):
        enough = (left.select(*columns, "subscribers_id").distinct().groupBy(*columns)
                  .agg(F.count("*").alias("subscribers")).where(F.col("subscribers") >= least)
                  .select(*columns).checkpoint())
        released.append(left.select(*PLACE).distinct().join(enough, columns, "left_semi")
                        .withColumn("level", F.lit(level)))
        left = left.join(enough, columns, "left_anti")
    return released[0].unionByName(released[1]).unionByName(released[2])


def pseudonym(secret: str) -> Column:
    """A keyed digest of the subscriber and the released place (null columns left out)."""
    text = F.to_json(F.struct("subscribers_id", *PLACE))
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), text), 256)), 256)


def share_calls(silver: DataFrame, secret: str, least: int = LEAST_SUBSCRIBERS) -> DataFrame:
    """The calls that may be released, each place shared by ``least`` subscribers or more.

    The columns of ``PLACE`` must not be null, as in silver.  The secret stands in the
    query plan: have Spark's logs redact it (``spark.sql.redaction.string.regex``).
    """
    shared_dir(silver.sparkSession)
    calls = silver.select("call_date", "tower_region", "tower_id",
                          call_hour("call_start").alias("call_hour"), "call_type", "duration_sec",
                          "subscribers_id").checkpoint()
    coarse = {"tower_id": F.when(F.col("level") < 1, F.col("tower_id")),
              "call_hour": F.when(F.col("level") < 2, F.col("call_hour"))}
    return (calls.join(released_places(calls, least), PLACE).withColumns(coarse)
            .select(pseudonym(secret).alias("pseudonym"), *PLACE, "call_type", "duration_sec"))


def shareable_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Write the calls of all days that may be released to an export folder, and read it.

    The secret comes from the setting ``spark.towerlake.sharing.secret``.  Without it,
    a new one is made for this release and forgotten.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    folder = run_folder(spark, "shared-calls")
    share_calls(views.silver(spark, tables), secret).write.parquet(folder)
    return spark.read.parquet(folder)
