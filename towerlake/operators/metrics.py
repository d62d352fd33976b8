"""Traffic metrics per tower and hour (the gold layer) and related rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions import call_hour

GOLD_KEY = ["tower_region", "tower_id", "call_hour"]
GOLD_COLUMNS = GOLD_KEY + ["total_calls", "avg_duration", "max_duration", "min_duration",
                           "unique_subscribers", "voice_calls", "video_calls", "sms_calls"]
# Call types counted in their own gold columns, as (call_type, column name).
COUNTED_TYPES = (("voice", "voice_calls"), ("video", "video_calls"), ("sms", "sms_calls"))


def gold_hourly(silver: DataFrame, extra_types: tuple[tuple[str, str], ...] = (),
                by_day: bool = False) -> DataFrame:
    """Aggregate silver calls per tower region, tower and start hour.

    A call counts wholly in the hour it starts.  ``total_calls`` counts rows
    (repeated calls count each time); type counts compare ``call_type``
    exactly.  Counts are 32-bit and the mean a 32-bit float.  The exact
    distinct subscriber count makes this two shuffles; both pre-aggregate
    map-side, so a hot tower or subscriber never gathers raw rows in one task.
    With ``by_day`` the ``call_date`` column is kept as well.
    """
    keys = [F.col("tower_region"), F.col("tower_id"), call_hour("call_start").alias("call_hour")]
    if by_day:
        keys.append(F.col("call_date"))
    types = COUNTED_TYPES + tuple(extra_types)
    aggs = [
        F.count(F.lit(1)).cast("int").alias("total_calls"),
        F.avg("duration_sec").cast("float").alias("avg_duration"),
        F.max("duration_sec").cast("int").alias("max_duration"),
        F.min("duration_sec").cast("int").alias("min_duration"),
        F.count_distinct("subscribers_id").cast("int").alias("unique_subscribers"),
    ] + [F.count_if(F.col("call_type") == F.lit(t)).cast("int").alias(name) for t, name in types]
    out = GOLD_COLUMNS + [name for _, name in extra_types] + (["call_date"] if by_day else [])
    return silver.groupBy(*keys).agg(*aggs).select(*out)
