"""Live views count messages however old they are when they arrive."""

import datetime as dt

from tests.helpers import feed
from towerlake.streaming.live import live_calls


def test_a_message_older_than_the_newest_counts_once(spark, tmp_path):
    payload = '{"call_id":"a","call_start":"2026-03-02T10:00:00","tower_id":1}'
    days = [dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 5)]
    for offset, day in enumerate(days):
        rows = feed(spark, "telecom.cdr", [payload], start_offset=offset, broker_ts=[day])
        rows.unionByName(rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    source = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{tmp_path}/in"))
    counts = {}
    query = (live_calls(source).groupBy("tower_id").count().writeStream.outputMode("update")
             .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True)
             .foreachBatch(lambda df, _: counts.update({r[0]: r[1] for r in df.collect()})).start())
    query.awaitTermination()
    assert counts == {1: 2}
