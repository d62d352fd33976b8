"""Live views: late calls merge sessions; alerts and dedup emit once."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd

from towerlake.operators import cdc
from towerlake.plans import billing, live_views
from towerlake.sources import feeds
from towerlake.streaming import live, sessions
from tests.helpers import State, feed


def call(cid, sub, start):
    return json.dumps({"call_id": cid, "subscribers_id": sub, "call_start": start,
                       "call_end": start, "duration_sec": 0, "call_type": "voice",
                       "tower_id": 1})


def test_late_call_bridges_two_sessions(spark):
    work = tempfile.mkdtemp(prefix="towerlake-sessions-")
    src, path, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    # made-up calls: two sessions 40 minutes apart, then a late call between them
    feed(spark, "telecom.cdr", [call("a", 1, "2024-01-02T10:00:00"),
                                call("b", 1, "2024-01-02T10:40:00")]).write.parquet(src + "/1")

    def run():
        live.start_subscriber_sessions(spark, feeds.stream_feed(spark, src + "/*"), path,
                                       ckpt).awaitTermination()

    run()
    first = sorted((r["session_start"], r["calls"]) for r in spark.read.parquet(path).collect())
    assert first == [(dt.datetime(2024, 1, 2, 10, 0), 1), (dt.datetime(2024, 1, 2, 10, 40), 1)]
    feed(spark, "telecom.cdr", [call("c", 1, "2024-01-02T10:20:00")],
         start_offset=10).write.parquet(src + "/2")
    run()
    rows = spark.read.parquet(path).collect()
    assert [(r["session_start"], r["session_end"], r["calls"]) for r in rows] == [
        (dt.datetime(2024, 1, 2, 10, 0), dt.datetime(2024, 1, 2, 11, 10), 3)]


def test_dedup_keeps_the_earliest_message_across_batches(spark):
    work = tempfile.mkdtemp(prefix="towerlake-dedup-")
    src, path, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    uid = "00000000-0000-4000-8000-00000000000A"          # made up for the test
    t = dt.datetime(2024, 1, 2, 12, 0, 0)

    def batch(folder, offset, when, tower):
        body = json.dumps({"call_id": uid, "subscribers_id": 1, "call_start": "2024-01-02T11:00:00",
                           "duration_sec": 5, "tower_id": tower})
        feed(spark, "telecom.cdr", [body], start_offset=offset,
             broker_ts=[when]).write.parquet(f"{src}/{folder}")
        live.start_dedup_calls(spark, feeds.stream_feed(spark, src + "/*"), path,
                               ckpt).awaitTermination()
        return [(r["msg_offset"], r["tower_id"]) for r in live.first_messages(spark, path).collect()]

    assert batch("1", 10, t, 1) == [(10, 1)]
    assert batch("2", 11, t + dt.timedelta(hours=1), 2) == [(10, 1)]       # later redelivery
    assert batch("3", 5, t - dt.timedelta(hours=1), 3) == [(5, 3)]         # earlier message wins


def test_bills_after_a_history_of_zero_give_an_infinite_ratio(spark, tmp_path):
    def bill(number, amount, day):
        return json.dumps({"op": "c", "ts_ms": number, "after": {
            "bill_id": number, "subscriber_id": 1, "amount": amount,
            "bill_date": int(dt.datetime(2026, 3, day, tzinfo=dt.UTC).timestamp() * 1e6)}})

    # made-up bills: a free first month, then one that costs something and one that does not
    feed(spark, cdc.BILLS_TOPIC, [bill(1, "0.00", 1), bill(2, "9.50", 5), bill(3, "0.00", 6)]
         ).write.parquet(f"{tmp_path}/change_feed.parquet")
    for alerts in (live_views.billing_alerts, billing.billing_alerts_batch):
        assert [(r.bill_id, r.history_mean, r.ratio) for r in alerts(spark, str(tmp_path)).collect()
                ] == [(2, 0.0, float("inf"))]


def test_one_call_merges_sessions_of_many_subscribers():
    def calls(minute):
        at = pd.Timestamp("2024-01-02") + pd.Timedelta(minutes=minute)
        return pd.DataFrame({"subscribers_id": range(16, 32), "call_start": [at] * 16})

    state, update = State(), sessions.session_updater(30 * 60)
    first, second, bridge = (pd.concat(update((1,), iter([calls(minute)]), state))
                             for minute in (0, 40, 20))
    assert len(first) == len(second) == 16
    kept = bridge[~bridge["deleted"]]
    assert sorted(kept["subscribers_id"]) == list(range(16, 32)) and set(kept["calls"]) == {3}
    assert sorted(bridge[bridge["deleted"]]["subscribers_id"]) == list(range(16, 32))
