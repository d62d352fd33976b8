"""Notices of changed subscriber data."""

import json

import pandas as pd
import pytest

from tests.helpers import State, feed
from towerlake.operators import cdc
from towerlake.sources import feeds
from towerlake.streaming.notices import find_changes, start_change_notices


def _image(ts, phone="+1", plan="Prepaid", status="active", who=1):
    """A made-up subscriber image."""
    return json.dumps({"op": "u", "ts_ms": ts, "after": {
        "subscriber_id": who, "phone_number": phone, "plan_type": plan, "status": status}})


def test_each_change_is_told_once_to_the_number_before(spark, tmp_path):
    gone = json.dumps({"op": "d", "ts_ms": 60, "after": None, "before": {"subscriber_id": 1}})
    first = [_image(10), _image(20, plan=" PREPAID "), _image(30, phone="+2", status="suspended"),
             _image(25, phone="+9"), _image(30, phone="", plan="Postpaid"), _image(1, who=0),
             _image(2, "+5", who=0)]
    second = [_image(40, phone="+3", plan="Postpaid", status="suspended"), gone, _image(70, "+4"),
              _image(80, "+4", status="inactive")]
    handled, fail = [], [True]

    def handler(notices, epoch_id):
        if fail.pop() if fail else False:
            raise OSError("made-up failure")
        handled.extend(notices.collect())

    def run(number, messages):
        if messages is not None:
            messages.coalesce(1).write.parquet(f"{tmp_path}/in/{number}")
        source = feeds.stream_feed(spark, f"{tmp_path}/in/*")
        start_change_notices(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                             handler).awaitTermination()

    old = feed(spark, cdc.SUBSCRIBERS_TOPIC, first)
    with pytest.raises(Exception, match="made-up failure"):
        run(1, old.unionByName(old))
    run(2, None)
    run(3, old.unionByName(feed(spark, cdc.SUBSCRIBERS_TOPIC, second, start_offset=10)))
    stored = spark.read.parquet(f"{tmp_path}/out").collect()
    want = [(2, "phone_number", "+1", "+2", "+1"), (2, "status", "active", "suspended", "+1"),
            (4, "plan_type", "Prepaid", "Postpaid", "+2"), (4, "status", "suspended", "active", "+2"),
            (10, "phone_number", "+2", "+3", "+2"), (10, "status", "active", "suspended", "+2"),
            (13, "status", "active", "inactive", "+4")]
    for rows in (stored, handled):
        assert sorted((r.msg_offset, r.field, r.old_value, r.new_value, r.send_to)
                      for r in rows) == want


def test_one_call_handles_many_subscribers():
    def events(offset, status):
        return pd.DataFrame([(who, 0, offset + who, offset, False, "+1", "Prepaid", status)
                             for who in range(64, 128)],
                            columns=["subscriber_id", "partition_id", "msg_offset", "changed",
                                     "deleted", "phone_number", "plan_type", "status"])

    state = State()
    found = [pd.concat(find_changes((1,), iter([batch]), state))
             for batch in (events(0, "active"), events(200, "suspended"))]
    assert found[0].empty
    assert list(found[1]["subscriber_id"]) == list(range(64, 128))
    assert set(found[1]["old_value"]) == {"active"}
