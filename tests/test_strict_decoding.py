"""Text that looks almost right is refused, and a rebuilt day can become empty."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import by_offset, feed
from towerlake.functions import from_epoch_ms, is_uuid, json_map, parse_call_time
from towerlake.operators import cdr
from towerlake.operators.cdc import SUBSCRIBERS_TOPIC, decode_changes
from towerlake.operators.graph import connected_components
from towerlake.plans import quality


def _one(spark, value, kind, expression):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expression(F.col("v"))).first()[0]


# Payloads made up for the test, most of them damaged on purpose.
@pytest.mark.parametrize("text, want", [
    ('{"a":1}', {"a": "1"}), ('{}', {}), (' {"a":null} ', {"a": None}), ('{"a":1} trailing', None),
    ('{"a":1}{"b":2}', None), ('{"a":1},{"b":2}', None), ("{'a':1}", None), ("[]", None),
    ("5", None), ("", None), (None, None), ('{"a":', None), ("null", None)])
def test_only_one_object_is_an_object(spark, text, want):
    assert _one(spark, text, "string", json_map) == want


@pytest.mark.parametrize("text, want", [
    ("2026-03-02T10:00:00.5", dt.datetime(2026, 3, 2, 10)), ("10:00:00", None), ("2026", None),
    ("2026-03-02 10:00:01", dt.datetime(2026, 3, 2, 10, 0, 1)), ("", None), ("soon", None)])
def test_call_times_need_a_date_and_a_time(spark, text, want):
    assert _one(spark, text, "string", parse_call_time) == want


def test_uuid_ends_where_the_text_ends(spark):
    text = "123e4567-e89b-12d3-a456-426614174000"
    assert _one(spark, text, "string", is_uuid) is True
    assert _one(spark, text + "\n", "string", is_uuid) is False


def test_impossible_moments_are_rejected(spark):
    assert _one(spark, 9_000_000_000_000_000_000, "long", from_epoch_ms) is None
    payload = '{"before":null,"after":{"subscriber_id":1},"op":"c","ts_ms":9000000000000000000}'
    row = by_offset(decode_changes(feed(spark, SUBSCRIBERS_TOPIC, [payload])))[0]
    assert (row["outcome"], row["reject_reason"]) == ("rejected", "bad_envelope")


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    labels = connected_components(chain).select("component").distinct().collect()
    assert [r[0] for r in labels] == [0]


def test_text_behind_an_object_is_refused(spark):
    good = ['{"a":1}', ' {"a":[{"b":1}]} ', '{"a":"}]"}', "{}", '{"a":[{"b":[{}]} ]}']
    bad = ['{"a":1}] x', '{"a":1}]', '{"a":1} ] [{"a":1}', '{"a":[{"b":1}]}] {', '{"a":1}}', "[]",
           '{"a":1},"y":{}', '{"a":1}],"y":[{}', '{"a":1}{"b":2}', "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    found = [r[0] for r in rows.select(json_map(F.col("payload")).isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_lag_of_a_change_with_an_impossible_commit_time(spark, tmp_path):
    # Made-up change events; the second commit time lies outside every calendar.
    events = [json.dumps({"op": "u", "ts_ms": 5000, "source": {"ts_ms": t}, "after": None})
              for t in (2000, 9_000_000_000_000_000_000, -9_000_000_000_000_000_000)]
    for name in ("change_feed", "tower_feed"):
        feed(spark, "telecom.public.subscribers", events[:3 if name == "change_feed" else 0]
             ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [r.max_lag_ms for r in quality.change_lag(spark, str(tmp_path)).collect()] == [3000]


def test_complete_calls_are_read_as_strictly_as_others(spark):
    # Made-up calls: complete ones, then the same without a call type.
    complete = ('{"call_id":"a","subscribers_id":1,"call_start":"2026-03-02T00:00:01","call_end":"",'
                '"duration_sec":2,"call_type":"sms","tower_id":3}')
    partial = complete.replace('"call_type":"sms",', "")
    tails = ["", " ", "x", "{}", ",{}", "]", "}", " ]"]
    rows = spark.createDataFrame(
        [("telecom.cdr", 0, i, None, text + tail) for i, (text, tail) in enumerate(
            (text, tail) for text in (complete, partial) for tail in tails)],
        "topic string, partition_id int, msg_offset long, broker_ts timestamp, payload string")
    got = cdr.decode_cdr(rows).orderBy("msg_offset").collect()
    reasons = [r.reject_reason for r in got]
    assert reasons[:8] == reasons[8:] == [None, None] + ["malformed"] * 6
    assert [(r.subscribers_id, r.call_type, r.tower_id) for r in (got[0], got[8])] == [
        (1, "sms", 3), (1, None, 3)]
