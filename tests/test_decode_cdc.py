"""Typing rules of change events for subscribers, towers and bills.

All events here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from towerlake.functions import amount_from_text
from towerlake.operators import cdc
from tests.helpers import by_offset, feed

SUB = "telecom.public.subscribers"
TOWER = "telecom.public.cell_towers"
BILL = "telecom.public.billing_events"


def env(after, op="c", ts=1704164645678, before=None):
    import json
    body = {"before": before, "after": after, "op": op, "ts_ms": ts}
    return json.dumps(body, ensure_ascii=False)


def decode(spark, topic, payloads):
    return cdc.decode_changes(feed(spark, topic, payloads))


def test_subscriber_rules(spark):
    payloads = [
        env({"subscriber_id": 1, "name": "Sam O'Brien \\ \"q\"", "phone_number": "+201010000000",
             "plan_type": "Prepaid", "region": "Giza", "join_date": 19724, "status": "active"}),
        env({"subscriber_id": "2", "join_date": "19724"}),        # integer text accepted
        env({"name": None, "plan_type": ""}),                     # defaults
        env({"subscriber_id": None}),                             # null id rejected
        env({"subscriber_id": 3, "join_date": ""}),               # empty date rejected
        env(None, op="d", before={"subscriber_id": 1}),           # delete
        '{"after":{"subscriber_id":5}}',                          # no ts_ms
        '{"after":{"subscriber_id":5},"ts_ms":"17"}',             # quoted ts_ms
        'not json',
        env({"subscriber_id": 6, "name": "دثفل"}, op=None),
    ]
    d = decode(spark, SUB, payloads)
    rows = by_offset(cdc.table_changes(d, cdc.SUBSCRIBERS))
    assert rows[0]["name"] == "Sam O'Brien \\ \"q\"" and rows[0]["join_date"] == dt.date(2024, 1, 2)
    assert rows[0]["ts_ms"] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert rows[1]["subscriber_id"] == 2 and rows[1]["join_date"] == dt.date(2024, 1, 2)
    assert rows[2]["subscriber_id"] == 0 and rows[2]["join_date"] == dt.date(1970, 1, 1)
    assert rows[2]["name"] == "NULL" and rows[2]["plan_type"] == "NULL"
    assert rows[9]["name"] == "دثفل" and rows[9]["op"] == "None"
    outcome = {r["msg_offset"]: (r["outcome"], r["reject_reason"]) for r in d.collect()}
    assert outcome[3] == ("rejected", "bad_field") and outcome[4] == ("rejected", "bad_field")
    assert outcome[5] == ("deleted", None)
    assert outcome[6] == ("rejected", "bad_envelope") and outcome[7] == ("rejected", "bad_envelope")
    assert outcome[8] == ("rejected", "malformed")
    deletes = cdc.table_deletes(d, cdc.SUBSCRIBERS).collect()
    assert [r["subscriber_id"] for r in deletes] == [1]


def test_tower_rules(spark):
    payloads = [
        env({"tower_id": 1, "location": "Cairo Area 1 ", "capacity": 450, "region": "Cairo"}),
        env({"tower_id": 2}),                                     # defaults ''
        env({"tower_id": 3, "location": None}),                   # null location rejected
        env({"tower_id": 4, "capacity": "x"}),                    # bad capacity
        env({"tower_id": 5, "region": ""}),                       # empty kept
    ]
    d = decode(spark, TOWER, payloads)
    rows = by_offset(cdc.table_changes(d, cdc.TOWERS))
    assert rows[0]["location"] == "Cairo Area 1 "
    assert (rows[1]["location"], rows[1]["capacity"], rows[1]["region"]) == ("", 0, "")
    assert rows[4]["region"] == ""
    assert set(rows) == {0, 1, 4}


def test_bill_rules(spark):
    payloads = [
        env({"bill_id": 1, "subscriber_id": 1, "amount": 120.50,
             "bill_date": 1704164645678901, "status": "paid"}, op="u"),
        env({"bill_id": 2, "subscriber_id": 1, "amount": "-5.25", "bill_date": 1704164645678901}),
        env({"bill_id": 3, "subscriber_id": 1, "bill_date": 1704164645678901, "status": ""}),
        env({"bill_id": 4, "subscriber_id": 1, "amount": 10}),    # bill_date required
        env({"bill_id": 5, "subscriber_id": 1, "amount": "abc", "bill_date": 1}),
        env({"bill_id": 6, "subscriber_id": 1, "amount": 12345678.90, "bill_date": 1}),
    ]
    d = decode(spark, BILL, payloads)
    rows = by_offset(cdc.table_changes(d, cdc.BILLS))
    assert rows[0]["amount"] == Decimal("120.50")
    assert rows[0]["bill_date"] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert rows[1]["amount"] == Decimal("-5.25") and rows[1]["status"] == "unpaid"
    assert rows[2]["amount"] == Decimal("0.00") and rows[2]["status"] == "unpaid"
    assert rows[5]["amount"] == Decimal("12345678.90")
    assert set(rows) == {0, 1, 2, 5}


def test_other_topics_are_ignored(spark):
    d = decode(spark, "telecom.public.audit_log", [env({"id": 1})])
    assert [r["outcome"] for r in d.collect()] == ["ignored"]


def test_base64_amounts(spark):
    df = spark.createDataFrame([("LxI=",), ("0O4=",), ("AJxA",)], "a string")
    got = [r[0] for r in df.select(amount_from_text(F.col("a"), "base64")).collect()]
    assert got == [Decimal("120.50"), Decimal("-120.50"), Decimal("400.00")]


def test_events_parsed_once_read_like_others(spark):
    """A ``]`` in an event leaves it to the strict parse, which must find the same."""
    tail = '"op":"u","source":{"ts_ms":5},"ts_ms":7'
    # Made-up events, some of them faulty.
    events = [
        f'{{"before":null,"after":{{"subscriber_id":1,"name":"A \\"b\\" \\u00e9"}},{tail}}}',
        f'{{"before":{{"subscriber_id":1}},"after":{{"subscriber_id":"2","join_date":1.50}},{tail}}}',
        f'{{"after":{{"subscriber_id":3,"name":{{"a": [1.10, null]}},"status":null}},{tail}}}',
        f'{{"before":"{{\\"subscriber_id\\":4}}","after":"{{\\"subscriber_id\\":5}}",{tail}}}',
        f'{{"before":{{"subscriber_id":6}},"after":null,{tail}}}',
        f'{{"after":{{}},{tail}}}',
        '{"after":{"subscriber_id":7},"op":null,"source":{"ts_ms":5},"ts_ms":7}',
        '{"after":{"subscriber_id":8},"op":"c","source":null,"ts_ms":7}',
        '{"after":{"subscriber_id":9},"op":"c","source":{"ts_ms":5},"ts_ms":"7"}',
        f'{{"after":{{"subscriber_id":10}},{tail}}} {{}}',
        f"{{'after':{{'subscriber_id':11}},{tail}}}",
        f'{{"op":"c","after":{{"subscriber_id":12}},"after":{{"subscriber_id":13}},{tail}}}',
    ]
    strict = [e.replace('"ts_ms":7', '"ts_ms":7,"x":"]"').replace('"ts_ms":"7"', '"ts_ms":"7","x":"]"')
              for e in events]

    def read(payloads):
        return [(r.outcome, r.reject_reason, r.op, r.ts_ms, r.source_ts_ms, r.after, r.before)
                for r in decode(spark, SUB, payloads).orderBy("msg_offset").collect()]

    found = read(events)
    assert found == read(strict)
    assert [r[0] for r in found] == ["accepted", "rejected", "accepted", "accepted", "deleted",
                                     "accepted", "accepted", "accepted", "rejected", "rejected",
                                     "rejected", "accepted"]
    assert (found[-1][2], found[-1][5]) == ("c", {"subscriber_id": "12"})
