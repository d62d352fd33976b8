"""Landing rules of call messages: defaults, quarantine reasons, time parsing.

All messages here are made up for the tests.
"""

import datetime as dt

from towerlake.operators import cdr
from tests.helpers import by_offset, feed

FULL = ('{"call_id":"00000000-0000-4000-8000-000000000001","subscribers_id":1,'
        '"call_start":"2024-01-02T03:04:05.999999","call_end":"2024-01-02T03:05:05",'
        '"duration_sec":60,"call_type":"voice","tower_id":7}')

MESSAGES = [
    FULL,                                                        # 0 complete
    '{"call_start":"2024-01-02T03:04:05"}',                      # 1 keys absent
    '{"call_id":null,"subscribers_id":null,"duration_sec":null,"tower_id":null,'
    '"call_type":null,"call_start":null,"call_end":null}',       # 2 JSON nulls
    '{"call_id":"","call_type":"","call_start":"","call_end":"03/02/2026 10:00"}',  # 3 empty
    '{"subscribers_id":"12"}',                                   # 4 quoted number
    '{"tower_id":""}',                                           # 5 empty text number
    '{"duration_sec":12.5}',                                     # 6 not an integer
    '{"duration_sec":3000000000}',                               # 7 beyond 32 bits
    '{oops',                                                     # 8 truncated
    '',                                                          # 9 empty text
    None,                                                        # 10 null payload
    '[]',                                                        # 11 array
    '   ',                                                       # 12 blank
    '{"call_type":"Voice ","extra":{"deep":[1,2]},"tower_id":17}',  # 13 verbatim, extra keys
]


def decoded(spark):
    return by_offset(cdr.decode_cdr(feed(spark, "telecom.cdr", MESSAGES), keep_payload="all"))


def test_complete_message(spark):
    row = decoded(spark)[0]
    assert row["reject_reason"] is None
    assert row["call_start"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert row["call_end"] == dt.datetime(2024, 1, 2, 3, 5, 5)
    assert (row["subscribers_id"], row["duration_sec"], row["tower_id"]) == (1, 60, 7)
    assert row["call_type"] == "voice"


def test_absent_null_and_empty_defaults(spark):
    rows = decoded(spark)
    for i in (1, 2):
        r = rows[i]
        assert r["reject_reason"] is None
        assert r["call_id"] == "NULL"
        assert (r["subscribers_id"], r["duration_sec"], r["tower_id"]) == (0, 0, 0)
        assert r["call_type"] is None and r["call_end"] is None
    assert rows[1]["call_start"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[2]["call_start"] is None
    empty = rows[3]
    assert empty["reject_reason"] is None
    assert empty["call_id"] == "NULL" and empty["call_type"] is None
    assert empty["call_start"] is None and empty["call_end"] is None


def test_reject_reasons_in_order(spark):
    rows = decoded(spark)
    assert [rows[i]["reject_reason"] for i in (4, 5, 6, 7)] == ["bad_number"] * 4
    assert [rows[i]["reject_reason"] for i in (8, 11, 12)] == ["malformed"] * 3
    assert [rows[i]["reject_reason"] for i in (9, 10)] == ["empty", "empty"]
    assert rows[8]["payload"] == "{oops" and rows[10]["payload"] is None


def test_text_kept_verbatim_and_extra_fields_ignored(spark):
    row = decoded(spark)[13]
    assert row["reject_reason"] is None
    assert row["call_type"] == "Voice " and row["tower_id"] == 17


def test_repeated_rows_count_once(spark):
    dump = feed(spark, "telecom.cdr", [FULL, FULL])
    twice = dump.unionByName(dump)
    assert cdr.decoded_messages(twice).count() == 2


def test_default_counts(spark):
    flags = cdr.field_default_flags(feed(spark, "telecom.cdr", MESSAGES))
    counts = {r["field"]: r.asDict() for r in cdr.default_counts(flags).collect()}
    assert len(counts) == 7
    assert counts["call_id"]["absent"] == 2 and counts["call_id"]["json_null"] == 1
    assert counts["call_id"]["empty_text"] == 1
    assert counts["call_end"]["unparseable"] == 1
    assert counts["tower_id"]["empty_text"] == 0
