"""Current state, deletes and version history rebuilt from changelogs."""

import datetime as dt

from towerlake.operators.state import latest_state, latest_state_with_deletes, version_history

T0 = dt.datetime(2024, 1, 2, 0, 0, 0)
SCHEMA = "k int, v string, ts_ms timestamp, msg_offset long, partition_id int"
DEL_SCHEMA = "k int, ts_ms timestamp, msg_offset long, partition_id int"


def t(s):
    return T0 + dt.timedelta(seconds=s)


def test_equal_times_break_by_offset(spark):
    changes = spark.createDataFrame([(1, "a", t(0), 5, 0), (1, "b", t(0), 7, 0),
                                     (1, "c", t(-1), 9, 0)], SCHEMA)
    got = latest_state(changes, "k", ["k", "v", "ts_ms", "msg_offset"]).collect()
    assert [(r["k"], r["v"]) for r in got] == [(1, "b")]


def test_as_of_is_strict(spark):
    changes = spark.createDataFrame([(1, "a", t(0), 1, 0), (1, "b", t(10), 2, 0),
                                     (2, "x", t(10), 3, 0)], SCHEMA)
    got = latest_state(changes, "k", ["k", "v"], as_of=t(10)).collect()
    assert [(r["k"], r["v"]) for r in got] == [(1, "a")]


def test_deletes_win_only_when_newest(spark):
    changes = spark.createDataFrame([(1, "a", t(0), 1, 0), (2, "b", t(0), 2, 0),
                                     (2, "c", t(20), 4, 0)], SCHEMA)
    deletes = spark.createDataFrame([(1, t(5), 3, 0), (2, t(5), 3, 0), (3, t(5), 5, 0)],
                                    DEL_SCHEMA)
    got = latest_state_with_deletes(changes, deletes, "k", ["k", "v", "ts_ms"]).collect()
    assert [(r["k"], r["v"]) for r in got] == [(2, "c")]


def test_history_drops_repeats_and_restarts_after_delete(spark):
    changes = spark.createDataFrame([
        (1, "a", t(0), 1, 0), (1, "a", t(1), 2, 0),      # redelivery dropped
        (1, "b", t(2), 3, 0),
        (1, "b", t(4), 5, 0),                            # after a delete: kept
    ], SCHEMA)
    deletes = spark.createDataFrame([(1, t(3), 4, 0)], DEL_SCHEMA)
    rows = sorted(version_history(changes, deletes, "k", ["k", "v"]).collect(),
                  key=lambda r: r["valid_from"])
    assert [(r["v"], r["valid_from"], r["valid_to"], r["is_current"]) for r in rows] == [
        ("a", t(0), t(2), False), ("b", t(2), t(3), False), ("b", t(4), None, True)]
