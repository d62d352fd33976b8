"""Stored reports after each daily run, and the account of the layers."""

import datetime as dt

import pytest

from towerlake.plans import capacity, daily_reports

DAY = dt.date(2024, 1, 3)


def _gold(spark, rows):
    """Made-up gold rows: day, hour, tower, region, calls."""
    return spark.createDataFrame(
        [(region, tower, dt.datetime.combine(day, dt.time(hour)), calls, 0, 0, calls, day)
         for day, hour, tower, region, calls in rows],
        "tower_region string, tower_id int, call_hour timestamp, total_calls int, "
        "voice_calls int, video_calls int, sms_calls int, call_date date")


def _fresh(spark, layout):
    gold = spark.read.parquet(layout.path("gold"))
    alerts = capacity.flag_traffic_spikes(gold).selectExpr("*", "to_date(call_hour) AS call_date")
    return sorted(map(str, daily_reports.region_report(gold, alerts).collect()))


def _stored(spark, layout):
    report = spark.read.parquet(layout.path("region_report"))
    columns = ["call_date", *[c for c in report.columns if c != "call_date"]]
    return sorted(map(str, report.select(*columns).collect()))


def test_layers_are_accounted_for(spark, odd):
    account = daily_reports.layer_reconciliation(spark, odd)
    rows = account.collect()
    assert len({r.call_date for r in rows}) == len(rows) > 5
    assert all(r.bronze_calls == r.silver_calls + r.no_start + r.bad_call_id
               + r.unknown_subscriber + r.unknown_tower for r in rows)
    assert [r.no_start for r in rows if r.call_date is None][0] > 0
    lost = account.selectExpr("call_date", "bronze_calls + 1 AS bronze_calls", *account.columns[2:])
    with pytest.raises(daily_reports.LayersDoNotAddUp):
        daily_reports.check_layers(lost)
