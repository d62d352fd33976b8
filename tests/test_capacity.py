"""Outage windows worked out by hand."""

from datetime import datetime

from towerlake.plans.capacity import find_outage_windows


def test_outages_around_a_day_without_any_calls(spark):
    """March 3 is silent everywhere; tower 1 is silent on the last day, too."""
    carried = {1: [1, 2, 4], 2: [1, 2, 4, 5]}
    gold = spark.createDataFrame(
        [("North", tower, datetime(2026, 3, day, 10), 10)
         for tower, days in carried.items() for day in days],
        "tower_region string, tower_id int, call_hour timestamp, total_calls int")
    found = find_outage_windows(gold).collect()
    assert sorted((r.tower_id, r.outage_start, r.hours, r.expected_calls) for r in found) == [
        (1, datetime(2026, 3, 3, 10), 1, 6.0), (1, datetime(2026, 3, 5, 10), 1, 6.0),
        (2, datetime(2026, 3, 3, 10), 1, 8.0)]
