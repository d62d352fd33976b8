"""Quarantined calls with numbers sent as text come back into the layers."""

import json

from tests.helpers import feed
from towerlake.plans import repairs


def _call(number, **fields):
    """A made-up call at tower 1 by subscriber 1."""
    return json.dumps({"call_id": f"00000000-0000-4000-8000-{number:012d}", "tower_id": 1,
                       "subscribers_id": 1, "duration_sec": 10,
                       "call_start": "2024-01-02T10:00:00"} | fields)


def test_hours_before_the_repair_plus_repaired_calls(spark, odd):
    from towerlake.plans import views
    before = {(r.tower_region, r.tower_id, r.call_hour): r.total_calls
              for r in views.gold(spark, odd).collect()}
    rows = repairs.repair_rejected_calls(spark, odd).collect()
    assert all(r.total_calls - r.repaired_calls
               == before.get((r.tower_region, r.tower_id, r.call_hour), 0) for r in rows)
