"""Released calls: every place is shared by enough subscribers."""

import datetime as dt
import random
from collections import Counter, defaultdict

from towerlake.plans.sharing import share_calls

DAY = dt.date(2024, 1, 2)


def _brute_force(calls, least):
    left, out = list(calls), Counter()
    for keep_tower, keep_hour in ((True, True), (False, True), (False, False)):
        groups = defaultdict(list)
        for who, region, tower, hour in left:
            groups[region, tower if keep_tower else None, hour if keep_hour else None].append(
                (who, region, tower, hour))
        left = []
        for place, members in groups.items():
            if len({m[0] for m in members}) >= least:
                out[place] += len(members)
            else:
                left += members
    return out


def test_released_as_finely_as_allowed(spark):
    rng = random.Random(3)
    calls = [(int(rng.expovariate(0.2)), rng.choice(["north", "North", ""]), rng.randrange(4),
              min(23, int(rng.expovariate(0.3)))) for _ in range(600)] * 2
    silver = spark.createDataFrame(
        [(who, region, tower, dt.datetime.combine(DAY, dt.time(hour, 7)), DAY, "sms", 0)
         for who, region, tower, hour in calls],
        "subscribers_id int, tower_region string, tower_id int, call_start timestamp, "
        "call_date date, call_type string, duration_sec int")
    rows = share_calls(silver, "made-up secret", 5).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.tower_region, r.tower_id, r.call_hour and r.call_hour.hour].append(r.pseudonym)
    assert {p: len(names) for p, names in places.items()} == _brute_force(calls, 5)
    assert min(len(set(names)) for names in places.values()) >= 5
    assert sum(len(set(names)) for names in places.values()) == len({r.pseudonym for r in rows})
    assert share_calls(silver.limit(0), "made-up secret").count() == 0
