"""Vessels per period, estimated from daily sketches, against exact sets."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tessera.operators.periods import daily_vessel_sketches, vessels_per_period
from tessera.plans import tracks
from tests.conftest import tables


def check(rows, seen):
    days = sorted(seen)
    assert sorted((r.from_date, r.to_date) for r in rows) == [(a, b) for a in days for b in days if a <= b]
    for r in rows:
        exact = len(set().union(*(seen[d] for d in days if r.from_date <= d <= r.to_date)))
        assert abs(r.approx_vessels - exact) <= 0.05 * exact
        assert abs(r.approx_both - len(seen[r.from_date] & seen[r.to_date])) <= 0.05 * len(seen[r.from_date] | seen[r.to_date])


def test_stored_log(spark):
    seen = defaultdict(set)
    for r in tracks.track_points(spark, tables("sf0.01")).select("mmsi", "event_time").collect():
        seen[r.event_time.date()].add(r.mmsi)
    check(tracks.vessels_in_any_period(spark, tables("sf0.01")).collect(), seen)


def test_many_vessels_and_missing_days(spark):
    rng = random.Random(5)
    seen = {dt.date(1970, 1, 1) + dt.timedelta(days=d): {f"{rng.randrange(60_000):09d}" for _ in range(rng.choice([3, 500, 30_000]))} for d in (0, 1, 2, 5, 9, 40)}
    points = [((day - dt.date(1970, 1, 1)).days, vessel) for day, vessels in seen.items() for vessel in vessels]
    days = daily_vessel_sketches(spark.createDataFrame(points, "_day long, mmsi string"))
    check(vessels_per_period(days).collect(), seen)
    assert vessels_per_period(days.where("false")).count() == 0
