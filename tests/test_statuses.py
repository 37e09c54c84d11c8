"""Corrected statuses on made-up tracks, against the plain search over the whole track."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.conftest import tables
from tessera.operators.statuses import corrected_statuses
from tessera.plans import tracks

DAY = 86_400_000_000


def lowest_cost(statuses):
    """Cost of the best sequence, found point by point over the whole track."""
    known = sorted({s for s in statuses if s is not None})
    costs = dict.fromkeys(known, 0)
    for s in statuses:
        least = min(costs.values())
        costs = {k: min(c, least + 3) + (s is not None and s != k) for k, c in costs.items()}
    return min(costs.values())


def cost(pairs):
    corrected = [c for _, c in pairs]
    return sum(s is not None and s != c for s, c in pairs) + 3 * sum(a != b for a, b in zip(corrected, corrected[1:]))


def test_lowest_cost_across_days(spark):
    rng = random.Random(4)
    rows = []
    for vessel in range(40):
        status = "0"
        for k in range(rng.randrange(1, 120)):
            status = rng.choice("0158") if rng.random() < 0.1 else status
            shown = rng.choice(["0", "5", None, "x"]) if rng.random() < 0.1 * (vessel % 5) else status
            rows.append((f"v{vessel}", k // 9 * 2, k // 9 * 2 * DAY + k, shown))
    rows += [("none", 0, 1, None), ("none", 1, DAY, None), ("late", 0, 1, None), ("late", 3, 3 * DAY, "7")]
    points = spark.createDataFrame(rows, "mmsi string, _day long, _t long, status string").repartition(5)
    got = sorted(corrected_statuses(points).collect(), key=lambda r: (r.mmsi, r.event_time))
    assert len(got) == len(rows)
    for vessel, own in groupby(got, key=lambda r: r.mmsi):
        pairs = [(r.status, r.corrected_status) for r in own]
        assert [s for s, _ in pairs] == [r[3] for r in rows if r[0] == vessel]
        if vessel == "none":
            assert pairs == [(None, None)] * 2
        else:
            assert None not in [c for _, c in pairs]
            assert cost(pairs) == lowest_cost([s for s, _ in pairs]), vessel
    assert corrected_statuses(points.limit(0)).count() == 0


def test_planted_errors_are_corrected(spark):
    """A made-up vessel sails, moors and sails again, with a wrong status in every tenth report."""
    true = ["0"] * 100 + ["5"] * 100 + ["0"] * 100
    rows = [("v", k // 60, k // 60 * DAY + k, "8" if k % 10 == 4 else s) for k, s in enumerate(true)]
    points = spark.createDataFrame(rows, "mmsi string, _day long, _t long, status string")
    got = sorted(corrected_statuses(points).collect(), key=lambda r: r.event_time)
    assert [r.corrected_status for r in got] == true


def test_every_track_point_is_answered(spark):
    for folder in map(tables, ["sf0.001", "odd"]):
        got = tracks.corrected_statuses(spark, folder)
        assert got.columns == ["mmsi", "event_time", "status", "corrected_status"]
        points = tracks.track_points(spark, folder).select("mmsi", "event_time", "status")
        assert points.exceptAll(got.drop("corrected_status")).count() == 0 and got.count() == points.count()
        assert got.where(F.col("status").isNotNull() & F.col("corrected_status").isNull()).count() == 0
