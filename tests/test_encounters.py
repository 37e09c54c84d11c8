"""Close encounters and their groups against a brute-force computation on made-up points."""

from __future__ import annotations

import math
import random
from itertools import combinations

from tessera.functions.time import MICROS_PER_MINUTE
from tessera.operators.encounters import close_encounters, encounter_groups


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(a, 0.0), 1.0)))


def made_up_points(seed: int):
    # Made-up vessel positions: clusters around a few spots (one near the pole),
    # so that some pairs fall within 0.5 km, some just outside, across cube borders.
    rng = random.Random(seed)
    spots = [(37.94, 23.64), (37.95, 23.65), (89.999, 10.0), (-33.9, 151.2)]
    rows = []
    for v in range(40):
        lat0, lon0 = rng.choice(spots)
        for m in range(3):
            t = (1_700_000_000 + m * 60 + rng.randint(0, 59)) * 1_000_000
            rows.append((f"{200000000 + v}", t, lat0 + rng.uniform(-0.006, 0.006), lon0 + rng.uniform(-0.006, 0.006)))
    return rows


def brute_force(rows, max_km=0.5):
    best = {}
    by_minute = {}
    for mmsi, t, lat, lon in rows:
        by_minute.setdefault(t // MICROS_PER_MINUTE, []).append((mmsi, lat, lon))
    for minute, pts in by_minute.items():
        for (a, la, oa), (b, lb, ob) in combinations(pts, 2):
            if a == b:
                continue
            key = (min(a, b), max(a, b), minute)
            d = haversine(la, oa, lb, ob)
            best[key] = min(best.get(key, d), d)
    return {k: v for k, v in best.items() if v <= max_km}


def test_encounters_equal_brute_force(spark):
    rows = made_up_points(3)
    points = spark.createDataFrame(rows, "mmsi string, _t long, latitude double, longitude double")
    got = {
        (r["mmsi_a"], r["mmsi_b"], int(r["minute"].timestamp()) // 60): r["min_distance_km"]
        for r in close_encounters(points).collect()
    }
    expected = brute_force(rows)
    assert expected, "the made-up points should contain encounters"
    assert got.keys() == expected.keys()
    for k, d in expected.items():
        assert math.isclose(got[k], d, rel_tol=1e-9, abs_tol=1e-12)

    groups = {r["mmsi"]: (r["group_id"], r["group_size"]) for r in encounter_groups(close_encounters(points)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in expected:
        parent[find(a)] = find(b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert groups == want
