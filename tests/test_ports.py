"""Ports against a brute-force clustering, on made-up stops and on the stored log."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tessera.operators import tracks
from tessera.operators.ports import port_calls, port_stops, ports
from tessera.plans.tracks import ports_from_stops, vessel_stops
from tests.compare import assert_same_rows
from tests.conftest import tables

STOPS = "mmsi string, stop_start timestamp, stop_end timestamp, n_points long, latitude double, longitude double"


def km(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, place)) for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1, h)))


def slow_ports(stops):
    places = [(s[4], s[5]) for s in stops]
    near = [[k for k, other in enumerate(places) if abs(place[0] - other[0]) < 0.01 and km(place, other) <= 1] for place in places]
    dense = {k for k, some in enumerate(near) if len(some) >= 10}
    port = {}
    for k in dense:
        todo = [k] if k not in port else []
        while todo:
            at = todo.pop()
            if at not in port:
                port[at] = k
                todo += [other for other in near[at] if other in dense]
    for k in set(range(len(stops))) - dense:
        if reached := [other for other in near[k] if other in dense]:
            port[k] = port[min(reached, key=lambda other: km(places[k], places[other]))]
    groups = [[stops[k] for k in port if port[k] == p] for p in set(port.values())]
    rows = [(sum(s[4] for s in g) / len(g), sum(s[5] for s in g) / len(g), len(g), len({s[0] for s in g}), min(s[1] for s in g)) for g in groups]
    return [(n, *row) for n, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), 1)]


def test_made_up_stops(spark):
    rng = random.Random(7)
    stops = []

    def stop(latitude, longitude):
        start = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=len(stops))
        stops.append((f"{rng.randrange(60):09d}", start, start, 5, latitude, (longitude + 180) % 360 - 180))

    for _ in range(12):  # busy berths, loose anchorages and chains of both, also near a pole and across the date line
        lat, lon = rng.choice([(60.0, 5.0), (-33.0, 179.99), (89.0, 10.0)])
        lat, lon, spread = lat + rng.uniform(-0.05, 0.05), lon + rng.uniform(-0.08, 0.08), rng.choice([0.0005, 0.004, 0.012])
        for _ in range(rng.choice([9, 12, 60, 150])):
            stop(lat + rng.gauss(0, spread), lon + rng.gauss(0, spread))
    for k in range(90):
        stop(10 + k * 0.0008, 20.0)
    expected = slow_ports(stops)
    assert len(expected) >= 4
    got = ports(port_stops(spark.createDataFrame(stops, STOPS).repartition(4)))
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert ports(port_stops(spark.createDataFrame([], STOPS))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log(spark, folder):
    stops = [tuple(r) for r in vessel_stops(spark, tables(folder)).collect()]
    assert_same_rows([tuple(r) for r in ports_from_stops(spark, tables(folder)).collect()], slow_ports(stops))


def test_calls_of_made_up_voyages(spark):
    rng = random.Random(11)
    places, points, minute = [(60.0, 5.0), (60.2, 5.0), (61.0, 6.0), (70.0, 0.0)], [], 60 * 10**6
    for vessel in range(9):
        t, at = rng.randrange(1000), places[0]
        for _ in range(14):
            for _ in range(5):  # a stop, then a trip to another port, a short hop or a loop far out
                points.append((f"{vessel:09d}", t * minute, *at, 0.0))
                t += 5
            goal = rng.choice([at, at, *places[: 3 if vessel else 4]])
            for far in (0, rng.choice([0, 0.02, 0.06, 3]), 0):
                points.append((f"{vessel:09d}", t * minute, at[0] + far, at[1], 9.0))
                t += rng.choice([5, 25, 3000])
            at = goal
    table = spark.createDataFrame([(v, t, t // (1440 * minute), lat, lon, sog) for v, t, lat, lon, sog in points], "mmsi string, _t long, _day long, latitude double, longitude double, sog double")
    members = port_stops(tracks.vessel_stops(table))
    stops = sorted((r.mmsi, r.stop_start, r.stop_end, r.port_no, r.latitude, r.longitude) for r in members.collect())
    calls = []
    for k, (vessel, start, end, port, *_) in enumerate(stops):
        last = stops[k - 1] if k and stops[k - 1][0] == vessel else None
        if last and last[3] == port:
            low, high = ((x - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for x in (last[2], start))
            if not any(v == vessel and low < t < high and km(last[4:], (lat, lon)) > 5 for v, t, lat, lon, _ in points):
                calls[-1][2], calls[-1][4] = end, calls[-1][4] + 1
                continue
        calls.append([vessel, start, end, port, 1, last and last[3]])
    assert_same_rows([tuple(r) for r in port_calls(members, table).collect()], [tuple(c) for c in calls])
    assert len({c[3] for c in calls}) == 3 and len(calls) < len(stops) and any(c[3] == c[5] for c in calls)
