"""Properties on small random logs: equivalent forms agree, counts add up, partitioning changes nothing."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import positions

STATIONS = ["10003", "8006", "08006", " 10003", "10004", None, "x"]
DAYS = ["2024-05-15 01:00:00", "2024-06-15 02:00:00", "2024-05-16 03:00:00", "0000-00-00 00:00:00", None]
SPEEDS = ["1", "2.5", "10", "", None, "n/a", "102.3"]
ANGLES = ["10", "350", "360", "361", "511", None, "-5"]


def random_log(spark, seed: int, n: int = 120):
    # Made-up log rows with nulls, repeats and malformed values.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                rng.choice(DAYS),
                rng.choice(STATIONS),
                rng.choice(["111", "222", "333", None]),
                "37.9",
                "23.6",
                rng.choice(SPEEDS),
                rng.choice(ANGLES),
                rng.choice(ANGLES),
                rng.choice(["0", "5", "15", None]),
            )
        )
    rows += rows[: n // 10]
    schema = (
        "seq long, timestamp string, station string, mmsi string, latitude string, longitude string, "
        "speedoverground string, courseoverground string, heading string, status string"
    )
    return spark.createDataFrame(rows, schema)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("seed", range(8))
def test_join_free_co_observed_speed_equals_pair_join(spark, seed):
    clean = positions.clean_positions(random_log(spark, seed))
    fast = positions.co_observed_avg_speed(clean).first()["avg_sog"]
    pairs = positions.co_observed_pairs(clean).where(F.col("day").isNotNull() & F.col("mmsi").isNotNull())
    slow = pairs.agg(((F.avg("sog_a") + F.avg("sog_b")) / 2).alias("v")).first()["v"]
    assert _same(fast, slow)
    swapped = positions.co_observed_avg_speed(clean, 8006, 10003).first()["avg_sog"]
    assert _same(fast, swapped)


@pytest.mark.parametrize("seed", range(4))
def test_counts_sum_to_cleaned_rows_and_ignore_partitioning(spark, seed):
    raw = random_log(spark, seed)
    clean = positions.clean_positions(raw)
    n = clean.count()
    for counts in (
        positions.positions_per_station_day(clean),
        positions.positions_per_vessel(clean),
        positions.positions_per_status(clean),
    ):
        assert counts.agg(F.sum("n_positions")).first()[0] == n
    base = sorted(map(tuple, positions.heading_course_deviation(clean).collect()), key=str)
    again = sorted(
        map(tuple, positions.heading_course_deviation(positions.clean_positions(raw.repartition(7))).collect()), key=str
    )
    assert len(base) == len(again)
    for x, y in zip(base, again):
        assert x[0] == y[0] and _same(x[1], y[1])
    assert clean.count() + positions.rejected_positions(raw).count() == raw.count()
