"""Live double sightings against all pairs of a made-up log, delivered in several batches."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F

from tessera.streaming.sightings import near_in_time
from tests.test_plans import plan_text


def test_busy_vessel_meets_itself_only_near_in_time(spark):
    def records(side: str, every: int):
        return spark.range(0, 3000, every).select(F.format_string("%09d", F.col("id") % 2).alias(f"mmsi_{side}"), F.col("id").alias(f"seq_{side}"), F.timestamp_seconds(F.col("id") - 1000).alias(f"time_{side}"))

    pairs = near_in_time(records("a", 7), records("b", 5), 60)
    got = [(r.seq_a, r.seq_b) for r in pairs.collect()]
    assert sorted(got) == [(x, y) for x in range(0, 3000, 7) for y in range(0, 3000, 5) if abs(x - y) <= 60 and x % 2 == y % 2]
    keys = re.findall(r"Left keys \[\d+\]: \[(.*)\]", plan_text(pairs))
    assert keys and all("mmsi_a" in k and "slice_a" in k for k in keys)
