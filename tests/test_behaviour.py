"""Behaviour clusters: every vessel gets one cluster and the slowest cluster holds the moored vessels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import tracks
from tests.conftest import tables


def test_clusters_cover_vessels_and_order_by_speed(spark):
    d = tables("sf0.01")
    out = tracks.vessel_behavior_clusters(spark, d).cache()
    vessels = tracks.track_points(spark, d).select("mmsi").distinct()
    assert out.count() == vessels.count()
    assert out.select("mmsi").distinct().count() == out.count()
    speeds = out.groupBy("cluster").agg(F.avg("mean_sog").alias("s")).orderBy("cluster").collect()
    assert [r["s"] for r in speeds] == sorted(r["s"] for r in speeds)
    still = out.where(F.col("still_share") > 0.9).select("cluster").collect()
    if still:
        assert min(r["cluster"] for r in still) == 0
