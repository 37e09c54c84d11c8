"""Results must not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import tracks, traffic
from tests.conftest import tables

QUERIES = [
    (tracks.hourly_station_traffic, ["station", "hour"]),
    (tracks.vessel_daily_summary, ["mmsi", "date"]),
    (tracks.late_reports, ["seq"]),
    (traffic.positions_per_station_day, ["day", "station"]),
    (traffic.co_observed_avg_speed, []),
]


def as_epochs(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("fn,keys", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_same_answer_in_other_zone_and_without_ansi(spark, fn, keys):
    d = tables("odd")
    base = as_epochs(fn(spark, d))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = as_epochs(fn(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float):
                assert y == pytest.approx(x, rel=1e-9)
            else:
                assert x == y
