"""Receiving stations whose clocks run ahead or behind, seen from vessels that two of them hear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_SECOND
from tessera.operators.sequences import bucket_of
from tessera.operators.tracks import typed_reports, valid_mmsi


def station_clock_offsets(raw: DataFrame, max_seconds: int = 60) -> DataFrame:
    """``(station_a, station_b, n_matched, median_offset)`` for every two stations with matching reports.

    A report at ``station_a`` is matched with the report of the same vessel
    at ``station_b`` that is nearest in time, the earlier of two, if at most
    ``max_seconds`` away.  The offset is positive where ``station_b`` runs
    ahead.  Reports meet by vessel and slice of ``max_seconds``, so a busy
    vessel is spread over many tasks.
    """
    reach = max_seconds * MICROS_PER_SECOND
    reports = typed_reports(raw, ["mmsi", "_t", "station"]).where(valid_mmsi(F.col("mmsi")) & F.col("_t").isNotNull() & F.col("station").isNotNull())
    reports = reports.withColumn("_slice", bucket_of("_t", reach)).select("mmsi", "_slice", "_t", "station").distinct()
    nearby = F.explode(F.array(*[F.col("_slice") + k for k in (-1, 0, 1)]))
    a = reports.select("mmsi", "_slice", F.col("_t").alias("_a"), F.col("station").alias("station_a"))
    b = reports.select("mmsi", nearby.alias("_slice"), F.col("_t").alias("_b"), F.col("station").alias("station_b"))
    met = a.join(b, ["mmsi", "_slice"]).where((F.col("station_a") < F.col("station_b")) & (F.abs(F.col("_b") - F.col("_a")) <= reach))
    nearest = met.groupBy("mmsi", "_slice", "_a", "station_a", "station_b").agg(F.min(F.struct(F.abs(F.col("_b") - F.col("_a")).alias("away"), "_b")).alias("m"))
    offset = (F.col("m._b") - F.col("_a")) / F.lit(float(MICROS_PER_SECOND))
    return nearest.groupBy("station_a", "station_b").agg(F.count(F.lit(1)).alias("n_matched"), F.percentile(offset, F.lit(0.5)).alias("median_offset"))
