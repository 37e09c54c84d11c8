"""Vessels that two stations hear at nearly the same time, reported while the log arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_SECOND, micros_to_timestamp
from tessera.operators.tracks import typed_reports, valid_mmsi
from tessera.streaming.positions import position_stream, run_available

# Slices of time that records are matched in, in multiples of the greatest time between two of a pair.
SLICE_SPANS = 5


def near_in_time(a: DataFrame, b: DataFrame, seconds: int) -> DataFrame:
    """``(mmsi, seq_a, seq_b, time_a, time_b)`` for records of a vessel in ``a`` and ``b`` at most ``seconds`` apart.

    Records meet by vessel and slice of time, so the work for a vessel that
    reports all day follows its records, not their product.  A record of ``b``
    near the border of a slice is in the next one too.
    """

    def slice_of(time: str, by: int = 0) -> Column:
        return F.floor((F.unix_micros(time) + by * MICROS_PER_SECOND) / (SLICE_SPANS * max(seconds, 1) * MICROS_PER_SECOND))

    def shifted(by: int) -> Column:
        return F.col("time_a") + F.expr(f"INTERVAL {by} SECONDS")

    a = a.withColumn("slice_a", slice_of("time_a"))
    b = b.withColumn("slice_b", F.explode(F.sequence(slice_of("time_b", -seconds), slice_of("time_b", seconds))))
    near = (F.col("time_b") >= shifted(-seconds)) & (F.col("time_b") <= shifted(seconds))
    pairs = a.join(b, (F.col("mmsi_a") == F.col("mmsi_b")) & (F.col("slice_a") == F.col("slice_b")) & near)
    return pairs.select(F.col("mmsi_a").alias("mmsi"), "seq_a", "seq_b", "time_a", "time_b")


def live_double_sightings(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    output: str,
    station_a: int = 10003,
    station_b: int = 8006,
    seconds: int = 60,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append ``(mmsi, seq_a, seq_b, time_a, time_b)`` for every two records of a vessel at most ``seconds`` apart.

    The two stations' records are joined as streams.  A record waits for a
    partner until the watermark, ``lateness`` behind the latest event time,
    has passed it by ``seconds``; then the state forgets it.  Records that
    arrive later than that may find no partner.  A repeated ``seq`` counts once.
    """

    def heard_at(station: int, side: str) -> DataFrame:
        typed = typed_reports(position_stream(spark, source_dir, max_files_per_trigger), ["seq", "mmsi", "_t", "station"])
        usable = typed.where(valid_mmsi(F.col("mmsi")) & F.col("_t").isNotNull() & F.col("seq").isNotNull() & (F.col("station") == station))
        records = usable.select(F.col("mmsi").alias(f"mmsi_{side}"), F.col("seq").alias(f"seq_{side}"), micros_to_timestamp("_t").alias(f"time_{side}"))
        return records.withWatermark(f"time_{side}", lateness).dropDuplicates([f"seq_{side}", f"time_{side}"])

    pairs = near_in_time(heard_at(station_a, "a"), heard_at(station_b, "b"), seconds)
    run_available(pairs.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
