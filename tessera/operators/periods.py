"""Numbers of different vessels in any period, from one small sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 16 KB a day and a standard error of 0.8%


def daily_vessel_sketches(points: DataFrame) -> DataFrame:
    """``(date, vessels)``: a mergeable sketch of the vessels seen on each UTC date of ``points``."""
    day = F.date_from_unix_date(F.col("_day").cast("int")).alias("date")
    return points.groupBy(day).agg(F.hll_sketch_agg("mmsi", SKETCH_BITS).alias("vessels"))


def vessels_per_period(days: DataFrame) -> DataFrame:
    """``(from_date, to_date, approx_vessels, approx_both)`` for every two dates of ``days`` in order.

    ``approx_vessels`` estimates how many vessels were seen from the first to
    the second date, ``approx_both`` how many on both of these dates.  The
    sketches, one for each date, are broadcast; the running union of a first
    date with all later ones is one window.
    """
    last = F.lit(days.agg(F.max("date")).first()[0]).cast("date")
    firsts = days.select(F.col("date").alias("from_date")).repartition("from_date")
    spans = firsts.select("from_date", F.explode(F.sequence("from_date", last)).alias("to_date"))
    first, second = (F.broadcast(days.select(F.col("date").alias(d), F.col("vessels").alias(s))) for d, s in (("from_date", "_from"), ("to_date", "_to")))
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = spans.join(second, "to_date").select(
        "from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("_to").over(so_far)).cast("double").alias("approx_vessels")
    )
    either = F.hll_sketch_estimate(F.hll_union("_from", "_to"))
    both = F.hll_sketch_estimate("_from") + F.hll_sketch_estimate("_to") - either
    return counted.join(first, "from_date").join(second, "to_date").select("from_date", "to_date", "approx_vessels", F.greatest(both, F.lit(0)).cast("double").alias("approx_both"))
