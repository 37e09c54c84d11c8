"""Vessels that have not been heard for a while, judged by the clock of the log itself.

The clock is the greatest event time that has arrived.  It moves with the order
of arrival, so whether and when an alarm is raised does not depend on how the
log is cut into batches: what a batch leaves to the next is the clock and the
vessels still within their time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_HOUR
from tessera.operators.sequences import bucket_of, running_max_before

SEQ_SLICE = 1 << 16
# slices of a single vessel's records
VESSEL_SLICE = 1 << 23


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` shuffled by ``columns`` into a fixed number of partitions, which joins on them can use as they lie."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def records_once(batch: DataFrame) -> DataFrame:
    """``(_slice, seq, mmsi, _t)`` with each ``seq`` once, partitioned by slices of ``seq``."""
    sliced = batch.select("seq", "mmsi", "_t", bucket_of("seq", SEQ_SLICE).alias("_slice"))
    return dealt_by(sliced, "_slice").groupBy("_slice", "seq").agg(F.min(F.struct("mmsi", "_t")).alias("r")).select("_slice", "seq", "r.*")


def _first_step(wanted: DataFrame, steps: DataFrame) -> DataFrame:
    """``wanted`` with ``raised_seq``: the ``seq`` of the first of ``steps`` that brings the clock to ``_due`` or beyond.

    Hours of event time are searched apart; where nothing follows within the
    hour, the first step of the next hour that has one counts.
    """
    hour = bucket_of("_t", MICROS_PER_HOUR).alias("_hour")
    rows = steps.select(hour, "_t", "seq", F.lit(None).cast("string").alias("mmsi"), F.lit(None).cast("long").alias("_seen")).unionByName(
        wanted.select(F.col("_due").alias("_t"), F.lit(None).cast("long").alias("seq"), "mmsi", "_seen").select(hour, "_t", "seq", "mmsi", "_seen")
    )
    # from the end of the hour, as Spark sums up a growing frame row by row but a shrinking one anew for every row
    following = Window.partitionBy("_hour").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = rows.groupBy("_hour").agg(F.min("seq").alias("_first")).select("_hour", F.min("_first").over(later).alias("_later"))
    found = rows.withColumn("_within", F.min("seq").over(following)).where(F.col("mmsi").isNotNull())
    return found.join(hours, "_hour").select("mmsi", "_seen", F.coalesce("_within", "_later").alias("raised_seq"))


def silence_alarms(
    records: DataFrame, waiting: DataFrame, clock: int | None, newest: int | None, hours: float, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Alarms ``(mmsi, _seen, raised_seq)`` of a batch, and the vessels ``(mmsi, _t)`` still within their time after it.

    ``records`` are those of :func:`records_once`.  ``waiting`` and ``clock``
    are what the batch before left, and ``newest`` is the clock after this one.
    A record that is ``hours`` or more behind the clock is ignored.  ``keep``
    persists what is read more than once, so that records are shuffled once
    by ``seq`` and once by vessel.
    """
    silence = F.lit(int(hours * MICROS_PER_HOUR))
    fronts = running_max_before(records, "seq", "_t", "_front", "_slice")
    fronts = fronts.withColumn("_clock", F.greatest("_front", F.lit(clock).cast("long"))).drop("_front")
    steps = fronts.where(F.col("_clock").isNull() | (F.col("_t") > F.col("_clock")))
    heard = fronts.where(F.col("_clock").isNull() | (F.col("_t") > F.col("_clock") - silence))

    before = waiting.select(F.lit(-1).cast("long").alias("seq"), "mmsi", "_t", F.lit(None).cast("long").alias("_clock"))
    own = heard.select(before.columns).unionByName(before).withColumn("_slice", bucket_of("seq", VESSEL_SLICE))
    own = keep(dealt_by(own, "mmsi", "_slice"))
    returned = running_max_before(own, "seq", "_t", "_seen", "_slice", ["mmsi"]).where(F.col("_clock") >= F.col("_seen") + silence)
    latest = own.groupBy("mmsi").agg(F.max("_t").alias("_t"))
    overdue = F.col("_t") + silence <= F.lit(newest).cast("long")
    silent = keep(returned.select("mmsi", "_seen").unionByName(latest.where(overdue).select("mmsi", F.col("_t").alias("_seen"))))
    return _first_step(silent.withColumn("_due", F.col("_seen") + silence), steps), latest.where(~overdue)
