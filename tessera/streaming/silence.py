"""Alarms for silent vessels, raised while the position log arrives.

Every micro-batch writes its alarms to a folder of its own and what it leaves
to the next as a new snapshot.  A batch that is replayed after a failure starts
from the same snapshot and replaces its own folders, so alarms are neither lost
nor repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import micros_to_timestamp
from tessera.operators.silence import records_once, silence_alarms
from tessera.operators.tracks import typed_reports, valid_mmsi
from tessera.sources.files import latest_snapshot
from tessera.streaming.positions import position_stream, run_available

ALARMS = "mmsi string, last_seen timestamp, raised_seq long"


def vessel_silence_alarms(
    spark: SparkSession, source_dir: str, checkpoint: str, output: str, hours: float = 2.0, max_files_per_trigger: int | None = None
) -> None:
    """Append an alarm to ``output/alarms`` for every vessel not heard for ``hours`` of the log's own clock.

    Files must arrive in the order of ``seq``; a record whose ``seq`` is not
    above all of earlier batches is a repetition and is skipped.  A vessel
    that returns may cause further alarms.
    """
    base = output.rstrip("/")
    typed = typed_reports(position_stream(spark, source_dir, max_files_per_trigger), ["seq", "mmsi", "_t"])
    usable = typed.where(valid_mmsi(F.col("mmsi")) & F.col("_t").isNotNull() & F.col("seq").isNotNull())

    def raise_alarms(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = latest_snapshot(session, f"{base}/waiting", below=batch_id)
        # the row without a vessel holds the clock and the last seq
        left = session.read.parquet(state) if state else session.createDataFrame([], "mmsi string, _t long, seq long")
        front = left.where("mmsi IS NULL").first()
        clock, last_seq = (front["_t"], front["seq"]) if front else (None, None)
        new = batch if last_seq is None else batch.where(F.col("seq") > last_seq)
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist(StorageLevel.DISK_ONLY))
            df.count()  # once computed, Spark knows how it is partitioned and need not shuffle it for a join
            return df

        try:
            records = keep(records_once(new))
            latest, newest_seq = records.agg(F.max("_t"), F.max("seq")).first()
            newest = max((t for t in (clock, latest) if t is not None), default=None)
            alarms, waiting = silence_alarms(records, left.where("mmsi IS NOT NULL").select("mmsi", "_t"), clock, newest, hours, keep)
            raised = alarms.select("mmsi", micros_to_timestamp("_seen").alias("last_seen"), "raised_seq")
            raised.write.mode("overwrite").parquet(f"{base}/alarms/batch={batch_id:012d}")
            if newest is not None:
                ends = session.createDataFrame([(None, newest, newest_seq if newest_seq is not None else last_seq)], left.schema)
                state = waiting.withColumn("seq", F.lit(None).cast("long")).unionByName(ends)
                state.write.mode("overwrite").parquet(f"{base}/waiting/snapshot={batch_id:012d}")
        finally:
            for df in reversed(kept):
                df.unpersist()

    run_available(usable.writeStream.foreachBatch(raise_alarms), checkpoint)


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """All alarms raised so far: ``(mmsi, last_seen, raised_seq)``."""
    return spark.read.schema(ALARMS).parquet(f"{output.rstrip('/')}/alarms/batch=*")
