"""Load the raw text log into a typed position table partitioned by UTC date.

Each run ingests the log files of a folder that earlier runs have not
recorded in the manifest, as one batch:

* records are read as CSV with a header and an explicit all-text schema;
* exact repeats (same ``seq``) are stored once, also across batches: a seq
  already stored for the same date by another batch is skipped;
* records with an invalid event time (``bad_time``) or a vessel id that is
  not nine digits (``bad_mmsi``) go to the quarantine table with the reason;
* the typed table is partitioned by ``date`` and ``batch`` and written with
  dynamic partition overwrite, so rerunning a batch replaces exactly its own
  partitions and never duplicates rows;
* the batch id is derived from its file names, and the files are added to
  the manifest only after both tables are written: a run that stops midway
  is redone by the next run under the same id, or its rows are skipped as
  already stored.

Run it from the command line::

    python -m tessera.plans.ingest LOG_FOLDER TABLE QUARANTINE MANIFEST
"""

from __future__ import annotations

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.time import micros_to_date, micros_to_timestamp
from tessera.operators.sequences import bucket_of
from tessera.operators.tracks import typed_reports, valid_mmsi
from tessera.sources.files import path_exists
from tessera.sources.positions import POSITION_SCHEMA, read_positions_csv

TYPED_COLUMNS = [
    "seq", "event_time", "date", "station", "mmsi", "latitude", "longitude", "sog", "cog", "heading", "status",
]
TYPED_SCHEMA = (
    "seq long, event_time timestamp, date date, station long, mmsi string, latitude double, longitude double, "
    "sog double, cog double, heading double, status string"
)
SEQ_SLICE = 1 << 17
_MANIFEST_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("batch", T.StringType())])


def typed_positions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log records into ``(typed, quarantine)``, repeats included.

    Typed rows carry the columns of :data:`TYPED_COLUMNS`; latitude and
    longitude are null when unreadable or out of range.  Quarantine rows are
    ``(seq, reason)``.
    """
    typed = typed_reports(raw)
    reason = F.when(F.col("_t").isNull(), F.lit("bad_time")).when(~valid_mmsi(F.col("mmsi")), F.lit("bad_mmsi"))
    flagged = typed.withColumn("_reason", reason)
    good = flagged.where(F.col("_reason").isNull()).select(
        "seq",
        micros_to_timestamp("_t").alias("event_time"),
        micros_to_date("_t").alias("date"),
        "station", "mmsi", "latitude", "longitude", "sog", "cog", "heading", "status",
    )
    bad = flagged.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return good, bad


def pending_files(spark: SparkSession, log_folder: str, manifest_path: str) -> list[str]:
    """Log files in ``log_folder`` not yet recorded in the manifest, sorted."""
    files = sorted(spark.read.schema(POSITION_SCHEMA).csv(log_folder).inputFiles())
    if not path_exists(spark, manifest_path):
        return files
    done = spark.read.parquet(manifest_path).select("file")
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    return sorted(r["file"] for r in listed.join(done, "file", "left_anti").collect())


def ingest_batch(
    spark: SparkSession, files: list[str], table_path: str, quarantine_path: str, batch: str
) -> None:
    """Ingest ``files`` as batch ``batch`` (rerunnable: replaces the batch's own partitions)."""
    raw = read_positions_csv(spark, files, schema=POSITION_SCHEMA)
    good, bad = typed_positions(raw)
    records = good.select("seq", F.struct(F.lit(False).alias("stored"), *good.columns).alias("record"))
    if path_exists(spark, table_path):
        # Only dates this batch touches can hold its seqs: the semi-join on the
        # partition column lets dynamic partition pruning skip all other dates.
        dates = good.select("date").distinct()
        stored = (
            spark.read.schema(good.withColumn("batch", F.lit(batch)).schema).parquet(table_path)
            .where(F.col("batch") != batch)
            .select("date", "seq")
            .join(dates, "date", "left_semi")
        )
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in good.dtypes]
        records = records.unionByName(stored.select("seq", F.struct(F.lit(True).alias("stored"), *nothing).alias("record")))
    # One shuffle finds repeats and lays out the table: neighbours in the log share a file, and a stored seq outdoes its copies.
    sliced = records.withColumn("_slice", bucket_of("seq", SEQ_SLICE)).repartition("_slice")
    distinct = sliced.groupBy("_slice", "seq").agg(F.max("record").alias("record")).where("NOT record.stored")
    (
        distinct.select(*[F.col("record")[c].alias(c) for c in good.columns], F.lit(batch).alias("batch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch")
        .parquet(table_path)
    )
    bad = bad.dropDuplicates(["seq"]).withColumn("batch", F.lit(batch))
    if path_exists(spark, quarantine_path):
        held = spark.read.schema(bad.schema).parquet(quarantine_path).where(F.col("batch") != batch)
        bad = bad.join(held.select("seq"), "seq", "left_anti")
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine_path)
    )


def ingest_positions(
    spark: SparkSession, log_folder: str, table_path: str, quarantine_path: str, manifest_path: str
) -> str | None:
    """Ingest the pending files of ``log_folder``; returns the batch id, or None when nothing is pending."""
    files = pending_files(spark, log_folder, manifest_path)
    if not files:
        return None
    batch = "b" + hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    ingest_batch(spark, files, table_path, quarantine_path, batch)
    spark.createDataFrame([(f, batch) for f in files], _MANIFEST_SCHEMA).write.mode("append").parquet(manifest_path)
    return batch


def read_typed_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed position table in its published column order."""
    return spark.read.schema(TYPED_SCHEMA).parquet(table_path).select(*TYPED_COLUMNS)


def main(argv: list[str]) -> int:
    if len(argv) != 4:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("position-ingest").getOrCreate()
    batch = ingest_positions(spark, *argv)
    print(batch or "nothing new")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
