"""Computing a DataFrame once, cutting its lineage, and the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; a local session may do without and uses its warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new, unused folder in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return a DataFrame that reads the stored result.

    Writes a reliable checkpoint to the shared folder, so later stages survive
    lost executors without recomputing.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new folder in the shared folder and read it back.

    For results too wide or too long for :func:`materialize`, whose files are
    not compressed.  The folder stays until the shared folder is cleaned.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
