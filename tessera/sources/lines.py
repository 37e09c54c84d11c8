"""Text files read as numbered lines: ``(file, line_no, line)``.

Files are split across tasks as usual.  Each split is read in order, so a
line's number is the number of lines in the earlier splits of its file plus
its position inside its own split.  The per-split line counts are a tiny
table (one row per split) and are summed with a window per file; the lines
themselves never leave their task.  Only ``\\n`` ends a line, so carriage
returns stay part of the line text as in the stored line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of a file, a folder or a glob, as ``(file, line_no, line)``.

    ``file`` is the base name of the file and ``line_no`` counts from 1 within
    it.  Reading is distributed: no file passes whole through one task
    beyond its own splits.
    """
    rows = _scan(spark, path)
    splits = rows.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return rows.join(splits, ["_path", "_split"]).select(
        "file",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_lines_unnumbered(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines as ``(file, line)`` in one scan, for jobs that need no line numbers."""
    return _scan(spark, path).select("file", "line")
