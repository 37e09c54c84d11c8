"""How many values of each log column are usable, per receiving station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import read_number
from tessera.functions.text import WHITESPACE_CLASS
from tessera.functions.time import event_time_micros
from tessera.operators.tracks import valid_mmsi

BLANK_PATTERN = rf"^[{WHITESPACE_CLASS}]*\z"
DIGITS_PATTERN = rf"^[{WHITESPACE_CLASS}]*[0-9]+[{WHITESPACE_CLASS}]*\z"
HIGHEST_STATUS = 15
# The value that stands for "not available" in each numeric column.
NOT_AVAILABLE = {"latitude": 91.0, "longitude": 181.0, "speedoverground": 102.3, "courseoverground": 360.0, "heading": 511.0}
CLASSES = ["valid", "missing", "unavailable", "malformed"]


def _in_range(column: str, number: Column) -> Column:
    if column in ("latitude", "longitude"):
        return F.abs(number) <= NOT_AVAILABLE[column] - 1
    return (number >= 0) & (number < (360.0 if column == "heading" else NOT_AVAILABLE[column]))


def position_log_quality(raw: DataFrame) -> DataFrame:
    """``(station, column_name, n_valid, n_missing, n_unavailable, n_malformed)`` over all rows of the log.

    Stations are told apart by their raw text.  Every value falls into the
    first class that fits: missing, unavailable, valid, malformed.  The log is
    read once: values are classed in their row and counted before any shuffle.
    """
    columns = ["timestamp", "mmsi", *NOT_AVAILABLE, "status"]
    text = raw.select("station", *[F.col(c).cast("string").alias(c) for c in columns])
    numbers = text.withColumns({f"{c}_number": read_number(c) for c in [*NOT_AVAILABLE, "status"]})
    valid = {
        "timestamp": event_time_micros("timestamp").isNotNull(),
        "mmsi": valid_mmsi(F.col("mmsi")),
        "status": F.col("status").rlike(DIGITS_PATTERN) & (F.col("status_number") <= HIGHEST_STATUS),
    } | {c: _in_range(c, F.col(f"{c}_number")) for c in NOT_AVAILABLE}

    def class_of(c: str) -> Column:
        found = F.when(F.col(c).isNull() | F.col(c).rlike(BLANK_PATTERN), "missing")
        if c in NOT_AVAILABLE:
            found = found.when(F.col(f"{c}_number") == NOT_AVAILABLE[c], "unavailable")
        return found.when(valid[c], "valid").otherwise("malformed")

    classed = numbers.select("station", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), class_of(c).alias("class")) for c in columns])))
    return classed.groupBy("station", "column_name").agg(*[F.count_if(F.col("class") == k).alias(f"n_{k}") for k in CLASSES])
