"""Vessel traffic queries over a folder holding the ``vessel_positions`` table.

Each function takes a Spark session and the folder and returns a lazy
DataFrame over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import positions, report
from tessera.sources.checkpoints import materialize
from tessera.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vessel_positions")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return positions.clean_positions(_raw(spark, folder))


def clean_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with readable heading and course of at most 360, measures typed."""
    return _clean(spark, folder)


def rejected_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reports cleaning drops, with the first failing check."""
    return positions.rejected_positions(_raw(spark, folder))


def positions_per_station_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports per day of month and raw station."""
    return positions.positions_per_station_day(_clean(spark, folder))


def positions_per_station_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports per calendar date and raw station."""
    return positions.positions_per_station_date(_clean(spark, folder))


def positions_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports per raw vessel id."""
    return positions.positions_per_vessel(_clean(spark, folder))


def positions_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports per raw status code."""
    return positions.positions_per_status(_clean(spark, folder))


def most_tracked_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """The vessel with the most cleaned reports."""
    return positions.most_tracked_vessels(_clean(spark, folder), 1)


def top_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent status codes."""
    return positions.top_statuses(_clean(spark, folder), 3)


def co_observed_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Pair-weighted mean speed of vessel-days seen at stations 10003 and 8006."""
    return positions.co_observed_avg_speed(_clean(spark, folder))


def co_observed_vessel_days(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel-days seen at stations 10003 and 8006 with counts and mean speeds."""
    return positions.co_observed_vessel_days(_clean(spark, folder)).select(
        "day", "mmsi", "n_a", "n_b",
        F.try_divide(F.col("s_a"), F.col("c_a")).alias("avg_sog_a"),
        F.try_divide(F.col("s_b"), F.col("c_b")).alias("avg_sog_b"),
    )


def co_observed_speed_all_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The co-observed speed question for every station pair."""
    return positions.co_observed_speed_all_station_pairs(_clean(spark, folder))


def heading_course_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean |heading - course| per raw station, no wrapping."""
    return positions.heading_course_deviation(_clean(spark, folder))


def heading_course_deviation_circular(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compass difference between heading and course per raw station."""
    return positions.heading_course_deviation_circular(_clean(spark, folder))


def distinct_vessels_per_station_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vessels per day of month and raw station."""
    return positions.distinct_vessels_per_station_day(_clean(spark, folder))


def top_vessels_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """The three most tracked vessels at each station."""
    return positions.top_vessels_per_station(_clean(spark, folder), 3)


def status_mix_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each status among a station's cleaned reports."""
    return positions.status_mix_per_station(_clean(spark, folder))


def traffic_report(clean: DataFrame) -> DataFrame:
    """The five answers from cleaned rows; computes and stores their shared aggregate now."""
    return report.report_answers(materialize(report.report_aggregate(clean)))


def vessel_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five traffic questions as one long table, from one scan of the log."""
    return traffic_report(_clean(spark, folder))
