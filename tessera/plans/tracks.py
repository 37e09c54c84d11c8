"""Trajectory, station-monitoring and log-quality queries over ``vessel_positions``.

Each function takes a Spark session and the folder holding the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import behaviour, clocks, encounters, log_quality, periods, ports, positions, statuses, tracks
from tessera.sources.checkpoints import new_folder, store
from tessera.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vessel_positions")


def _points(spark: SparkSession, folder: str, measures: list[str] = tracks.MEASURES) -> DataFrame:
    return tracks.track_points_micros(_raw(spark, folder), measures)


def track_points(spark: SparkSession, folder: str) -> DataFrame:
    """One validated point per vessel and event time, with typed measures."""
    return tracks.track_points(_raw(spark, folder))


def track_distance_per_vessel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distance sailed per vessel and UTC date."""
    return tracks.track_distance_per_vessel_day(_points(spark, folder, ["latitude", "longitude"]))


def implied_speed_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive points implying more than 60 knots."""
    return tracks.implied_speed_jumps(_points(spark, folder, ["latitude", "longitude"]))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive points."""
    return tracks.status_transitions(_points(spark, folder, ["status"]))


def vessel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Track sessions split at reporting gaps over 30 minutes."""
    return tracks.vessel_sessions(_points(spark, folder, ["latitude", "longitude"]))


def vessel_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of at least 10 minutes below 0.5 knots."""
    return tracks.vessel_stops(_points(spark, folder, ["latitude", "longitude", "sog"]))


def resampled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every vessel's position at each full ten minutes, interpolated over gaps of up to 30 minutes."""
    return tracks.resampled_tracks(_points(spark, folder, ["latitude", "longitude"]))


def grid_cell_density(spark: SparkSession, folder: str) -> DataFrame:
    """Points and vessels per 0.1 degree cell and UTC date."""
    return tracks.grid_cell_density(_points(spark, folder, ["latitude", "longitude"]))


def vessel_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest point of every vessel and its number of points."""
    return tracks.vessel_last_position(_points(spark, folder))


def station_reception_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences over one hour per station."""
    return tracks.station_reception_gaps(_raw(spark, folder))


def hourly_station_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and vessels per station and event-time hour."""
    return tracks.hourly_station_traffic(_raw(spark, folder))


def station_daily_speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Speed count, mean, minimum and maximum per station and UTC date."""
    return tracks.station_daily_speed_stats(positions.clean_positions(_raw(spark, folder)))


def vessel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reports, stations, first/last sighting and mean speed per vessel and UTC date."""
    return tracks.vessel_daily_summary(_raw(spark, folder))


def deduplicate_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct report, with copy and station counts."""
    return tracks.deduplicate_positions(_raw(spark, folder))


def position_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, missing, unavailable and malformed values of every log column per station."""
    return log_quality.position_log_quality(_raw(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports more than 10 minutes behind the latest event time already received."""
    return tracks.late_reports(_raw(spark, folder))


def station_vessel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard index of the vessel sets of every station pair."""
    return tracks.station_vessel_overlap(_raw(spark, folder))


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel pairs within 0.5 km of each other in the same minute."""
    return encounters.close_encounters(_points(spark, folder, ["latitude", "longitude"]))


def encounter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of vessels linked by close encounters."""
    return encounters.encounter_groups(encounters.close_encounters(_points(spark, folder, ["latitude", "longitude"])))


def vessel_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels grouped into behaviour clusters (moored, slow, cruising, fast) by k-means."""
    return behaviour.vessel_behavior_clusters(_points(spark, folder))


def ports_from_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Ports and anchorages: places where at least ten stops lie within a kilometre."""
    return ports.ports(ports.port_stops(vessel_stops(spark, folder)))


def station_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """How far the clocks of every two stations are apart, from vessels that both hear."""
    return clocks.station_clock_offsets(_raw(spark, folder))


def vessels_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels seen between any two dates and on both of them, from a stored sketch for each date."""
    days = store(periods.daily_vessel_sketches(_points(spark, folder, [])), "daily-vessels")
    return periods.vessels_per_period(days)


def corrected_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Every track point with its vessel's most plausible status, given that real changes are rare."""
    return statuses.corrected_statuses(_points(spark, folder, ["status"]))


def port_call_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vessel's calls at ports, with the port it came from.

    The result is read from ``calls`` in a new folder of the shared folder;
    ``ports`` beside it holds a row for each port.
    """
    out = new_folder(spark, "port-calls")
    members = ports.port_stops(vessel_stops(spark, folder))
    ports.ports(members).write.parquet(f"{out}/ports")
    ports.port_calls(members, _points(spark, folder, ["latitude", "longitude"])).write.parquet(f"{out}/calls")
    return spark.read.parquet(f"{out}/calls")
