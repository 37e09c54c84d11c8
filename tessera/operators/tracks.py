"""Vessel trajectories: validated track points and what follows from consecutive points.

A track point is a usable report (nine-digit vessel id, valid event time,
position within range) reduced to one per (vessel, event time), keeping the
copy with the smallest ``seq``.  Event times are carried as UTC epoch
microseconds (``_t``) for arithmetic and exposed as ``timestamp`` columns.

Consecutive-point logic uses :mod:`tessera.operators.sequences`, so a vessel
with a huge track is processed day by day rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km
from tessera.functions.numbers import finite, read_integer, read_number
from tessera.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    event_time_micros,
    micros_to_date,
    micros_to_timestamp,
    truncate_micros,
)
from tessera.operators.common import computed_once
from tessera.operators.sequences import bucket_of, running_max_before, segments, with_previous

MMSI_PATTERN = r"^[0-9]{9}\z"
# Speed over ground of 102.3 knots or more means "not available".
SOG_NOT_AVAILABLE = 102.3
KNOTS_PER_KMH = 1 / 1.852
MEASURES = ["station", "latitude", "longitude", "sog", "cog", "heading", "status"]
TRACK_COLUMNS = ["mmsi", "event_time", "seq", "station", "latitude", "longitude", "sog", "cog", "heading", "status"]


def valid_mmsi(mmsi: Column) -> Column:
    return F.coalesce(mmsi.rlike(MMSI_PATTERN), F.lit(False))


def _within(v: str, low: float, high: float, high_inclusive: bool = True) -> Column:
    c = F.col(v)
    upper = c <= high if high_inclusive else c < high
    return F.when((c >= low) & upper, c)


_PARSERS = {
    "seq": lambda: F.col("seq").cast("long"),
    "_t": lambda: event_time_micros(F.col("timestamp").cast("string")),
    "mmsi": lambda: F.col("mmsi").cast("string"),
    "station": lambda: read_integer(F.col("station").cast("string")),
    "latitude": lambda: read_number(F.col("latitude").cast("string")),
    "longitude": lambda: read_number(F.col("longitude").cast("string")),
    "sog": lambda: read_number(F.col("speedoverground").cast("string")),
    "cog": lambda: read_number(F.col("courseoverground").cast("string")),
    "heading": lambda: read_number(F.col("heading").cast("string")),
    "status": lambda: F.col("status").cast("string"),
}

_RANGES = {
    "latitude": (-90.0, 90.0, True),
    "longitude": (-180.0, 180.0, True),
    "sog": (0.0, SOG_NOT_AVAILABLE, False),
    "cog": (0.0, 360.0, False),
    "heading": (0.0, 360.0, False),
}


def typed_reports(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Log rows with event time, typed position and measures (nothing dropped).

    ``_t`` is the UTC event time in epoch microseconds, null when invalid.
    Latitude and longitude are null when unreadable or out of range; speed,
    course and heading are null when not available.  Only ``columns`` (all by
    default) are parsed.  Values are parsed in one projection and
    range-checked in the next, and filters on the result are not pushed into
    the parsing, so each value is parsed once; the finite ranges also reject
    overflowed values.
    """
    names = columns or list(_PARSERS)
    parsed = raw.select(*[_PARSERS[c]().alias(c) for c in names])
    checked = parsed.withColumns(
        {c: _within(c, lo, hi, inc) for c, (lo, hi, inc) in _RANGES.items() if c in names}
    )
    return computed_once(checked, [c for c in names if c not in ("seq", "mmsi", "status")])


def track_points_micros(raw: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """``(mmsi, _day, _t, seq, *measures)``: track points with the event time in epoch microseconds.

    Reports are partitioned by vessel and UTC day once.  Choosing the first
    copy, windows over consecutive points and their daily summaries all work
    inside these partitions.
    """
    names = ["seq", "_t", "mmsi", *dict.fromkeys(["latitude", "longitude", *measures])]
    # the null check on the vessel id is what a join on it would add to one of its sides only
    usable = F.col("mmsi").isNotNull() & valid_mmsi(F.col("mmsi"))
    for c in ("_t", "latitude", "longitude"):
        usable &= F.col(c).isNotNull()
    reports = typed_reports(raw, names).where(usable).withColumn("_day", bucket_of("_t", MICROS_PER_DAY))
    kept = ["seq", *measures]
    first = reports.repartition("mmsi", "_day").groupBy("mmsi", "_day", "_t").agg(F.min(F.struct(*kept)).alias("_p"))
    return first.select("mmsi", "_day", "_t", *[F.col("_p")[c].alias(c) for c in kept])


def track_points(raw: DataFrame) -> DataFrame:
    """``(mmsi, event_time, seq, station, latitude, longitude, sog, cog, heading, status)``."""
    pts = track_points_micros(raw)
    return pts.select(
        "mmsi", micros_to_timestamp("_t").alias("event_time"), *[c for c in TRACK_COLUMNS if c not in ("mmsi", "event_time")]
    )


def consecutive_legs(points: DataFrame, carry: list[str]) -> DataFrame:
    """Each point with its predecessor's ``_t`` and ``carry`` columns, and the leg length in km."""
    cols = sorted(set(carry) | {"latitude", "longitude"})
    legs = with_previous(points, ["mmsi"], "_t", cols, "_day")
    return legs.withColumn(
        "leg_km",
        F.when(
            F.col("prev__t").isNotNull(),
            haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")),
        ),
    )


def track_distance_per_vessel_day(points: DataFrame) -> DataFrame:
    """``(mmsi, date, n_points, distance_km)``; a leg counts on the date of its later point."""
    legs = consecutive_legs(points, [])
    days = legs.groupBy("mmsi", "_day").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
    )
    return days.select("mmsi", F.date_from_unix_date(F.col("_day").cast("int")).alias("date"), "n_points", "distance_km")


def implied_speed_jumps(points: DataFrame, max_knots: float = 60.0) -> DataFrame:
    """``(mmsi, from_time, to_time, distance_km, implied_knots)`` for legs faster than ``max_knots``."""
    legs = consecutive_legs(points, []).where(F.col("prev__t").isNotNull())
    hours = (F.col("_t") - F.col("prev__t")) / F.lit(float(MICROS_PER_HOUR))
    knots = F.col("leg_km") / hours * F.lit(KNOTS_PER_KMH)
    return (
        legs.select(
            "mmsi",
            micros_to_timestamp("prev__t").alias("from_time"),
            micros_to_timestamp("_t").alias("to_time"),
            F.col("leg_km").alias("distance_km"),
            knots.alias("implied_knots"),
        )
        .where(F.col("implied_knots") > max_knots)
    )


def status_transitions(points: DataFrame) -> DataFrame:
    """``(from_status, to_status, n_transitions, n_vessels)`` between consecutive points."""
    legs = with_previous(points, ["mmsi"], "_t", ["status"], "_day")
    changes = legs.where(
        F.col("prev_status").isNotNull() & F.col("status").isNotNull() & (F.col("prev_status") != F.col("status"))
    )
    return changes.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("mmsi").alias("n_vessels")
    )


def vessel_sessions(points: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """``(mmsi, session_start, session_end, n_points, distance_km)``.

    A session starts at a vessel's first point and at every point more than
    ``gap_minutes`` after the previous one.  Previous point and session start
    come from one pass of :func:`~tessera.operators.sequences.segments`.
    """
    gap = int(gap_minutes * MICROS_PER_MINUTE)

    def starts(prev, cur):
        return prev("_t").isNull() | (cur("_t") - prev("_t") > gap)

    seg = segments(points, ["mmsi"], "_t", ["latitude", "longitude"], starts, "_day")
    leg = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    inner_leg = F.when(F.col("_start").isNull(), leg)
    return seg.groupBy("mmsi", "_segment").agg(
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(inner_leg), F.lit(0.0)).alias("distance_km"),
    ).select(
        "mmsi",
        micros_to_timestamp("_segment").alias("session_start"),
        micros_to_timestamp("_end").alias("session_end"),
        "n_points",
        "distance_km",
    )


def vessel_stops(
    points: DataFrame, max_sog: float = 0.5, max_gap_minutes: float = 30.0, min_minutes: float = 10.0
) -> DataFrame:
    """``(mmsi, stop_start, stop_end, n_points, latitude, longitude)`` for long-enough still runs.

    A run is a maximal sequence of consecutive points all with known speed
    below ``max_sog`` knots and no gap above ``max_gap_minutes``.  Points that
    are not still start a segment of their own, which is dropped.
    """
    gap = int(max_gap_minutes * MICROS_PER_MINUTE)
    with_still = points.withColumn("_still", F.coalesce(F.col("sog") < max_sog, F.lit(False)))

    def starts(prev, cur):
        broken = prev("_t").isNull() | ~F.coalesce(prev("_still"), F.lit(False)) | (cur("_t") - prev("_t") > gap)
        return ~cur("_still") | broken

    seg = segments(with_still, ["mmsi"], "_t", ["_still"], starts, "_day").where(F.col("_still"))
    runs = seg.groupBy("mmsi", "_segment").agg(
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("n_points"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return runs.where(F.col("_end") - F.col("_segment") >= int(min_minutes * MICROS_PER_MINUTE)).select(
        "mmsi",
        micros_to_timestamp("_segment").alias("stop_start"),
        micros_to_timestamp("_end").alias("stop_end"),
        "n_points",
        "latitude",
        "longitude",
    )


def resampled_tracks(points: DataFrame, step_minutes: int = 10, max_gap_minutes: int = 30) -> DataFrame:
    """``(mmsi, mark_time, latitude, longitude, gap_seconds)`` at every full ``step_minutes`` of a track.

    A point answers for the marks after its predecessor up to itself.  On a
    mark it gives its own position and a gap of 0; marks before it are
    interpolated in time, unless the gap exceeds ``max_gap_minutes``.
    """
    step, widest = step_minutes * MICROS_PER_MINUTE, max_gap_minutes * MICROS_PER_MINUTE
    legs = with_previous(points, ["mmsi"], "_t", ["latitude", "longitude"], "_day")
    gap = F.col("_t") - F.col("prev__t")
    last = truncate_micros("_t", step)
    after_previous = truncate_micros("prev__t", step) + F.lit(step)
    first = F.when(gap <= widest, after_previous).otherwise(F.when(last == F.col("_t"), last))
    marks = legs.withColumns({"_first": first, "_last": last}).where("_first <= _last").withColumn(
        "_mark", F.explode(F.sequence("_first", "_last", F.lit(step)))
    )
    hit, share = F.col("_mark") == F.col("_t"), (F.col("_mark") - F.col("prev__t")) / gap

    def at_mark(c: str) -> Column:
        between = F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share
        return F.when(hit, F.col(c)).otherwise(between).alias(c)

    return marks.select(
        "mmsi",
        micros_to_timestamp("_mark").alias("mark_time"),
        at_mark("latitude"),
        at_mark("longitude"),
        F.when(hit, F.lit(0.0)).otherwise(gap / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"),
    )


def grid_cell_density(points: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """``(date, cell_lat, cell_lon, n_points, n_vessels)`` on a grid of 1/``cells_per_degree`` degree."""
    return points.groupBy(
        micros_to_date("_t").alias("date"),
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_points"), F.countDistinct("mmsi").alias("n_vessels"))


def vessel_last_position(points: DataFrame) -> DataFrame:
    """``(mmsi, event_time, latitude, longitude, sog, cog, heading, status, station, n_points)``."""
    rest = ["latitude", "longitude", "sog", "cog", "heading", "status", "station"]
    last = points.groupBy("mmsi").agg(
        F.max(F.struct("_t", *rest)).alias("_p"), F.count(F.lit(1)).alias("n_points")
    )
    return last.select(
        "mmsi",
        micros_to_timestamp(F.col("_p")["_t"]).alias("event_time"),
        *[F.col("_p")[c].alias(c) for c in rest],
        "n_points",
    )


def station_reception_gaps(raw: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """``(station, gap_start, gap_end, gap_minutes)`` for silences longer than ``gap_minutes``."""
    typed = typed_reports(raw, ["station", "_t"]).where(F.col("_t").isNotNull() & F.col("station").isNotNull())
    times = typed.withColumn("_day", bucket_of("_t", MICROS_PER_DAY)).repartition("station", "_day").distinct()
    legs = with_previous(times, ["station"], "_t", [], "_day").where(F.col("prev__t").isNotNull())
    minutes = (F.col("_t") - F.col("prev__t")) / F.lit(float(MICROS_PER_MINUTE))
    return legs.where(F.col("_t") - F.col("prev__t") > int(gap_minutes * MICROS_PER_MINUTE)).select(
        "station",
        micros_to_timestamp("prev__t").alias("gap_start"),
        micros_to_timestamp("_t").alias("gap_end"),
        minutes.alias("gap_minutes"),
    )


def hourly_station_traffic(raw: DataFrame) -> DataFrame:
    """``(station, hour, n_reports, n_vessels)`` over distinct log records with valid time and station."""
    typed = typed_reports(raw.dropDuplicates(["seq"]), ["station", "_t", "mmsi"]).where(
        F.col("_t").isNotNull() & F.col("station").isNotNull()
    )
    return typed.groupBy(
        "station", micros_to_timestamp(truncate_micros("_t", MICROS_PER_HOUR)).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("mmsi").alias("n_vessels"))


def station_daily_speed_stats(clean: DataFrame) -> DataFrame:
    """``(station, date, n, avg_sog, min_sog, max_sog)`` over cleaned rows with a known speed."""
    rows = computed_once(
        clean.select(
            read_integer(F.col("station")).alias("station"),
            event_time_micros(F.col("timestamp")).alias("_t"),
            F.col("speedoverground").alias("sog"),
        ),
        ["station", "_t", "sog"],
    ).where(
        F.col("station").isNotNull()
        & F.col("_t").isNotNull()
        & F.col("sog").isNotNull()
        & (F.col("sog") < SOG_NOT_AVAILABLE)
    )
    return rows.groupBy("station", micros_to_date("_t").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sog").alias("avg_sog"),
        F.min("sog").alias("min_sog"),
        F.max("sog").alias("max_sog"),
    )


def vessel_daily_summary(raw: DataFrame) -> DataFrame:
    """``(mmsi, date, n_reports, n_stations, first_seen, last_seen, avg_sog)`` per vessel and UTC date."""
    parsed = raw.dropDuplicates(["seq"]).select(
        F.col("mmsi").cast("string").alias("mmsi"),
        event_time_micros(F.col("timestamp").cast("string")).alias("_t"),
        read_integer(F.col("station").cast("string")).alias("station"),
        read_number(F.col("speedoverground").cast("string")).alias("sog"),
    )
    rows = (
        computed_once(parsed.withColumn("sog", finite("sog")), ["_t", "station", "sog"])
        .where(valid_mmsi(F.col("mmsi")) & F.col("_t").isNotNull())
    )
    return rows.groupBy("mmsi", micros_to_date("_t").alias("date")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("station").alias("n_stations"),
        micros_to_timestamp(F.min("_t")).alias("first_seen"),
        micros_to_timestamp(F.max("_t")).alias("last_seen"),
        F.avg(F.when(F.col("sog") < SOG_NOT_AVAILABLE, F.col("sog"))).alias("avg_sog"),
    )


def deduplicate_positions(raw: DataFrame) -> DataFrame:
    """One row per distinct report text, with the first copy's ``seq``/``station`` and copy counts."""
    texts = ["timestamp", "mmsi", "latitude", "longitude", "speedoverground", "courseoverground", "heading", "status"]
    # few rows are copies: they are dealt out before they are grouped, as tasks would sort whole parts of the log for little
    grouped = raw.repartition(*texts).groupBy(*texts).agg(
        F.min(F.struct(F.col("seq").cast("long").alias("seq"), F.col("station"))).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("station").alias("n_stations"),
    )
    return grouped.select(
        F.col("_first")["seq"].alias("seq"),
        "timestamp",
        F.col("_first")["station"].alias("station"),
        *texts[1:],
        "n_copies",
        "n_stations",
    )


def late_reports(raw: DataFrame, allowed_minutes: float = 10.0, seq_bucket: int = 1 << 20) -> DataFrame:
    """``(seq, mmsi, event_time, max_before, delay_seconds)`` for reports behind the arrival front.

    ``max_before`` is the greatest event time among records with a smaller
    ``seq`` (arrival order); a record is late when its event time is more
    than ``allowed_minutes`` before it.
    """
    reports = typed_reports(raw, ["seq", "mmsi", "_t"]).where(F.col("seq").isNotNull() & F.col("_t").isNotNull())
    slices = reports.withColumn("_slice", bucket_of("seq", seq_bucket)).repartition("_slice")
    # the struct keeps both columns in each use of the rows, so one exchange serves them all
    once = slices.groupBy("_slice", "seq").agg(F.min(F.struct("_t", "mmsi")).alias("_r")).select("_slice", "seq", "_r.*")
    fronts = running_max_before(once, "seq", "_t", "_front", "_slice")
    late = fronts.where(F.col("_t") < F.col("_front") - F.lit(int(allowed_minutes * MICROS_PER_MINUTE)))
    return late.select(
        "seq",
        "mmsi",
        micros_to_timestamp("_t").alias("event_time"),
        micros_to_timestamp("_front").alias("max_before"),
        ((F.col("_front") - F.col("_t")) / F.lit(float(MICROS_PER_SECOND))).alias("delay_seconds"),
    )


def station_vessel_overlap(raw: DataFrame) -> DataFrame:
    """``(station_a, station_b, n_a, n_b, n_both, jaccard)`` of station vessel sets.

    Pairs are formed inside each vessel's own set of stations, which is
    bounded by the number of stations.
    """
    seen = (
        typed_reports(raw, ["station", "mmsi"])
        .where(F.col("station").isNotNull() & valid_mmsi(F.col("mmsi")))
        .distinct()
    )
    sizes = seen.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    a = seen.select(F.col("station").alias("station_a"), "mmsi")
    b = seen.select(F.col("station").alias("station_b"), "mmsi")
    both = (
        a.join(b, "mmsi")
        .where(F.col("station_a") < F.col("station_b"))
        .groupBy("station_a", "station_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    out = both.join(sizes.select(F.col("station").alias("station_a"), F.col("n").alias("n_a")), "station_a").join(
        sizes.select(F.col("station").alias("station_b"), F.col("n").alias("n_b")), "station_b"
    )
    return out.select(
        "station_a",
        "station_b",
        "n_a",
        "n_b",
        "n_both",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
    )
