"""Cleaning and traffic questions over the AIS position log.

The raw log has every value as text.  Cleaning reads the three measures as
numbers and keeps reports whose heading and course over ground are both at
most 360 (inclusive and one-sided: 360 and negative values pass, 511, null
and unreadable values fail).  Speed is read but neither bounded nor
required.  Every traffic question works on the cleaned rows, repeats
included.  Stations and statuses are grouped by their raw text unless a
question says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import finite, read_integer, read_number
from tessera.functions.time import day_of_month, date_prefix
from tessera.operators.common import computed_once
from tessera.operators.ranking import top_k, top_k_per_group

MEASURES = ["speedoverground", "courseoverground", "heading"]
ANGLE_LIMIT = 360.0
# Station pair of the co-observed speed question.
STATION_A = 10003
STATION_B = 8006


def typed_measures(raw: DataFrame) -> DataFrame:
    """The log with the three measures read as doubles and ``seq`` (when present) as bigint.

    Columns are resolved by name and kept in the input's order; columns the
    log does not have are simply absent, extra ones pass through as they
    are.  Each measure is parsed once per row: heading and course, which
    cleaning filters on, come out of :func:`computed_once` so the filter is
    not pushed into their parsing, and every other column passes beside it
    and is still pruned from the scan when a query does not use it.
    """
    missing = [c for c in MEASURES if c not in raw.columns]
    if missing:
        raise ValueError(f"position log lacks columns {missing}")
    cols = []
    for c in raw.columns:
        if c == "seq":
            cols.append(F.col("seq").try_cast("long").alias("seq"))
        elif c in MEASURES:
            cols.append(read_number(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c))
    parsed = raw.select(*cols).withColumns({c: finite(c) for c in MEASURES})
    return computed_once(parsed, ["heading", "courseoverground"])


def clean_positions(raw: DataFrame, angle_limit: float = ANGLE_LIMIT) -> DataFrame:
    """Rows whose heading and course read as numbers at most ``angle_limit``."""
    typed = typed_measures(raw)
    return typed.where((F.col("heading") <= angle_limit) & (F.col("courseoverground") <= angle_limit))


def rejected_positions(raw: DataFrame, angle_limit: float = ANGLE_LIMIT) -> DataFrame:
    """``(seq, reason)`` for every row cleaning drops, with its first failing check."""
    typed = typed_measures(raw)
    h, c = F.col("heading"), F.col("courseoverground")
    reason = (
        F.when(h.isNull(), F.lit("heading_missing"))
        .when(h > angle_limit, F.lit("heading_over_360"))
        .when(c.isNull(), F.lit("course_missing"))
        .when(c > angle_limit, F.lit("course_over_360"))
    )
    keys = ["seq"] if "seq" in typed.columns else []
    return typed.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())


def positions_per_station_day(clean: DataFrame) -> DataFrame:
    """``(day, station, n_positions)``: reports per day of month and raw station text."""
    return (
        clean.groupBy(day_of_month("timestamp").alias("day"), F.col("station"))
        .agg(F.count(F.lit(1)).alias("n_positions"))
    )


def positions_per_station_date(clean: DataFrame) -> DataFrame:
    """``(date, station, n_positions)``: reports per calendar date, months kept apart."""
    return clean.groupBy(date_prefix("timestamp").alias("date"), F.col("station")).agg(
        F.count(F.lit(1)).alias("n_positions")
    )


def positions_per_vessel(clean: DataFrame) -> DataFrame:
    """``(mmsi, n_positions)`` for every raw vessel id, null and malformed included."""
    return clean.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_positions"))


def positions_per_status(clean: DataFrame) -> DataFrame:
    """``(status, n_positions)`` for every raw status text, null included."""
    return clean.groupBy("status").agg(F.count(F.lit(1)).alias("n_positions"))


def most_tracked_vessels(clean: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` vessels with the most reports; ties broken by id, nulls last."""
    return top_k(positions_per_vessel(clean), [F.desc("n_positions"), F.asc_nulls_last("mmsi")], k)


def top_statuses(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent status texts; ties broken by text, nulls last."""
    return top_k(positions_per_status(clean), [F.desc("n_positions"), F.asc_nulls_last("status")], k)


def heading_course_deviation(clean: DataFrame) -> DataFrame:
    """``(station, avg_abs_diff)``: mean |heading - course|, without wrapping at 360."""
    return clean.groupBy("station").agg(
        F.avg(F.abs(F.col("heading") - F.col("courseoverground"))).alias("avg_abs_diff")
    )


def angular_difference(a: Column, b: Column) -> Column:
    """Difference of two compass angles the short way round, in [0, 180]."""
    d = F.pmod(F.abs(a - b), F.lit(360.0))
    return F.least(d, F.lit(360.0) - d)


def heading_course_deviation_circular(clean: DataFrame) -> DataFrame:
    """``(station, avg_angle_diff)``: mean compass difference between heading and course."""
    return clean.groupBy("station").agg(
        F.avg(angular_difference(F.col("heading"), F.col("courseoverground"))).alias("avg_angle_diff")
    )


def distinct_vessels_per_station_day(clean: DataFrame) -> DataFrame:
    """``(day, station, n_vessels)``: distinct non-null vessel ids per day of month and station."""
    return clean.groupBy(day_of_month("timestamp").alias("day"), F.col("station")).agg(
        F.countDistinct("mmsi").alias("n_vessels")
    )


def top_vessels_per_station(clean: DataFrame, k: int = 3) -> DataFrame:
    """``(station, rank, mmsi, n_positions)``: the ``k`` most tracked vessels of each station."""
    counts = (
        clean.where(F.col("mmsi").isNotNull())
        .groupBy("station", "mmsi")
        .agg(F.count(F.lit(1)).alias("n_positions"))
    )
    ranked = top_k_per_group(
        counts, ["station"], [F.desc("n_positions"), F.asc("mmsi")], k, spread_cols=["mmsi"]
    )
    return ranked.select("station", F.col("rank").cast("int").alias("rank"), "mmsi", "n_positions")


def status_mix_per_station(clean: DataFrame) -> DataFrame:
    """``(station, status, n_positions, share)``: each status's share of a station's reports."""
    counts = clean.groupBy("station", "status").agg(F.count(F.lit(1)).alias("n_positions"))
    # The per-station window sees one row per status of the station, a bounded set.
    total = F.sum("n_positions").over(Window.partitionBy("station"))
    return counts.select("station", "status", "n_positions", (F.col("n_positions") / total).alias("share"))


def filter_station(clean: DataFrame, station: int) -> DataFrame:
    """Rows whose trimmed station text reads as the integer ``station`` (``08006`` is 8006)."""
    return clean.where(read_integer(F.col("station")) == F.lit(station))


def co_observed_pairs(clean: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """``(day, mmsi, sog_a, sog_b)``: every report at ``a`` paired with every report at ``b``.

    The literal m x n self-join of one vessel-day's reports at the two
    stations.  It grows quadratically with a busy vessel-day, so the
    averages use :func:`co_observed_avg_speed` instead; this form states
    what that computes.
    """

    def side(station: int, name: str) -> DataFrame:
        return filter_station(clean, station).select(
            day_of_month("timestamp").alias("day"), "mmsi", F.col("speedoverground").alias(name)
        )

    return side(a, "sog_a").join(side(b, "sog_b"), ["day", "mmsi"], "inner")


def station_membership(clean: DataFrame, a: int, b: int) -> DataFrame:
    """Rows at station ``a`` or ``b`` (trimmed text read as an integer) with day and side flags."""
    station = read_integer(F.col("station"))
    rows = clean.select(
        day_of_month("timestamp").alias("day"),
        "mmsi",
        F.col("speedoverground").alias("sog"),
        station.alias("_station"),
    )
    return (
        computed_once(rows, ["day", "_station"])
        .select(
            "day", "mmsi", "sog",
            (F.col("_station") == F.lit(a)).alias("_at_a"),
            (F.col("_station") == F.lit(b)).alias("_at_b"),
        )
        .where(F.col("_at_a") | F.col("_at_b"))
    )


def co_observed_vessel_days(clean: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """``(day, mmsi, n_a, n_b, avg_sog_a, avg_sog_b)`` for vessel-days seen at both stations."""
    rows = station_membership(clean, a, b).where(F.col("day").isNotNull() & F.col("mmsi").isNotNull())
    at_a, at_b = F.col("_at_a"), F.col("_at_b")
    per_day = rows.groupBy("day", "mmsi").agg(
        F.count(F.when(at_a, F.lit(1))).alias("n_a"),
        F.count(F.when(at_b, F.lit(1))).alias("n_b"),
        F.count(F.when(at_a, F.col("sog"))).alias("c_a"),
        F.count(F.when(at_b, F.col("sog"))).alias("c_b"),
        F.sum(F.when(at_a, F.col("sog"))).alias("s_a"),
        F.sum(F.when(at_b, F.col("sog"))).alias("s_b"),
    )
    return per_day.where((F.col("n_a") > 0) & (F.col("n_b") > 0))


def co_observed_avg_speed(clean: DataFrame, a: int = STATION_A, b: int = STATION_B) -> DataFrame:
    """``(avg_sog)``: mean speed over all report pairs of one vessel-day at stations ``a`` and ``b``.

    Equivalent to joining the two stations' rows on (day, mmsi) and averaging
    each side over the m x n joined rows, but computed without the join: a
    vessel-day with m and n reports weighs its a-side sum by n and its b-side
    sum by m.  One scan, one shuffle by (day, mmsi) with map-side partial
    sums, and always exactly one row (null when nothing matches).
    """
    days = co_observed_vessel_days(clean, a, b)
    mean_a = F.try_divide(F.sum(F.col("s_a") * F.col("n_b")), F.sum(F.col("c_a") * F.col("n_b")))
    mean_b = F.try_divide(F.sum(F.col("s_b") * F.col("n_a")), F.sum(F.col("c_b") * F.col("n_a")))
    return days.agg(((mean_a + mean_b) / 2).cast("double").alias("avg_sog"))


def co_observed_speed_all_station_pairs(clean: DataFrame) -> DataFrame:
    """``(station_a, station_b, n_pairs, avg_sog)`` for every station pair a < b.

    Per (day, mmsi, station) the rows are reduced to a count, a non-null
    speed count and a speed sum; station pairs are then formed inside each
    vessel-day from those small summaries, whose number is bounded by the
    number of stations.
    """
    rows = computed_once(
        clean.select(
            day_of_month("timestamp").alias("day"),
            "mmsi",
            read_integer(F.col("station")).alias("station"),
            F.col("speedoverground").alias("sog"),
        ),
        ["day", "station"],
    ).where(F.col("day").isNotNull() & F.col("mmsi").isNotNull() & F.col("station").isNotNull())
    per_station = rows.groupBy("day", "mmsi", "station").agg(
        F.count(F.lit(1)).alias("n"), F.count("sog").alias("c"), F.sum("sog").alias("s")
    )
    left = per_station.select(
        "day", "mmsi", F.col("station").alias("station_a"), F.col("n").alias("n_a"),
        F.col("c").alias("c_a"), F.col("s").alias("s_a"),
    )
    right = per_station.select(
        "day", "mmsi", F.col("station").alias("station_b"), F.col("n").alias("n_b"),
        F.col("c").alias("c_b"), F.col("s").alias("s_b"),
    )
    pairs = left.join(right, ["day", "mmsi"]).where(F.col("station_a") < F.col("station_b"))
    mean_a = F.try_divide(F.sum(F.col("s_a") * F.col("n_b")), F.sum(F.col("c_a") * F.col("n_b")))
    mean_b = F.try_divide(F.sum(F.col("s_b") * F.col("n_a")), F.sum(F.col("c_b") * F.col("n_a")))
    return pairs.groupBy("station_a", "station_b").agg(
        F.sum(F.col("n_a") * F.col("n_b")).cast("long").alias("n_pairs"),
        ((mean_a + mean_b) / 2).cast("double").alias("avg_sog"),
    )
