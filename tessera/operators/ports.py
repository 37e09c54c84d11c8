"""Ports and anchorages: places where many stops lie close together.

Stops are clustered by density.  All stops in one small cube are close to each
other, so a cube with enough of them needs no comparison, however many ships
call there; only stops in thin cubes are counted against their surroundings.
Dense stops are then joined by patches, cubes so small that one member stands
for all.  Two patches are joined where their members' distance leaves no doubt.
The few pairs that stay open and could still connect two ports are settled by
comparing their stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import EARTH_RADIUS_KM, haversine_km
from tessera.functions.time import MICROS_PER_DAY
from tessera.operators.components import connected_components
from tessera.sources.checkpoints import materialize

PATCHES_PER_REACH = 8
ROUNDING_KM = 1e-6


def _cube(size_km: float) -> Column:
    """Cube of a position in Earth-centred coordinates; these are as wide at every latitude."""
    lat, lon, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    places = {"x": r * F.cos(lat) * F.cos(lon), "y": r * F.cos(lat) * F.sin(lon), "z": r * F.sin(lat)}
    return F.struct(*[F.floor(p / size_km).cast("long").alias(a) for a, p in places.items()])


def pairs_within(left: DataFrame, right: DataFrame, max_km: float) -> DataFrame:
    """All columns of ``left`` and, with prefix ``near_``, of ``right``, and ``km``, for positions at most ``max_km`` apart."""
    size = max_km + ROUNDING_KM
    probes = left.withColumn("_c", _cube(size))
    for axis in "xyz":
        probes = probes.withColumn(f"_{axis}", F.explode(F.array(*[F.col("_c")[axis] + k for k in (-1, 0, 1)])))
    homes = right.select(*[F.col(c).alias(f"near_{c}") for c in right.columns], _cube(size).alias("_h")).select("*", *[F.col("_h")[a].alias(f"_{a}") for a in "xyz"])
    # both sides grow with the log, and the copies of the probes are easy to underestimate
    met = probes.join(homes.drop("_h").hint("merge"), ["_x", "_y", "_z"]).drop("_c", "_x", "_y", "_z")
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    return met.withColumn("km", km).where(F.col("km") <= max_km)


def _dense(stops: DataFrame, max_km: float, min_stops: int) -> DataFrame:
    """Stops with at least ``min_stops`` within ``max_km``, themselves included."""
    cubes = stops.withColumn("_cube", _cube(max_km / 2))
    full = cubes.groupBy("_cube").agg((F.count(F.lit(1)) >= min_stops).alias("_full"))
    known = cubes.join(full, "_cube").drop("_cube")
    places = stops.select("latitude", "longitude")
    counted = pairs_within(known.where("NOT _full").drop("_full"), places, max_km).groupBy(stops.columns).agg(F.count(F.lit(1)).alias("_n"))
    return known.where("_full").drop("_full").unionByName(counted.where(F.col("_n") >= min_stops).drop("_n"))


def _clusters(dense: DataFrame, max_km: float) -> DataFrame:
    """``dense`` with ``port``: equal for stops that chains of steps of at most ``max_km`` connect."""
    size = max_km / PATCHES_PER_REACH
    width = size * 3**0.5 + ROUNDING_KM  # no two stops of a patch are farther apart
    members = dense.withColumn("patch", F.concat_ws(",", *[_cube(size)[a] for a in "xyz"]))
    patches = materialize(members.groupBy("patch").agg(F.min(F.struct("latitude", "longitude")).alias("p")).select("patch", "p.*"))
    pairs = materialize(pairs_within(patches, patches, max_km + 2 * width).where("patch <= near_patch").select("patch", "near_patch", "km"))
    sure = pairs.where(F.col("km") <= max_km - 2 * width).select(F.col("patch").alias("src"), F.col("near_patch").alias("dst"))
    groups = materialize(connected_components(sure))

    one, two = (groups.select(F.col("node").alias(p), F.col("component").alias(c)) for p, c in (("patch", "src"), ("near_patch", "dst")))
    open_pairs = pairs.join(one, "patch").join(two, "near_patch").where("src != dst")
    left = members.select("patch", "latitude", "longitude")
    right = members.select(F.col("patch").alias("near_patch"), F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"))
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    links = open_pairs.select("patch", "near_patch", "src", "dst").join(left, "patch").join(right, "near_patch").where(km <= max_km).select("src", "dst").distinct()
    alone = groups.select(F.col("component").alias("src"), F.col("component").alias("dst")).distinct()
    ports = connected_components(links.unionByName(alone)).select(F.col("node").alias("component"), F.col("component").alias("port"))
    return members.join(groups.withColumnRenamed("node", "patch").join(ports, "component").select("patch", "port"), "patch").drop("patch")


def port_stops(stops: DataFrame, max_km: float = 1.0, min_stops: int = 10) -> DataFrame:
    """The rows of ``stops`` that belong to a port, with ``port_no``.

    A stop is dense when at least ``min_stops`` lie within ``max_km`` of it,
    itself included.  Dense stops at most that far apart belong together, also
    through others; any other stop belongs to the nearest dense one within
    reach, or to no port.  Ports are numbered by their number of stops, then
    from south to north.  ``stops`` has the columns of
    :func:`tessera.operators.tracks.vessel_stops`.
    """
    stops = materialize(stops)
    dense = materialize(_clusters(materialize(_dense(stops, max_km, min_stops)), max_km))
    key = ["mmsi", "stop_start"]
    near = pairs_within(stops.join(dense, key, "left_anti"), dense.select("latitude", "longitude", "port"), max_km)
    beside = near.groupBy(stops.columns).agg(F.min(F.struct("km", "near_port")).alias("nearest")).withColumn("port", F.col("nearest.near_port")).drop("nearest")
    members = materialize(dense.unionByName(beside))
    sizes = members.groupBy("port").agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("south"))
    numbers = sizes.select("port", F.row_number().over(Window.orderBy(F.desc("n"), "south", "port")).alias("port_no"))
    return members.join(numbers, "port").drop("port")


def ports(members: DataFrame) -> DataFrame:
    """``(port_no, latitude, longitude, n_stops, n_vessels, first_stop)`` from the stops of :func:`port_stops`."""
    return members.groupBy("port_no").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n_stops"),
        F.countDistinct("mmsi").alias("n_vessels"),
        F.min("stop_start").alias("first_stop"),
    )


def port_calls(members: DataFrame, points: DataFrame, max_km: float = 5.0) -> DataFrame:
    """``(mmsi, arrival, departure, port_no, n_stops, previous_port_no)`` for every call of a vessel at a port.

    ``members`` are the stops of :func:`port_stops`, ``points`` the vessels'
    track points.  Neighbouring stops at one port are one call, unless the
    vessel was more than ``max_km`` away from the earlier one in between.
    Points meet such gaps day by day.
    """
    track = Window.partitionBy("mmsi").orderBy("stop_start")
    before = F.lag(F.struct("port_no", "latitude", "longitude", F.unix_micros("stop_end").alias("end"))).over(track)
    stops = materialize(members.select("mmsi", "stop_start", "stop_end", "port_no", before.alias("_before")))
    same = F.col("_before.port_no").eqNullSafe(F.col("port_no"))
    gaps = stops.where(same).select("mmsi", "stop_start", "_before", F.unix_micros("stop_start").alias("_until"))
    days = F.sequence(*[F.floor(F.col(c) / MICROS_PER_DAY).cast("long") for c in ("_before.end", "_until")])
    away = haversine_km(F.col("_before.latitude"), F.col("_before.longitude"), F.col("latitude"), F.col("longitude")) > max_km
    left = (
        gaps.withColumn("_day", F.explode(days))
        .join(points.select("mmsi", "_day", "_t", "latitude", "longitude"), ["mmsi", "_day"])
        .where((F.col("_t") > F.col("_before.end")) & (F.col("_t") < F.col("_until")) & away)
        .select("mmsi", "stop_start", F.lit(True).alias("_left"))
        .distinct()
    )
    begins = (~same | F.coalesce("_left", F.lit(False))).cast("int")
    numbered = stops.join(left, ["mmsi", "stop_start"], "left").withColumn("_call", F.sum(begins).over(track))
    calls = numbered.groupBy("mmsi", "_call", "port_no").agg(
        F.min("stop_start").alias("arrival"), F.max("stop_end").alias("departure"), F.count(F.lit(1)).alias("n_stops")
    )
    previous = F.lag("port_no").over(Window.partitionBy("mmsi").orderBy("_call"))
    return calls.select("mmsi", "arrival", "departure", "port_no", "n_stops", previous.alias("previous_port_no"))
