"""Close encounters between vessels and the groups they link.

Encounters are a spatial self-join.  Points are bucketed by minute and by a
cube in Earth-centred 3-D coordinates (kilometres), twice as wide as the
distance looked for: two points that close along the surface are as close in a
straight line, so they sit in the same or adjacent cubes.  A point looks up its
own cube and, in one half-space, those neighbours whose border is within reach;
the exact great-circle distance then decides.  Unlike latitude/longitude cells,
cubes keep the same size at every latitude.

Groups are the connected components of the encounter graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import EARTH_RADIUS_KM, haversine_km
from tessera.functions.time import MICROS_PER_MINUTE, micros_to_timestamp, truncate_micros
from tessera.operators.components import connected_components


# Kilometres that cover the rounding of coordinates next to a border.
ROUNDING_KM = 1e-6


def _cube(points: DataFrame, size_km: float) -> DataFrame:
    """Points with their minute, cube numbers ``_cx``.. and places inside the cube ``_ix``.. in kilometres."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    r = F.lit(EARTH_RADIUS_KM)
    places = points.select(
        "mmsi",
        "latitude",
        "longitude",
        truncate_micros("_t", MICROS_PER_MINUTE).alias("_minute"),
        (r * F.cos(lat) * F.cos(lon)).alias("_x"),
        (r * F.cos(lat) * F.sin(lon)).alias("_y"),
        (r * F.sin(lat)).alias("_z"),
    )
    numbered = places.withColumns({f"_c{a}": F.floor(F.col(f"_{a}") / size_km).cast("long") for a in "xyz"})
    return numbered.withColumns({f"_i{a}": F.col(f"_{a}") - F.col(f"_c{a}") * size_km for a in "xyz"})


# Cube offsets in one half-space (lexicographically >= (0, 0, 0)): for any two
# neighbouring cubes, one of them sees the other through one of these 14.
HALF_NEIGHBOURHOOD = [
    (dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1) if (dx, dy, dz) >= (0, 0, 0)
]


def close_encounters(points: DataFrame, max_km: float = 0.5) -> DataFrame:
    """``(mmsi_a, mmsi_b, minute, min_distance_km)`` for vessels within ``max_km`` in the same minute.

    ``points`` are track points with ``_t`` in epoch microseconds.  Of two
    points in neighbouring cubes, one has the other in its half-space, so
    every nearby pair meets; pairs are then put in (smaller id, larger id)
    order and the minimum distance kept.
    """
    size_km = 2 * max_km
    cells = _cube(points, size_km)
    reach = max_km + ROUNDING_KM

    def within_reach(offset: Column) -> Column:
        near = F.lit(True)
        for a in "xyz":
            inside, step = F.col(f"_i{a}"), offset[f"d{a}"]
            near &= (step == 0) | ((step < 0) & (inside <= reach)) | ((step > 0) & (inside >= size_km - reach))
        return near

    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in HALF_NEIGHBOURHOOD]
    )
    probes = cells.select(
        F.col("mmsi").alias("p_mmsi"),
        F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"),
        "_minute",
        "_cx", "_cy", "_cz",
        F.explode(F.filter(offsets, within_reach)).alias("_o"),
    ).select(
        "p_mmsi", "p_lat", "p_lon", "_minute",
        (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
        (F.col("_cz") + F.col("_o.dz")).alias("_cz"),
    )
    homes = cells.select(
        F.col("mmsi").alias("h_mmsi"),
        F.col("latitude").alias("h_lat"),
        F.col("longitude").alias("h_lon"),
        "_minute", "_cx", "_cy", "_cz",
    )
    # Both sides grow with the log and the probe side, several copies of each
    # point, is easy to underestimate before it runs, so the join is pinned to a
    # sort-merge join.
    pairs = (
        probes.join(homes.hint("merge"), ["_minute", "_cx", "_cy", "_cz"])
        .where(F.col("p_mmsi") != F.col("h_mmsi"))
        .select(
            F.least("p_mmsi", "h_mmsi").alias("mmsi_a"),
            F.greatest("p_mmsi", "h_mmsi").alias("mmsi_b"),
            "_minute",
            haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("h_lat"), F.col("h_lon")).alias("_km"),
        )
        .where(F.col("_km") <= max_km)
    )
    return pairs.groupBy("mmsi_a", "mmsi_b", "_minute").agg(F.min("_km").alias("min_distance_km")).select(
        "mmsi_a", "mmsi_b", micros_to_timestamp("_minute").alias("minute"), "min_distance_km"
    )


def encounter_groups(encounters: DataFrame) -> DataFrame:
    """``(mmsi, group_id, group_size)`` for vessels linked by close encounters."""
    edges = encounters.select(F.col("mmsi_a").alias("src"), F.col("mmsi_b").alias("dst")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("mmsi"), F.col("component").alias("group_id"), "group_size"
    )
