"""Trips that started or ended away from a station, given the nearest one.

Distances are great circles on a sphere. Positions are put into cubes of
space as wide as the search radius, so a nearest station can only lie in a
position's own cube or one that touches it, at the poles and the date line too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.params import TripParams
from ..functions.schemas import TRIP_COLUMNS
from ..functions.rules import trip_rules
from .cleaning import keep_valid
from .stations import great_circle_km

SPHERE_KM = 6371.0
ENDS = ("start", "end")


def cube(lat: Column, lng: Column, width_km: float) -> list[Column]:
    """Whole coordinates of the cube of space that holds a position on the sphere."""
    p, l = F.radians(lat), F.radians(lng)
    # A little wider than asked, so that rounding can't put a position at the limit two cubes away.
    scale = F.lit(SPHERE_KM / (width_km * 1.000001))
    return [F.floor(x * scale) for x in (F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p))]


def nearest_stations(positions: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """``(lat, lng, station_id, name, km)`` for each position with a station within ``max_km``.

    ``stations`` has ``station_id``, ``name``, ``lat``, ``lng``. The nearest
    counts; of equally near ones the smallest id.
    """
    here = positions.select("lat", "lng", *(c.alias(f"_{i}") for i, c in enumerate(cube(F.col("lat"), F.col("lng"), max_km))))
    around = stations.select("station_id", "name", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"),
                             *(c.alias(f"_{i}") for i, c in enumerate(cube(F.col("lat"), F.col("lng"), max_km))))
    for i in range(3):
        around = around.withColumn(f"_{i}", F.explode(F.array(*(F.col(f"_{i}") + step for step in (-1, 0, 1)))))
    km = great_circle_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"), SPHERE_KM)
    return (here.join(around, ["_0", "_1", "_2"]).withColumn("km", km).where(F.col("km") <= max_km)
            .groupBy("lat", "lng").agg(F.min(F.struct("km", "station_id", "name")).alias("_nearest"))
            .select("lat", "lng", "_nearest.station_id", "_nearest.name", "_nearest.km"))


def _is_open(end: str) -> Column:
    """An end of a trip with a position but neither station id nor name."""
    lat, lng = F.col(f"{end}_lat"), F.col(f"{end}_lng")
    return (F.col(f"{end}_station_id").isNull() & F.col(f"{end}_station_name").isNull()
            & lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng))


def recovered_trips(trips: DataFrame, stations: DataFrame, max_km: float = 1.0,
                    params: TripParams = TripParams()) -> DataFrame:
    """Raw trips that pass every rule once their open ends have the nearest station within ``max_km``.

    ``start_km`` and ``end_km`` are the distances to the stations filled in, NULL for an end that had its own.
    The search runs over different positions, not over trips, so a place where many rides end is looked up once.
    """
    some_open = trips.where(_is_open("start") | _is_open("end"))
    spots = [some_open.where(_is_open(end)).select(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"))
             for end in ENDS]
    nearest = nearest_stations(reduce(DataFrame.unionByName, spots).distinct(), stations, max_km)
    filled = some_open
    for end in ENDS:
        side = nearest.select(*(F.col(c).alias(f"_{end}_{c}") for c in nearest.columns))
        found = (_is_open(end) & (F.col(f"{end}_lat") == F.col(f"_{end}_lat"))
                 & (F.col(f"{end}_lng") == F.col(f"_{end}_lng")))
        filled = filled.join(side, found, "left").withColumns({
            f"{end}_station_id": F.coalesce(f"{end}_station_id", f"_{end}_station_id"),
            f"{end}_station_name": F.coalesce(f"{end}_station_name", f"_{end}_name")})
    filled = filled.withColumnsRenamed({f"_{end}_km": f"{end}_km" for end in ENDS})
    return (keep_valid(filled, trip_rules(filled, params)).where("start_km is not null or end_km is not null")
            .select(*TRIP_COLUMNS, "start_km", "end_km"))
