"""Station analytics over clean trips.

Counts are hash aggregates with partial combining, so a station holding a
large share of all trips is summed inside each task before the shuffle.
Per-station views that need both ends of a trip turn each trip into two
"sightings" with ``inline`` and aggregate once, instead of aggregating each
end and joining the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, micros_between, seconds_between


def departures(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("rides"))


def arrivals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("rides"))


def station_pairs(trips: DataFrame) -> DataFrame:
    """Origin-destination counts with the mean trip length in minutes."""
    return (trips.groupBy("start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 (F.avg(micros_between("started_at", "ended_at")) / 6e7).alias("mean_minutes")))


def top_station_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pairs; ties by start then end station id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its best ``k``), so only ``k`` rows per task reach the final merge.
    """
    top = pairs.orderBy(F.desc("rides"), "start_station_id", "end_station_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rides"), "start_station_id", "end_station_id"))
    return top.select(rank.alias("rank"), "start_station_id", "end_station_id", "rides").orderBy("rank")


def daily_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and arrivals minus departures."""
    moves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), calendar_date("started_at").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), calendar_date("ended_at").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    flow = (trips.select(F.inline(moves)).groupBy("station_id", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def sightings(trips: DataFrame) -> DataFrame:
    """Each trip as two station sightings: ``(station_id, name, lat, lng, seen_at)``."""
    both = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name"),
                 F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
                 F.col("started_at").alias("seen_at")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name"),
                 F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"),
                 F.col("ended_at").alias("seen_at")),
    )
    return trips.select(F.inline(both))


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station id: its most used name (ties to the smallest), sightings, mean position."""
    per_name = (sightings(trips).groupBy("station_id", "name")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("lat").alias("_lat"), F.sum("lng").alias("_lng")))
    return (per_name.groupBy("station_id")
            .agg(F.min_by("name", F.struct(-F.col("_n"), F.col("name"))).alias("name"),
                 F.sum("_n").alias("sightings"), F.sum("_lat").alias("_lat"), F.sum("_lng").alias("_lng"))
            .select("station_id", "name", "sightings",
                    (F.col("_lat") / F.col("sightings")).alias("lat"),
                    (F.col("_lng") / F.col("sightings")).alias("lng")))


def station_name_conflicts(trips: DataFrame) -> DataFrame:
    """Station ids seen under two or more names, with each name's first and last sighting."""
    per_name = (sightings(trips).groupBy("station_id", "name")
                .agg(F.count(F.lit(1)).alias("sightings"), F.min("seen_at").alias("first_seen"),
                     F.max("seen_at").alias("last_seen")))
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") > 1).drop("_names")


def round_trip_share(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(F.col("rideable_type").alias("bike_type"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("rides")))


def duration_by_type(trips: DataFrame) -> DataFrame:
    """Duration statistics per bike and rider type, with the exact median.

    The median comes from a histogram of whole-second durations per group:
    rows are first counted per distinct duration (bounded by the range of
    durations, not by the rows), then a running count over those values finds
    the middle position(s). No group's raw values are ever gathered in one place.
    """
    keyed = trips.select(F.col("rideable_type").alias("bike_type"), F.col("member_casual").alias("user_type"),
                         seconds_between("started_at", "ended_at").alias("_s"))
    hist = keyed.groupBy("bike_type", "user_type", "_s").agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy("bike_type", "user_type")
    upto = F.sum("_c").over(group.orderBy("_s").rowsBetween(Window.unboundedPreceding, 0))
    hist = hist.withColumn("_upto", upto).withColumn("_n", F.sum("_c").over(group))
    lower_pos = F.floor((F.col("_n") + 1) / 2)
    upper_pos = F.floor(F.col("_n") / 2) + 1
    # a value covers positions (_upto - _c, _upto]
    covers = lambda pos: (F.col("_upto") - F.col("_c") < pos) & (pos <= F.col("_upto"))
    stats = hist.groupBy("bike_type", "user_type").agg(
        F.sum("_c").alias("rides"),
        F.min("_s").alias("min_seconds"), F.max("_s").alias("max_seconds"),
        (F.sum(F.col("_s") * F.col("_c")) / F.sum("_c")).alias("mean_seconds"),
        F.max(F.when(covers(lower_pos), F.col("_s"))).alias("_lo"),
        F.max(F.when(covers(upper_pos), F.col("_s"))).alias("_hi"),
    )
    return stats.select("bike_type", "user_type", "rides", "min_seconds", "max_seconds", "mean_seconds",
                        ((F.col("_lo") + F.col("_hi")) / 2).alias("median_seconds"))


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour of day, from one pass over the trips."""
    moves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.hour("started_at").alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.hour("ended_at").alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return (trips.select(F.inline(moves)).groupBy("station_id", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")))


# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance in kilometres between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def speed_outliers(trips: DataFrame, max_kmh: float = 40.0) -> DataFrame:
    """Trips whose straight-line speed between their endpoints is above ``max_kmh``.

    Such trips passed the range checks but carry a wrong position or time.
    """
    km = great_circle_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"))
    minutes = micros_between("started_at", "ended_at") / 6e7
    out = trips.select("ride_id", "started_at", "start_station_id", "end_station_id",
                       km.alias("distance_km"), minutes.alias("minutes"))
    speed = F.col("distance_km") / (F.col("minutes") / 60)
    return out.withColumn("speed_kmh", speed).where((F.col("minutes") > 0) & (F.col("speed_kmh") > max_kmh))
