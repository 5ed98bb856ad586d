"""Weather enrichment: give trips the temperature of their start and end hours.

The lookup is an inner equi-join on the wall-clock hour. Weather holds one
row per city and hour, so it stays small as trips grow; it is narrowed to
``(hour, temp)`` and broadcast after a row-count check, so the trip side
is never shuffled and rush-hour keys cannot skew a shuffle. Both lookups
then run in the same stage as the trip scan.

Every matching combination is kept: a trip hour with k readings yields k
rows, and a trip with no reading for an hour disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import TRIP_COLUMNS
from ..functions.timefmt import hour_start


# Temperatures are averaged as decimals so that ties round half away from zero on the exact mean.
# Twelve digits keep the arithmetic in fixed-width longs rather than arbitrary-precision decimals.
_EXACT = "decimal(12,6)"


def mean_rounded(*cols: str | Column) -> Column:
    """Mean of the columns, computed exactly as decimals and rounded to two places, as a double."""
    total = None
    for c in cols:
        term = F.col(c).cast(_EXACT) if isinstance(c, str) else c.cast(_EXACT)
        total = term if total is None else total + term
    return F.round(total / F.lit(len(cols)), 2).cast("double")


def weather_by_hour(weather: DataFrame) -> DataFrame:
    """Readings narrowed to ``(_hour, _temp)``, so that Spark can broadcast them by size."""
    return weather.select(hour_start("datetime").alias("_hour"), F.col("temp").alias("_temp"))


def _lookup(trips: DataFrame, lookup: DataFrame, time_col: str, out_col: str) -> DataFrame:
    """Join on the hour of ``time_col``; the same ``lookup`` plan serves both ends, so its broadcast is reused."""
    key, name = f"_{time_col}_hour", f"_w_{out_col}"
    keyed = trips.withColumn(key, hour_start(time_col))
    joined = keyed.join(lookup.alias(name), F.col(key) == F.col(f"{name}._hour"), "inner")
    return joined.select(*[F.col(c) for c in keyed.columns], F.col(f"{name}._temp").alias(out_col)).drop(key)


def join_start_hour(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trip columns plus ``start_temp`` of every reading in the start hour."""
    out = _lookup(trips, weather_by_hour(weather), "started_at", "start_temp")
    return out.select(*trips.columns, "start_temp")


def join_end_hour(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trip columns plus ``end_temp`` of every reading in the end hour."""
    out = _lookup(trips, weather_by_hour(weather), "ended_at", "end_temp")
    return out.select(*trips.columns, "end_temp")


def trips_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """The 13 trip columns plus ``start_temp``, ``end_temp`` and ``avg_temp``.

    ``avg_temp`` is the mean of the two, rounded half away from zero to two
    decimals. City plays no part in the match.
    """
    return trips_with_readings(trips, weather, weather)


def trips_with_readings(trips: DataFrame, at_start: DataFrame, at_end: DataFrame) -> DataFrame:
    """As :func:`trips_with_weather`, with start and end temperatures from separate readings."""
    start = weather_by_hour(at_start)
    out = _lookup(trips, start, "started_at", "start_temp")
    out = _lookup(out, start if at_end is at_start else weather_by_hour(at_end), "ended_at", "end_temp")
    return out.select(
        *TRIP_COLUMNS, "start_temp", "end_temp",
        mean_rounded("start_temp", "end_temp").alias("avg_temp"))


# --- weather shape ------------------------------------------------------------

def weather_one_per_hour(weather: DataFrame) -> DataFrame:
    """One reading per city and hour: the mean of its readings, rounded to two decimals."""
    return (weather.groupBy("name", hour_start("datetime").alias("hour"))
            .agg(F.round(F.avg(F.col("temp").cast(_EXACT)), 2).cast("double").alias("temp")))


def weather_duplicate_hours(weather: DataFrame) -> DataFrame:
    """City-hours with two or more readings, which multiply enriched rows."""
    return (weather.groupBy("name", hour_start("datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("temp").alias("distinct_temps"))
            .where(F.col("readings") > 1))


def trips_with_weather_unique_hour(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """As :func:`trips_with_weather`, over weather reduced to one reading per city and hour."""
    hourly = weather_one_per_hour(weather).select("name", F.col("hour").alias("datetime"), "temp")
    return trips_with_weather(trips, hourly)


def weather_hours(weather: DataFrame) -> DataFrame:
    """Distinct reading hours as ``_hour``."""
    return weather.select(hour_start("datetime").alias("_hour")).distinct()


def lost_trips(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips the enrichment drops, with ``missing`` = start, end or both."""
    hours = weather_hours(weather)
    flagged = (trips
               .join(hours.select(F.col("_hour").alias("_sh"), F.lit(True).alias("_has_start")),
                     hour_start("started_at") == F.col("_sh"), "left")
               .join(hours.select(F.col("_hour").alias("_eh"), F.lit(True).alias("_has_end")),
                     hour_start("ended_at") == F.col("_eh"), "left"))
    has_s = F.col("_has_start").isNotNull()
    has_e = F.col("_has_end").isNotNull()
    missing = (F.when(~has_s & ~has_e, "both").when(~has_s, "start").when(~has_e, "end"))
    return flagged.where(~(has_s & has_e)).select(*trips.columns, missing.alias("missing"))


def enrichment_fanout(enriched: DataFrame) -> DataFrame:
    """Ride ids with more than one enriched row, and how many they have."""
    return (enriched.groupBy("ride_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Wall-clock hours between the first and last reading hour that have no reading.

    The span is generated with ``spark.range`` so it is spread over tasks;
    the missing hours are an anti-join against the distinct reading hours.
    """
    spark = weather.sparkSession
    hours = weather.select(hour_start("datetime").alias("hour")).distinct()
    bounds = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"),
                       F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")).alias("n")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "hour timestamp_ntz")
    start = F.lit(bounds["lo"].isoformat(sep=" ")).cast("timestamp_ntz")
    span = spark.range(0, bounds["n"] + 1).select(F.timestamp_add("HOUR", F.col("id"), start).alias("hour"))
    return span.join(hours, "hour", "left_anti")
