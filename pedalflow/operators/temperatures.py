"""Temperatures for trips whose hours have gaps or span more than a start and an end.

Weather comes as one reading per hour of one city: ``(hour, temp)``. The
lookup tables made from it have one row per hour of the calendar at most,
so they stay small as trips grow and Spark broadcasts them by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import hour_start, micros_between
from .enrich import mean_rounded

HOUR_MICROS = 3_600_000_000


def carried_forward(hourly: DataFrame, max_age: int) -> DataFrame:
    """``(_hour, _temp, _age)``: for each hour the latest reading that is at most ``max_age`` hours old."""
    served = hourly.select("hour", "temp", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    hours = served.groupBy(F.timestamp_add("HOUR", F.col("age"), F.col("hour")).alias("_hour"))
    return (hours.agg(F.min(F.struct("age", "temp")).alias("_latest"))
            .select("_hour", F.col("_latest.temp").alias("_temp"), F.col("_latest.age").alias("_age")))


def trips_with_last_weather(trips: DataFrame, hourly: DataFrame, max_age: int = 6) -> DataFrame:
    """Every trip with the last known temperature of its start and its end.

    ``start_age`` and ``end_age`` tell how many hours old each temperature is,
    0 for one of the trip's own hour. Where no reading of the last ``max_age``
    hours exists, temperature and age are NULL. No trip is lost or repeated.
    """
    known = carried_forward(hourly, max_age)
    out = trips
    for time, end in (("started_at", "start"), ("ended_at", "end")):
        side = known.select(F.col("_hour").alias(f"_{end}_hour"), F.col("_temp").alias(f"{end}_temp"),
                            F.col("_age").alias(f"{end}_age"))
        out = out.join(side, hour_start(time) == F.col(f"_{end}_hour"), "left")
    return out.select(*trips.columns, "start_temp", "end_temp", mean_rounded("start_temp", "end_temp").alias("avg_temp"),
                      "start_age", "end_age")


def running_weather(hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each of ``hours``: its temperature in hundredths, and count and sum of all readings before it.

    The running sums pass through one task, over one row per hour of the calendar at most.
    """
    readings = hourly.select("hour", F.round(F.col("temp") * 100).cast("bigint").alias("_cents"))
    every = (hours.select("hour", F.lit(None).cast("bigint").alias("_cents")).unionByName(readings)
             .groupBy("hour").agg(F.max("_cents").alias("_cents")))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    return every.select("hour", "_cents", F.count("_cents").over(before).alias("_readings"),
                        F.coalesce(F.sum("_cents").over(before), none).alias("_sum"))


def trip_mean_temperature(trips: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean temperature over the whole of each ride, and how many of its seconds have a reading.

    A running integral of the weather is looked up at the start and at the end
    of a ride, so a ride over many days costs as much as a short one. A reading
    (two decimals) holds for its clock hour; hours without one count for nothing.
    """
    hours = trips.select(F.explode(F.array(hour_start("started_at"), hour_start("ended_at"))).alias("hour")).distinct()
    weather = running_weather(hours, hourly)
    out = trips.select("ride_id", "started_at", "ended_at")
    for time, end in (("started_at", "_start"), ("ended_at", "_end")):
        side = weather.select(*(F.col(c).alias(end + c) for c in weather.columns))
        out = out.join(side, hour_start(time) == F.col(f"{end}hour"), "left")

    def until(time: str, end: str) -> tuple[Column, Column]:
        """Microseconds with a reading in the hour of ``time`` until then, and their sum of temperatures."""
        inside = micros_between(hour_start(time), time)
        cents = F.col(f"{end}_cents")
        return F.when(cents.isNotNull(), inside).otherwise(0), F.coalesce(cents * inside, F.lit(0))

    (covered_start, sum_start), (covered_end, sum_end) = until("started_at", "_start"), until("ended_at", "_end")
    covered = (F.col("_end_readings") - F.col("_start_readings")) * HOUR_MICROS + covered_end - covered_start
    # Whole hours as doubles: a ride of decades would overflow a long.
    total = (F.col("_end_sum") - F.col("_start_sum")) * F.lit(float(HOUR_MICROS)) + (sum_end - sum_start)
    return out.select("ride_id", "started_at", "ended_at", (covered / 1_000_000).alias("covered_seconds"),
                      F.when(covered > 0, total / covered / 100).alias("mean_temp"))
