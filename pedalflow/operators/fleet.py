"""Trips counted once each, and what they ask of stations and the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import calendar_date, hour_start, micros_between


def current_trips(trips: DataFrame) -> DataFrame:
    """One row per ride id: the one with the latest end, because corrections re-send a ride with a later end.

    Of different rows with that end the first by all columns in order is kept.
    """
    earliest_last = micros_between("ended_at", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    first = F.min(F.struct(earliest_last.alias("_order"), *trips.columns)).alias("_row")
    return trips.groupBy(F.col("ride_id").alias("_id")).agg(first).select(*(f"_row.{c}" for c in trips.columns))


def station_stock_need(trips: DataFrame) -> DataFrame:
    """Per station and date, the bikes and free docks it must start with never to run empty or full."""
    out = trips.select(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
                       F.lit(1).alias("departures"), F.lit(0).alias("arrivals"))
    back = trips.select(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"),
                        F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))
    moments = (out.unionByName(back).groupBy("station_id", calendar_date("at").alias("date"), "at")
               .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    day = Window.partitionBy("station_id", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    balance = moments.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(day))
    none = F.lit(0).cast("bigint")
    return (balance.groupBy("station_id", "date")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.greatest(none, -F.min("balance")).alias("bikes_needed"),
                 F.greatest(none, F.max("balance")).alias("docks_needed")))


def fleet_peak_use(trips: DataFrame) -> DataFrame:
    """Per bike type and hour with a start or an end, the most bikes under way at one moment.

    Trips carried over from earlier hours come from the net change of each
    hour, so that no bike type's events have to be gathered in one task.
    """
    kind = F.col("rideable_type").alias("bike_type")
    changes = (trips.select(kind, F.col("started_at").alias("at"), F.lit(1).alias("change"))
               .union(trips.select(kind, F.col("ended_at"), F.lit(-1))))
    moments = (changes.groupBy("bike_type", hour_start("at").alias("hour"), "at").agg(F.sum("change").alias("change")))
    inside = Window.partitionBy("bike_type", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("level", F.sum("change").over(inside)).groupBy("bike_type", "hour")
             .agg(F.sum("change").alias("net"), F.max("level").alias("highest"), F.min("at").alias("first")))
    earlier = Window.partitionBy("bike_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    # What was under way before counts by itself until the hour's first change.
    highest = F.when(F.col("first") > F.col("hour"), F.greatest("highest", F.lit(0))).otherwise(F.col("highest"))
    return hours.select("bike_type", "hour", (before + highest).cast("bigint").alias("peak"))
