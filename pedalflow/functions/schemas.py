"""Column contracts of the trip and weather datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 trip columns, in the order trip exports list them.
TRIP_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
)
TRIP_TIME_COLUMNS = ("started_at", "ended_at")
TRIP_POSITION_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

TRIP_SCHEMA = T.StructType([
    T.StructField(name, T.TimestampNTZType() if name in TRIP_TIME_COLUMNS
                  else T.DoubleType() if name in TRIP_POSITION_COLUMNS
                  else T.StringType(), True)
    for name in TRIP_COLUMNS
])

# Trip rows as read from export files: times stay text until validated.
TRIP_TEXT_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name in TRIP_TIME_COLUMNS else f.dataType, True)
    for f in TRIP_SCHEMA.fields
])

# Weather contract: city code, reading time and Fahrenheit temperature.
WEATHER_COLUMNS = ("name", "temp", "datetime")
WEATHER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("temp", T.DoubleType(), True),
    T.StructField("datetime", T.TimestampNTZType(), True),
])

ENRICHED_COLUMNS = TRIP_COLUMNS + ("start_temp", "end_temp", "avg_temp")
