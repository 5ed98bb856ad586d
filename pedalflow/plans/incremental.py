"""The enriched trip table kept current as trip files and weather files arrive.

Each run takes the files that no earlier run has taken and writes what they add to
a folder of its own: clean trips, clean weather and enriched rows. A line in the
log makes the folder count. A run that stops before has changed nothing, and the
next one takes the same files again.

New enriched rows come from new trips with all readings, and from earlier trips
with new readings of their start or end hour. So a trip without weather gets its
rows once the reading comes. Clean trips are stored by month, and only the months
of new readings are read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import TRIP_COLUMNS
from ..functions.timefmt import year_month
from ..operators import cleaning, enrich
from ..session import fresh_dir
from ..sources import csv_tables, exports
from .storage import read_weather_csv

#: The stored month of trips that end in another one than they start in.
ACROSS = "across"
_WEATHER = "name string, datetime timestamp_ntz, temp double"


def _taken(spark: SparkSession, log: str, table: str, schema: str) -> DataFrame:
    """``table`` of all runs that count."""
    folders = [row["folder"] for row in _read_log(spark, log).collect()]
    parts = [spark.read.schema(schema).parquet(f"{folder}/{table}") for folder in folders]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    """One row for each finished run; empty before the first."""
    spark.createDataFrame([], "folder string, run long").write.mode("append").parquet(log)
    return spark.read.schema("folder string, run long").parquet(log)


def _new_files(spark: SparkSession, source: str, known: DataFrame) -> list[str]:
    """Files under ``source`` that no run has taken; only their names are read."""
    names = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select("path")
    return [row["path"] for row in names.join(known, "path", "left_anti").orderBy("path").collect()]


def enriched_trips(spark: SparkSession, log: str) -> DataFrame:
    """The enriched table after the last finished run."""
    columns = spark.createDataFrame([], _trip_schema()).withColumns({c: F.lit(0.0) for c in ("start_temp", "end_temp", "avg_temp")})
    return _taken(spark, log, "enriched", _ddl(columns))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _trip_schema() -> str:
    kinds = {"started_at": "timestamp_ntz", "ended_at": "timestamp_ntz"} | dict.fromkeys(("start_lat", "start_lng", "end_lat", "end_lng"), "double")
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in TRIP_COLUMNS)


def take_new_files(spark: SparkSession, trip_files: str, weather_files: str, log: str) -> bool:
    """Bring the table behind ``log`` up to date with all files in both folders; False if there was nothing new.

    Trip files whose header breaks the contract are taken and add nothing. The
    folders of runs lie in the shared work folder and must be kept.
    """
    known = _taken(spark, log, "files", "path string")
    new_trips, new_weather = _new_files(spark, trip_files, known), _new_files(spark, weather_files, known)
    if not new_trips and not new_weather:
        return False
    folder = fresh_dir(spark, "run")
    earlier, readings = _taken(spark, log, "trips", f"{_trip_schema()}, month string"), _taken(spark, log, "weather", _WEATHER)

    trips, weather = spark.createDataFrame([], _trip_schema()), spark.createDataFrame([], _WEATHER)
    if new_trips:
        lines = csv_tables.read_lines(spark, new_trips, trip_files)
        trips = cleaning.parse_trip_times(cleaning.clean_trips(exports.trip_rows(lines)))
    if new_weather:
        weather = cleaning.clean_weather(read_weather_csv(spark, new_weather))
    month = F.when(year_month("started_at") == year_month("ended_at"), year_month("started_at")).otherwise(ACROSS)
    trips.withColumn("month", month).write.partitionBy("month").parquet(f"{folder}/trips")
    weather.write.parquet(f"{folder}/weather")
    trips = spark.read.schema(f"{_trip_schema()}, month string").parquet(f"{folder}/trips").drop("month")
    weather = spark.read.schema(_WEATHER).parquet(f"{folder}/weather")

    months = [row[0] for row in weather.select(year_month("datetime")).distinct().collect()]
    touched = earlier.where(F.col("month").isin(*months, ACROSS)).drop("month")
    everything = readings.unionByName(weather)
    added = (enrich.trips_with_readings(trips, everything, everything)
             .unionByName(enrich.trips_with_readings(touched, weather, everything))
             .unionByName(enrich.trips_with_readings(touched, readings, weather)))
    added.write.parquet(f"{folder}/enriched")
    spark.createDataFrame([(path,) for path in new_trips + new_weather], "path string").write.parquet(f"{folder}/files")
    run = _read_log(spark, log).count() + 1
    spark.createDataFrame([(folder, run)], "folder string, run long").coalesce(1).write.mode("append").parquet(log)
    return True
