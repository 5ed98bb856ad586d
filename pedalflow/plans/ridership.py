"""Enrichment and ridership-report jobs over a folder of raw tables.

The enriched trips are clean trips joined to clean weather on the start and
end hour (see :mod:`pedalflow.operators.enrich`). Reports read the enriched
rows; station and duration reports read the clean trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich, profile, reports, summaries, temperatures
from ..session import fresh_dir
from ..sources.tables import save_and_reload
from .quality import clean_trips_frame, clean_weather_frame


def enriched_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched trips as a lazy DataFrame (no table written)."""
    return enrich.trips_with_weather(clean_trips_frame(spark, tables), clean_weather_frame(spark, tables))


def trips_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips with start-hour, end-hour and mean temperature; writes the enriched table."""
    return save_and_reload(enriched_frame(spark, tables), fresh_dir(spark, "trips_with_weather"))


def join_start_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips with the temperature of every clean reading in their start hour."""
    return enrich.join_start_hour(clean_trips_frame(spark, tables), clean_weather_frame(spark, tables))


def join_end_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips with the temperature of every clean reading in their end hour."""
    return enrich.join_end_hour(clean_trips_frame(spark, tables), clean_weather_frame(spark, tables))


def trips_with_weather_unique_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips enriched from weather reduced to one mean reading per city and hour."""
    return enrich.trips_with_weather_unique_hour(clean_trips_frame(spark, tables),
                                                 clean_weather_frame(spark, tables))


def rides_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per day of the month of the start."""
    return reports.rides_by_day(enriched_frame(spark, tables))


def rides_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per hour of day of the start."""
    return reports.rides_by_hour(enriched_frame(spark, tables))


def rides_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per three-letter weekday of the start."""
    return reports.rides_by_weekday(enriched_frame(spark, tables))


def rides_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per calendar month of the start."""
    return reports.rides_by_month(enriched_frame(spark, tables))


def weekday_hour_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per weekday and hour of the start."""
    return reports.weekday_hour_matrix(enriched_frame(spark, tables))


def bike_type_share(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of enriched rows per bike type."""
    return reports.bike_type_share(enriched_frame(spark, tables))


def user_type_share(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of enriched rows per rider type."""
    return reports.user_type_share(enriched_frame(spark, tables))


def temperature_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest and highest mean trip temperature, truncated toward zero."""
    return reports.temperature_bounds(enriched_frame(spark, tables))


def rides_by_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """How many rides fall in each band of mean trip temperature."""
    return reports.rides_by_temperature(enriched_frame(spark, tables))


def rides_by_temperature_and_user_type(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows per whole degree of mean temperature and rider type."""
    return reports.rides_by_temperature_and_user_type(enriched_frame(spark, tables))


def trip_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Start and end position of every enriched row."""
    return reports.trip_endpoints(enriched_frame(spark, tables))


def endpoint_density(spark: SparkSession, tables: str) -> DataFrame:
    """Trip start and end points per grid cell of 100 cells per degree."""
    return reports.endpoint_density(reports.trip_endpoints(enriched_frame(spark, tables)))


def report_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The six reports over one written enriched table, as one long table."""
    enriched = trips_with_weather(spark, tables)
    return reports.report_batch_long(enriched)


def enrichment_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Ride ids with more than one enriched row."""
    return enrich.enrichment_fanout(enriched_frame(spark, tables))


def lost_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips dropped by the enrichment because an hour has no reading."""
    return enrich.lost_trips(clean_trips_frame(spark, tables), clean_weather_frame(spark, tables))


def weather_duplicate_hours(spark: SparkSession, tables: str) -> DataFrame:
    """City-hours with more than one clean reading."""
    return enrich.weather_duplicate_hours(clean_weather_frame(spark, tables))


def weather_one_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """One mean clean reading per city and hour."""
    return enrich.weather_one_per_hour(clean_weather_frame(spark, tables))


def weather_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Wall-clock hours of the reading span with no clean reading."""
    return enrich.weather_gaps(clean_weather_frame(spark, tables))


def hourly_ride_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rides per calendar hour with that hour's mean nyc temperature."""
    hourly = enrich.weather_one_per_hour(clean_weather_frame(spark, tables))
    return reports.hourly_ride_weather(clean_trips_frame(spark, tables), hourly)


def daily_ride_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rides per date with that day's mean, lowest and highest hourly temperature."""
    hourly = enrich.weather_one_per_hour(clean_weather_frame(spark, tables))
    return reports.daily_ride_weather(clean_trips_frame(spark, tables), hourly)


def member_share_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Share of clean trips ridden by members, per hour of day."""
    return reports.member_share_by_hour(clean_trips_frame(spark, tables))


def duration_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50th, 90th and 99th duration percentiles per bike type."""
    return profile.duration_quantiles(clean_trips_frame(spark, tables))


def station_heavy_hitters_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Start stations holding at least 1 % of clean trips."""
    return profile.heavy_hitters(clean_trips_frame(spark, tables), "start_station_id")


def _hourly(spark: SparkSession, tables: str, city: str = "nyc") -> DataFrame:
    """One mean clean reading ``(hour, temp)`` for each hour of a city."""
    hourly = enrich.weather_one_per_hour(clean_weather_frame(spark, tables))
    return hourly.where(hourly["name"] == city).select("hour", "temp")


def trips_with_last_weather(spark: SparkSession, tables: str) -> DataFrame:
    """All clean trips with the last known temperature where their own hour has no reading."""
    return temperatures.trips_with_last_weather(clean_trips_frame(spark, tables), _hourly(spark, tables))


def trip_mean_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature over the whole of each clean trip."""
    return temperatures.trip_mean_temperature(clean_trips_frame(spark, tables), _hourly(spark, tables))


def trip_figures_by_range(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct rides and duration percentiles of the 1, 7 and 28 days up to every date, from stored daily summaries."""
    path = fresh_dir(spark, "daily_summaries")
    summaries.add_days(clean_trips_frame(spark, tables), path)
    stored = spark.read.parquet(path)
    return summaries.figures_by_range(stored, summaries.ranges_ending_daily(stored))
