"""Model jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich, learning
from .quality import clean_trips_frame, clean_weather_frame
from ..session import fresh_dir
from ..sources.tables import save_and_reload
from .ridership import enriched_frame


def station_location_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Station positions (median of their sightings) grouped into areas by k-means."""
    centres = learning.station_centres(clean_trips_frame(spark, tables))
    return learning.station_location_clusters(save_and_reload(centres, fresh_dir(spark, "station_centres")))


def rider_type_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out metrics of a member/casual classifier trained on clean trips."""
    return learning.rider_type_classifier(_saved(clean_trips_frame(spark, tables)))


def ride_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out metrics of a trip-length model trained on enriched trips."""
    return learning.ride_duration_model(_saved(enriched_frame(spark, tables)))


def hourly_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast rides per station and hour for the last week of the data."""
    hourly = enrich.weather_one_per_hour(clean_weather_frame(spark, tables))
    return learning.hourly_demand_forecast(_saved(clean_trips_frame(spark, tables)), _saved(hourly))


def _saved(features: DataFrame) -> DataFrame:
    """Fitting reads its rows many times; they are cleaned once and read from the shared work folder."""
    return save_and_reload(features, fresh_dir(features.sparkSession, "features"))
