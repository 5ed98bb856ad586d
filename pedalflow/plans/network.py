"""Station and trip-network jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fleet, graph, learning, names, recovery, standing, stations
from ..session import fresh_dir
from ..sources.tables import save_and_reload
from .quality import clean_trips_frame, raw_trips


def station_departures(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips per start station."""
    return stations.departures(clean_trips_frame(spark, tables))


def station_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips per end station."""
    return stations.arrivals(clean_trips_frame(spark, tables))


def station_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips and mean minutes per start and end station pair."""
    return stations.station_pairs(clean_trips_frame(spark, tables))


def top_station_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest station pairs."""
    return stations.top_station_pairs(stations.station_pairs(clean_trips_frame(spark, tables)), k=10)


def station_daily_net_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and day: bikes out, bikes in and the net change."""
    return stations.daily_net_flow(clean_trips_frame(spark, tables))


def station_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Each station id's most used name, sightings and mean position."""
    return stations.station_directory(clean_trips_frame(spark, tables))


def station_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Station ids seen under several names, with each name's first and last use."""
    return stations.station_name_conflicts(clean_trips_frame(spark, tables))


def round_trip_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of clean trips ending at their start station, per bike type."""
    return stations.round_trip_share(clean_trips_frame(spark, tables))


def ride_duration_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Duration statistics with the exact median per bike and rider type."""
    return stations.duration_by_type(clean_trips_frame(spark, tables))


def station_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Station importance by a damped random walk over trip flows."""
    return graph.station_flow_rank(clean_trips_frame(spark, tables))


def station_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Departures and arrivals per station and hour of day, for rebalancing plans."""
    return stations.hourly_profile(clean_trips_frame(spark, tables))


def trip_speed_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips faster than 40 km/h in a straight line: positions or times that cannot be right."""
    return stations.speed_outliers(clean_trips_frame(spark, tables))


def current_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips with re-sent rides reduced to their latest correction."""
    return fleet.current_trips(clean_trips_frame(spark, tables))


def station_stock_need(spark: SparkSession, tables: str) -> DataFrame:
    """Bikes and free docks each station must start each day with."""
    return fleet.station_stock_need(save_and_reload(current_trips(spark, tables), fresh_dir(spark, "current_trips")))


def fleet_peak_use(spark: SparkSession, tables: str) -> DataFrame:
    """The most bikes in use at one moment, per bike type and hour."""
    return fleet.fleet_peak_use(save_and_reload(current_trips(spark, tables), fresh_dir(spark, "current_trips")))


def bike_standing_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long each parked bike stands at its station until a rider takes it."""
    return standing.bike_standing_times(save_and_reload(current_trips(spark, tables), fresh_dir(spark, "current_trips")))


def recovered_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that become clean once ends away from a station have the nearest one within a kilometre."""
    clean = clean_trips_frame(spark, tables)
    known = learning.station_centres(clean).join(stations.station_directory(clean).select("station_id", "name"), "station_id")
    return recovery.recovered_trips(raw_trips(spark, tables), save_and_reload(known, fresh_dir(spark, "stations")))


def station_name_typos(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of station names in the raw trips that are one or two typing errors apart."""
    uses = names.name_uses(raw_trips(spark, tables))
    return names.station_name_typos(save_and_reload(uses, fresh_dir(spark, "name_uses")))
