"""Wall-clock results must not depend on the session time zone."""

import datetime as dt
import os

from pedalflow.functions.timefmt import hour_start
from pedalflow.plans import ridership


def test_reports_are_the_same_in_any_session_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs = (ridership.rides_by_hour, ridership.rides_by_day, ridership.weather_gaps,
            ridership.weather_one_per_hour, ridership.trips_with_weather_unique_hour)
    utc = [sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = [sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local


def test_hour_start_keeps_the_wall_clock_hour_in_a_skipped_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        assert df.select(hour_start("t")).first()[0] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_durations_around_a_skipped_hour_are_those_on_the_clock(spark):
    # Invented trips of 20 minutes next to the hour that New York skips in March 2025.
    from pedalflow.functions.timefmt import seconds_between
    from pedalflow.operators import stations
    starts = [dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 2, 45), dt.datetime(2025, 3, 8, 23, 50)]
    rows = [("A", "B", "classic_bike", "member", t, t + dt.timedelta(minutes=20)) for t in starts]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string, rideable_type string, "
                                      "member_casual string, started_at timestamp_ntz, ended_at timestamp_ntz")
        found = trips.select(seconds_between("started_at", "ended_at"), seconds_between("ended_at", "started_at")).collect()
        assert [tuple(r) for r in found] == [(1200, -1200)] * 3
        pair = stations.station_pairs(trips).first()
        assert 20.0 in tuple(pair)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
