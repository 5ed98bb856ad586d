"""A small end-to-end case: weather and trips through cleaning, enrichment and the six reports."""

import datetime as dt

import pytest

from pedalflow.functions.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from pedalflow.operators import cleaning, enrich, reports

WEATHER = [  # the last three rows fail the city, temperature and completeness rules
    ("nyc", "2024-03-04T08:00:00", 40.5), ("nyc", "2024-03-04T09:00:00", 43.0),
    ("nyc", "2024-03-08T17:00:00", 58.6), ("nyc", "2024-03-09T01:00:00", 50.0),
    ("nyc", "2024-03-09T01:00:00", 52.0), ("NYC", "2024-03-04T10:00:00", 45.0),
    ("nyc", "2024-03-04T11:00:00", 212.1), ("nyc", "2024-03-04T12:00:00", None),
]
TRIPS = [
    ("00000000000000A1", "classic_bike", "2024-03-04 08:10:00", "2024-03-04 08:30:00", "member"),
    ("00000000000000A2", "electric_bike", "2024-03-04 08:50:00", "2024-03-04 09:05:00", "casual"),
    ("00000000000000A3", "classic_bike", "2024-03-08 17:00:00", "2024-03-08 17:59:59", "member"),
    ("00000000000000A4", "docked_bike", "2024-03-09 01:10:00", "2024-03-09 01:20:00", "member"),
    ("00000000000000A5", "classic_bike", "2024-03-04 09:50:00", "2024-03-04 10:10:00", "casual"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    t = dt.datetime.fromisoformat
    rows = [(rid, kind, t(s), t(e), "Station 1", "JC001", "Station 2", "HB002", 40.71, -74.05, 40.74, -74.03, who)
            for rid, kind, s, e, who in TRIPS]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA).select(*TRIP_COLUMNS)
    weather = spark.createDataFrame(WEATHER, "name string, datetime string, temp double")
    out = enrich.trips_with_weather(cleaning.clean_trips(trips), cleaning.clean_weather(weather))
    return out.cache()


def test_enriched_rows_fan_out_and_lose_trips(enriched):
    temps = sorted((r["ride_id"][-2:], r["avg_temp"]) for r in enriched.collect())
    assert temps == [("A1", 40.5), ("A2", 41.75), ("A3", 58.6), ("A4", 50.0), ("A4", 51.0), ("A4", 51.0),
                     ("A4", 52.0)]


def test_calendar_reports_in_order(enriched):
    assert [tuple(r) for r in reports.rides_by_day(enriched).collect()] == [(4, 2), (8, 1), (9, 4)]
    assert [tuple(r) for r in reports.rides_by_hour(enriched).collect()] == [(1, 4), (8, 2), (17, 1)]
    assert [tuple(r) for r in reports.rides_by_weekday(enriched).collect()] == [("Fri", 1), ("Mon", 2), ("Sat", 4)]


def test_shares(enriched):
    bikes = {r[0]: r[1] for r in reports.bike_type_share(enriched).collect()}
    assert bikes == {"classic_bike": 2 / 7 * 100, "electric_bike": 1 / 7 * 100, "docked_bike": 4 / 7 * 100}
    users = {r[0]: r[1] for r in reports.user_type_share(enriched).collect()}
    assert users == {"member": 6 / 7 * 100, "casual": 1 / 7 * 100}


def test_temperature_histogram(enriched):
    assert tuple(reports.temperature_bounds(enriched).first()) == (40, 58)
    got = [tuple(r) for r in reports.rides_by_temperature(enriched).collect()]
    assert got == [(1, 40, 41, 2), (6, 50, 51, 3), (7, 52, 52, 1), (10, 58, 58, 1)]


def test_histogram_edges(spark):
    def hist(values):
        df = spark.createDataFrame([("r", v) for v in values], "ride_id string, avg_temp double")
        return [tuple(r) for r in reports.rides_by_temperature(df).collect()]
    assert [b for b, *_ in hist([-5.5, 10.0])] == [0, 10]
    assert hist([5.1, 5.9]) == [(None, 5, 5, 2)]
    assert hist([]) == []


def test_report_counts_add_up(enriched):
    n = enriched.count()
    assert sum(r["num_rides"] for r in reports.rides_by_temperature(enriched).collect()) == n
    assert reports.trip_endpoints(enriched).count() == 2 * n
    assert sum(r["num_points"] for r in reports.endpoint_density(reports.trip_endpoints(enriched)).collect()) == 2 * n
