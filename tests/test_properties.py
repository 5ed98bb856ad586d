"""Properties that must hold for any input: splits are complete, reports add up, layout does not matter."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalflow.functions.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from pedalflow.operators import cleaning, enrich, reports, stations
from pedalflow.sources.tables import read_table

# Made-up trip fields mixing valid values with the kinds of dirt seen in exports.
ids = st.sampled_from(["00000000000000A1", "abcdefghijklmnop", "000000000000000-", "0000", None, "é" * 16])
kinds = st.sampled_from(["classic_bike", "electric_bike", "docked_bike", "scooter", "Classic_Bike", None])
names = st.sampled_from(["Station 1", "", " ", None, "A, B"])
station_ids = st.sampled_from(["JC001", "jc001", "JC001\n", "JC001\r", "5297.02", None])
coords = st.sampled_from([40.7, -74.0, 90.0, -180.0, 95.0, -122.4, float("nan"), None])
users = st.sampled_from(["member", "casual", "Member", "guest", None])
minutes = st.integers(min_value=-5, max_value=3000)
starts = st.integers(min_value=0, max_value=24 * 20)

row = st.tuples(ids, kinds, starts, minutes, names, station_ids, names, station_ids, coords, coords, coords,
                coords, users)


def to_rows(raw):
    base = dt.datetime(2024, 3, 1)
    out = []
    for rid, kind, start_h, mins, sn, sid, en, eid, a, b, c, d, who in raw:
        start = base + dt.timedelta(hours=start_h, minutes=7)
        out.append((rid, kind, start, start + dt.timedelta(minutes=mins), sn, sid, en, eid, a, b, c, d, who))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_clean_and_rejected_split_every_row(spark, raw):
    df = spark.createDataFrame(to_rows(raw), TRIP_SCHEMA).select(*TRIP_COLUMNS)
    clean = cleaning.clean_trips(df)
    rejected = cleaning.rejected_trips(df).drop("reasons")
    assert clean.unionAll(rejected).exceptAll(df).count() == 0
    assert df.exceptAll(clean.unionAll(rejected)).count() == 0
    assert cleaning.clean_trips(clean).exceptAll(clean).count() == 0


def test_reports_add_up_and_ignore_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trips = cleaning.clean_trips(read_table(spark, folder, "rides"))
    weather = cleaning.clean_weather(read_table(spark, folder, "weather_hourly"))
    enriched = enrich.trips_with_weather(trips, weather)
    n = enriched.count()
    for report in (reports.rides_by_day, reports.rides_by_hour, reports.rides_by_weekday, reports.rides_by_month):
        assert sum(r["num_rides"] for r in report(enriched).collect()) == n
    assert abs(sum(r["percentage"] for r in reports.bike_type_share(enriched).collect()) - 100) < 1e-9
    assert sum(r["rides"] for r in stations.departures(trips).collect()) == trips.count()
    spread = enrich.trips_with_weather(trips.repartition(7), weather.repartition(3))
    for report in (reports.rides_by_temperature, reports.weekday_hour_matrix):
        assert sorted(report(enriched).collect()) == sorted(report(spread).collect())
