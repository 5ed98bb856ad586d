"""Temperatures of rides, standing bikes, recovered trips, misspelt names and daily summaries against plain Python.

All trips and readings are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import defaultdict, deque

import pytest

from pedalflow.functions.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from pedalflow.operators import names, recovery, standing, summaries, temperatures

HOUR = dt.timedelta(hours=1)
FIRST = dt.datetime(2024, 3, 9)


def floor_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def trip(ride, start, end, a="AA100", b="AA101", bike="classic_bike", **changes):
    row = dict(zip(TRIP_COLUMNS, (f"{ride:016X}", bike, start, end, a and f"{a} name", a, b and f"{b} name", b,
                                  40.7, -74.0, 40.7, -74.0, "member")))
    return tuple((row | changes)[c] for c in TRIP_COLUMNS)


@pytest.fixture(scope="module")
def rides(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        start = FIRST + dt.timedelta(seconds=rng.randrange(-40_000, 500_000) // 300 * 300)
        long = rng.choice([60, 300, 300, 900, 3600, 7200, 90_000, 300_000])
        rows.append(trip(i, start, start + dt.timedelta(seconds=long), rng.choice(["AA100"] * 3 + ["BB200"]),
                         rng.choice(["AA100", "BB200", "CC300"]), rng.choice(["classic_bike", "electric_bike"])))
    rows += rows[:5]
    return spark.createDataFrame(rows, TRIP_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(12)
    known = {FIRST + i * HOUR: round(rng.uniform(-20, 90), 2) for i in range(130)
             if rng.random() < 0.8 and not 30 <= i < 45}
    return known, spark.createDataFrame(list(known.items()), "hour timestamp_ntz, temp double")


def test_last_known_temperature(rides, readings):
    known, hourly = readings
    out = temperatures.trips_with_last_weather(rides, hourly).collect()
    assert sorted(r[:13] for r in out) == sorted(tuple(r) for r in rides.collect())
    for r in out:
        for time, temp, age in (("started_at", "start_temp", "start_age"), ("ended_at", "end_temp", "end_age")):
            at = floor_hour(r[time])
            found = next(((known[at - n * HOUR], n) for n in range(7) if at - n * HOUR in known), (None, None))
            assert (r[temp], r[age]) == found
        assert (r.avg_temp is None) == (r.start_temp is None or r.end_temp is None)


def test_mean_temperature_of_a_ride_counts_every_hour(rides, readings):
    known, hourly = readings
    out = temperatures.trip_mean_temperature(rides, hourly).collect()
    assert len(out) == rides.count()
    for r in out:
        covered, total, hour = 0.0, 0.0, floor_hour(r.started_at)
        while hour < r.ended_at:
            inside = (min(r.ended_at, hour + HOUR) - max(r.started_at, hour)).total_seconds()
            if hour in known:
                covered, total = covered + inside, total + inside * known[hour]
            hour += HOUR
        assert r.covered_seconds == covered
        assert r.mean_temp == (pytest.approx(total / covered) if covered else None)


def test_no_weather_at_all(spark, rides):
    none = spark.createDataFrame([], "hour timestamp_ntz, temp double")
    assert temperatures.trips_with_last_weather(rides, none).where("start_temp is null").count() == rides.count()
    assert temperatures.trip_mean_temperature(rides, none).where("covered_seconds = 0 and mean_temp is null").count() == rides.count()


def queues_played_through(rides):
    """Every known trip end with the start that took its bike; ends and starts at unknown times come first."""
    events = []
    for r in rides.collect():
        events.append((r.ended_at or dt.datetime.min, 0, r.end_station_id, r.rideable_type))
        events.append((r.started_at or dt.datetime.min, 1, r.start_station_id, r.rideable_type))
    queues, played = defaultdict(deque), []
    for at, start, station, bike in sorted(e for e in events if None not in e):
        queue = queues[station, bike]
        if not start:
            queue.append(at)
        elif queue:
            arrived = queue.popleft()
            played.append((station, bike, arrived, at, (at - arrived).total_seconds()))
    played += [(*key, at, None, None) for key, queue in queues.items() for at in queue]
    return sorted((p for p in played if p[2] != dt.datetime.min), key=str)


def test_standing_times_equal_queues_played_through(rides):
    assert sorted((tuple(r) for r in standing.bike_standing_times(rides).collect()), key=str) == queues_played_through(rides)


def test_standing_times_with_missing_values_and_repeated_trips(spark):
    rng = random.Random(15)
    rows = []
    for i in range(400):
        start = FIRST + dt.timedelta(minutes=10 * rng.randrange(700))
        row = trip(i, start, start + dt.timedelta(minutes=rng.choice([-10, 0, 10, 3000])), rng.choice("AB"), rng.choice("AAB"))
        rows.append(tuple(None if rng.random() < 0.05 else value for value in row))
    gaps = spark.createDataFrame(rows + rows[:50], TRIP_SCHEMA)
    assert sorted((tuple(r) for r in standing.bike_standing_times(gaps).collect()), key=str) == queues_played_through(gaps)
    assert standing.bike_standing_times(gaps.limit(0)).count() == 0


def test_standing_times_shuffle_trip_ends_once(spark, rides):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan does not show what is reused
    try:
        plan = standing.bike_standing_times(rides)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Generate inline") == 1 and plan.count("ReusedExchange") == 1


def kilometres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_station_everywhere_on_earth(spark):
    rng = random.Random(13)
    centres = [(40.7, -74.0), (89.999, 10.0), (0.0, 179.999), (-33.9, 151.2)]
    around = lambda c: (min(90.0, c[0] + rng.uniform(-.02, .02)), (c[1] + rng.uniform(-.02, .02) + 180) % 360 - 180)
    places = [(f"AA{i:03}", f"name {i}", *around(rng.choice(centres))) for i in range(150)]
    places += [(f"BB{i:03}", "twin", *p[2:]) for i, p in enumerate(places[:20])]
    spots = [around(rng.choice(centres)) for _ in range(300)] + [(10.0, 10.0)]
    found = recovery.nearest_stations(spark.createDataFrame(spots, "lat double, lng double"),
                                      spark.createDataFrame(places, "station_id string, name string, lat double, lng double"), 1.0)
    found = {(r.lat, r.lng): (r.station_id, r.km) for r in found.collect()}
    for spot in spots:
        km, station = min((kilometres(spot, p[2:]), p[0]) for p in places)
        if km <= 1:
            assert found[spot] == (station, pytest.approx(km, abs=1e-6))
        else:
            assert spot not in found


def test_only_open_ends_are_filled(spark):
    a_day, later = FIRST, FIRST + HOUR
    away = {"start_station_id": None, "start_station_name": None}
    rows = [trip(1, a_day, later), trip(2, a_day, later, **away), trip(2, a_day, later, **away),
            trip(3, a_day, later, start_station_id=None), trip(4, a_day, later, start_lat=41.7, **away),
            trip(5, later, a_day, **away), trip(6, a_day, later, start_lat=float("nan"), **away),
            trip(7, a_day, later, None, None), trip(8, a_day, later, start_lat=None, **away)]
    places = spark.createDataFrame([("ZZ999", "Pier", 40.701, -74.0)], "station_id string, name string, lat double, lng double")
    out = recovery.recovered_trips(spark.createDataFrame(rows, TRIP_SCHEMA), places).collect()
    assert sorted((int(r.ride_id, 16), r.start_station_id, r.end_station_id, r.end_km is None) for r in out) == [
        (2, "ZZ999", "AA101", True), (2, "ZZ999", "AA101", True), (7, "ZZ999", "ZZ999", False)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_names_close_by_edits_are_all_found(spark):
    rng = random.Random(14)
    words = {"a", "b", "ab", "abc", "é", "🚲", "🚲🚲", " ", "Grand St", "Grand  St", "grand st", "x" * 150, "x" * 151 + "y"}
    for _ in range(250):
        words.add("".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))))
        word = list(rng.choice(["Main St & 1 Ave", "Pier 40 🚲 dock"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "x", "é"])
        words.add("".join(word))
    found = names.close_names(spark.createDataFrame([(w,) for w in words], "name string")).collect()
    expected = {(a, b, edits(a, b)) for a in words for b in words if a < b and abs(len(a) - len(b)) < 3}
    assert sorted(map(tuple, found)) == sorted(e for e in expected if e[2] <= 2)


def test_uses_and_shared_ids_of_names(spark):
    named = lambda ride, a, b, a_id, b_id: trip(ride, FIRST, FIRST + HOUR, start_station_name=a, end_station_name=b,
                                                start_station_id=a_id, end_station_id=b_id)
    rows = [named(1, "Pier", "Pier", "AA100", "AA101"), named(2, "Peir", "", "AA100", "AA100"),
            named(3, "Peir", None, None, "AA101"), named(4, "Pier", "Far away", None, "AA100")]
    out = names.station_name_typos(names.name_uses(spark.createDataFrame(rows, TRIP_SCHEMA))).collect()
    assert [tuple(r) for r in out] == [("Peir", "Pier", 2, 2, 3, 1)]


def test_ranges_from_stored_days(spark, rides, tmp_path):
    path = str(tmp_path / "days")
    days = sorted({r.started_at.date() for r in rides.collect()})
    early = rides.where(f"started_at < timestamp_ntz'{days[3]} 00:00:00'")
    for part in (early, rides.exceptAll(early), early):  # days that come again are replaced
        summaries.add_days(part, path)
    stored = spark.read.parquet(path)
    assert stored.count() == len(days)
    out = summaries.figures_by_range(stored, summaries.ranges_ending_daily(stored)).collect()
    assert len(out) == 3 * len(days)
    for r in out:
        inside = [x for x in rides.collect() if r.from_date <= x.started_at.date() <= r.to_date]
        exact = len({x.ride_id for x in inside})
        assert abs(r.rides - exact) <= max(1, exact * 0.05)
        seconds = sorted((x.ended_at - x.started_at).total_seconds() for x in inside)
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(s < value for s in seconds), sum(s <= value for s in seconds)
            slack = 0.01 * len(seconds) + 1
            assert below - slack <= p * len(seconds) <= upto + slack
