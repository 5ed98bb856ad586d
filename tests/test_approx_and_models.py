"""Approximate statistics, late export lines and models, each against a brute-force Python check."""

import csv
import datetime as dt
import io
import math
import random
import os

import pytest

from pedalflow.functions.schemas import TRIP_COLUMNS
from pedalflow.plans import learning, quality, ridership, storage
from pedalflow.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def clean_rows(spark, folder):
    return quality.clean_trips_frame(spark, folder).collect()


def test_duration_quantiles_are_within_one_percent_in_rank(spark, folder, clean_rows):
    by_type = {}
    for r in clean_rows:
        by_type.setdefault(r["rideable_type"], []).append(int((r["ended_at"] - r["started_at"]).total_seconds()))
    for r in ridership.duration_quantiles_approx(spark, folder).collect():
        values = sorted(by_type[r["bike_type"]])
        n = len(values)
        below = sum(1 for v in values if v < r["seconds"])
        upto = sum(1 for v in values if v <= r["seconds"])
        target = r["p"] * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_distinct_ride_ids_within_two_percent(spark, folder, clean_rows):
    raw_ids = {r["ride_id"] for r in read_table(spark, folder, "rides").select("ride_id").collect()}
    exact = {"raw": len(raw_ids), "clean": len({r["ride_id"] for r in clean_rows})}
    for r in quality.distinct_ride_ids_approx(spark, folder).collect():
        assert abs(r["distinct_ids"] - exact[r["scope"]]) <= 0.02 * exact[r["scope"]]


def test_heavy_hitters_are_exact(spark, folder, clean_rows):
    counts = {}
    for r in clean_rows:
        counts[r["start_station_id"]] = counts.get(r["start_station_id"], 0) + 1
    n = len(clean_rows)
    want = {k: v for k, v in counts.items() if v >= 0.01 * n}
    got = {r["station_id"]: r["rides"] for r in ridership.station_heavy_hitters_approx(spark, folder).collect()}
    assert got == want


def test_late_lines_match_a_python_scan(spark, folder):
    lines = read_table(spark, folder, "ride_csv_lines").collect()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    parsed = []
    for name in sorted(files):
        items = sorted(files[name])
        header = items[0][1].removesuffix("\r").split(",")
        if sorted(header) != sorted(TRIP_COLUMNS):
            continue
        for _, line in items[1:]:
            text = line.removesuffix("\r")
            fields = next(csv.reader(io.StringIO(text))) if text else []
            if len(fields) != len(header):
                continue
            row = dict(zip(header, fields))
            try:
                start = dt.datetime.strptime(row["started_at"], "%Y-%m-%d %H:%M:%S")
                if len(row["started_at"]) != 19:
                    start = None
            except ValueError:
                start = None
            parsed.append((name, row["ride_id"] or None, start))
    latest, want = None, []
    for name in sorted(files):
        rows = [p for p in parsed if p[0] == name]
        if latest is not None:
            want += [(rid, name, s, int((latest - s).total_seconds())) for _, rid, s in rows if s and s < latest]
        starts = [s for _, _, s in rows if s]
        if starts:
            latest = max([latest or starts[0]] + starts)
    got = [tuple(r) for r in storage.late_trip_lines(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_models_report_held_out_results(spark, folder):
    metrics = {r["metric"]: r["value"] for r in learning.rider_type_classifier(spark, folder).collect()}
    assert metrics["test_rows"] > 0 and 0 <= metrics["accuracy"] <= 1 and 0 <= metrics["area_under_roc"] <= 1
    assert metrics["accuracy"] >= metrics["majority_baseline"] - 0.05
    duration = {r["metric"]: r["value"] for r in learning.ride_duration_model(spark, folder).collect()}
    assert math.isfinite(duration["rmse_log_minutes"]) and duration["test_rows"] > 0
    clusters = learning.station_location_clusters(spark, folder).collect()
    assert len({r["station_id"] for r in clusters}) == len(clusters)
    assert {r["cluster"] for r in clusters} <= set(range(6))
    forecast = learning.hourly_demand_forecast(spark, folder).collect()
    assert forecast and all(r["forecast"] >= 0 for r in forecast)


def test_models_beat_simple_baselines_on_data_with_a_signal(spark):
    # Invented trips: members ride in the morning; long rides start at station B; A is busy at 8, B quiet.
    from pedalflow.operators import learning as models
    rng = random.Random(1)
    rows = []
    for day in range(40):
        for n in range(14):
            member, slow = n % 2 == 0, n % 7 == 3
            start = dt.datetime(2025, 5, 1) + dt.timedelta(days=day, hours=8 if member else 17, minutes=rng.randint(0, 59))
            minutes = rng.uniform(50, 70) if slow else rng.uniform(8, 12)
            station = "B" if slow else "A"
            rows.append((station, "C", start, start + dt.timedelta(minutes=minutes), "classic_bike", "member" if member else "casual",
                         60.0, 40.7, -74.0 if n else 40.0, 40.8, -74.1))
    trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string, started_at timestamp_ntz, "
                                  "ended_at timestamp_ntz, rideable_type string, member_casual string, avg_temp double, "
                                  "start_lat double, start_lng double, end_lat double, end_lng double").cache()
    rider = {r.metric: r.value for r in models.rider_type_classifier(trips).collect()}
    assert rider["accuracy"] > 0.95 > rider["majority_baseline"]
    assert {r.metric: r.value for r in models.ride_duration_model(trips).collect()}["r2"] > 0.8
    weather = spark.createDataFrame([("nyc", dt.datetime(2025, 5, 1), 60.0)], "name string, hour timestamp_ntz, temp double")
    forecast = models.hourly_demand_forecast(trips, weather).collect()
    assert len(forecast) > 300 and any(r.rides == 0 for r in forecast)
    mean = sum(r.rides for r in forecast) / len(forecast)
    assert sum((r.rides - r.forecast) ** 2 for r in forecast) < 0.8 * sum((r.rides - mean) ** 2 for r in forecast)
    centres = {r.station_id: (r.lat, r.lng) for r in models.station_centres(trips).collect()}
    assert centres["A"] == (40.7, -74.0)
