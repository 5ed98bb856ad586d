"""Each deterministic job against its expected-result SQL, run by DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck_rows
from pedalflow.plans import network, quality, ridership, storage
from pedalflow.plans.expected_sql import SQL

MODULES = (quality, ridership, network, storage)
JOBS = {name: fn for name in SQL for mod in MODULES if (fn := getattr(mod, name, None)) is not None}
ORDERED = {"rides_by_day", "rides_by_hour", "rides_by_weekday", "rides_by_month", "rides_by_temperature",
           "member_share_by_hour", "hourly_ride_weather", "daily_ride_weather", "top_station_pairs"}


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_dir, name):
    for folder in folders(data_dir):
        got = JOBS[name](spark, folder).collect()
        want = duck_rows(folder, SQL[name])
        extra, missing = diff(got, want)
        assert not extra and not missing, (folder, list(extra.items())[:3], list(missing.items())[:3])
        if name in ORDERED:
            assert [tuple(r)[0] for r in got] == [tuple(r)[0] for r in want]


def test_every_expected_statement_has_a_job():
    built_from_files = {"streaming_station_counts", "streaming_hourly_rides", "streaming_clean_trips",
                        "streaming_enrich_trips", "ingest_weather_csv"}
    assert set(SQL) - set(JOBS) == built_from_files
