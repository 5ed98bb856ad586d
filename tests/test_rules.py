"""Rule boundaries on hand-made rows: each case changes one field of a valid base row."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from pedalflow.functions.params import ParamError, TripParams, WeatherParams, params_from_json
from pedalflow.functions.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from pedalflow.functions.timefmt import strftime_to_spark
from pedalflow.operators import cleaning
from pedalflow.operators.contracts import TRIP_CONTRACT, ContractError, schema_problems

BASE = dict(
    ride_id="00000000000000A1", rideable_type="classic_bike",
    started_at=dt.datetime(2024, 3, 4, 8, 10), ended_at=dt.datetime(2024, 3, 4, 8, 30),
    start_station_name="Station 1", start_station_id="JC001", end_station_name="Station 2",
    end_station_id="HB002", start_lat=40.71, start_lng=-74.05, end_lat=40.74, end_lng=-74.03,
    member_casual="member",
)

KEEP = [
    {}, {"ride_id": "abcdefghijklmnop"}, {"ride_id": "é" * 16}, {"rideable_type": "electric_bike"},
    {"rideable_type": "docked_bike"}, {"ended_at": dt.datetime(2024, 3, 4, 8, 10, 1)},
    {"ended_at": dt.datetime(2024, 4, 13, 8, 10)}, {"start_station_name": " "},
    {"end_station_id": "JC001\n"}, {"start_station_id": "JC١٢٣"},
    {"start_lat": 90.0, "end_lat": -90.0, "start_lng": 180.0, "end_lng": -180.0},
    {"start_lng": -122.4}, {"member_casual": "casual"},
]
REJECT = [
    ({"ride_id": None}, "complete"), ({"start_lat": float("nan")}, "complete"),
    ({"ride_id": "0" * 15}, "ride_id_length"), ({"ride_id": "0" * 17}, "ride_id_length"),
    ({"ride_id": "000000000000000-"}, "ride_id_chars"), ({"ride_id": "000000000000000_"}, "ride_id_chars"),
    ({"ride_id": "000000000000000 "}, "ride_id_chars"), ({"ride_id": "000000000000000\n"}, "ride_id_chars"),
    ({"rideable_type": "scooter"}, "bike_type"), ({"rideable_type": "Classic_Bike"}, "bike_type"),
    ({"rideable_type": "electric_bike "}, "bike_type"),
    ({"ended_at": dt.datetime(2024, 3, 4, 8, 10)}, "trip_order"),
    ({"ended_at": dt.datetime(2024, 3, 4, 8, 0)}, "trip_order"),
    ({"start_station_name": ""}, "station_names"), ({"end_station_name": ""}, "station_names"),
    ({"start_station_id": "jc001"}, "station_ids"), ({"start_station_id": "JC01"}, "station_ids"),
    ({"start_station_id": "JC0011"}, "station_ids"), ({"end_station_id": "5297.02"}, "station_ids"),
    ({"end_station_id": "JC001\r"}, "station_ids"),
    ({"start_lat": 90.0001}, "coordinates"), ({"end_lng": -180.0001}, "coordinates"),
    ({"start_lat": math.inf}, "coordinates"), ({"end_lat": 120.0}, "coordinates"),
    ({"member_casual": "guest"}, "user_type"), ({"member_casual": "Member"}, "user_type"),
]


def trips(spark, changes):
    rows = [Row(**{**BASE, **c}) for c in changes]
    return spark.createDataFrame(rows, TRIP_SCHEMA).select(*TRIP_COLUMNS)


def test_valid_variants_are_kept(spark):
    df = trips(spark, KEEP)
    assert cleaning.clean_trips(df).count() == len(KEEP)
    assert cleaning.rejected_trips(df).count() == 0


@pytest.mark.parametrize("change,rule", REJECT)
def test_each_broken_rule_is_rejected_and_named(spark, change, rule):
    df = trips(spark, [change])
    assert cleaning.clean_trips(df).count() == 0
    reasons = cleaning.rejected_trips(df).first()["reasons"]
    assert rule in reasons


def test_reasons_follow_rule_order(spark):
    df = trips(spark, [{"ride_id": "000-", "member_casual": "guest", "start_station_name": ""}])
    assert cleaning.rejected_trips(df).first()["reasons"] == [
        "ride_id_length", "ride_id_chars", "station_names", "user_type"]


def test_legacy_axes_swap_the_longitude_and_latitude_bounds(spark):
    df = trips(spark, [{"start_lng": -122.4}, {"end_lat": 120.0}])
    fixed = {r["ride_id"] for r in cleaning.keep_trips_by(df, "coordinates").collect()}
    legacy = cleaning.keep_trips_by(df, "coordinates", legacy_axes=True).collect()
    assert len(fixed) == 1 and len(legacy) == 1
    assert legacy[0]["end_lat"] == 120.0


def test_clean_and_rejected_partition_the_input_and_cleaning_is_idempotent(spark):
    df = trips(spark, KEEP + [c for c, _ in REJECT])
    clean = cleaning.clean_trips(df)
    assert clean.count() + cleaning.rejected_trips(df).count() == df.count()
    assert cleaning.clean_trips(clean).count() == clean.count()


def test_contract_problems(spark):
    df = trips(spark, [{}])
    assert schema_problems(df.select(*reversed(TRIP_COLUMNS)).schema, TRIP_CONTRACT) == []
    renamed = df.withColumnRenamed("ride_id", "Ride_Id")
    assert sorted(schema_problems(renamed.schema, TRIP_CONTRACT)) == [("Ride_Id", "extra"), ("ride_id", "missing")]
    assert schema_problems(df.withColumn("start_lat", df.start_lat.cast("string")).schema,
                           TRIP_CONTRACT) == [("start_lat", "type")]
    assert schema_problems(df.withColumn("start_lat", df.start_lat.cast("int")).schema, TRIP_CONTRACT) == []
    with pytest.raises(ContractError):
        cleaning.clean_trips(df.drop("member_casual"))


def weather(spark, rows):
    return spark.createDataFrame(rows, "name string, datetime string, temp double")


def test_weather_rules(spark):
    df = weather(spark, [
        ("nyc", "2024-03-04T08:00:00", -148.0), ("nyc", "2024-03-04T09:00:00", 212.0),
        ("NYC", "2024-03-04T10:00:00", 40.0), ("nyc ", "2024-03-04T10:00:00", 40.0),
        ("nyc", "2024-03-04T11:00:00", 212.1), ("nyc", "2024-03-04T11:00:00", -148.1),
        ("nyc", "2024-03-04T12:00:00", None), ("nyc", "2024-03-04T12:00:00", float("nan")),
        ("nyc", "2024-03-04 13:00:00", 40.0), ("nyc", "2024-03-04T13:00", 40.0),
        ("nyc", "2024-11-31T13:00:00", 40.0), ("nyc", "n/a", 40.0), ("nyc", "2024-03-04T13:00:00.5", 40.0),
    ])
    clean = cleaning.clean_weather(df).collect()
    assert [r["temp"] for r in clean] == [-148.0, 212.0]
    assert clean[0]["datetime"] == dt.datetime(2024, 3, 4, 8)
    reasons = [r["reasons"] for r in cleaning.rejected_weather(df).collect()]
    assert reasons[0] == ["city"] and reasons[2] == ["temperature"] and reasons[4] == ["complete", "temperature"]
    assert all(r == ["timestamp"] for r in reasons[6:])


def test_strftime_translation():
    assert strftime_to_spark("%Y-%m-%dT%H:%M:%S") == "yyyy-MM-dd'T'HH:mm:ss"
    assert strftime_to_spark("%Y-%m-%d %H:%M:%S") == "yyyy-MM-dd HH:mm:ss"
    with pytest.raises(ValueError):
        strftime_to_spark("%Q")


def test_parameter_documents():
    assert params_from_json("trips", "{}") == TripParams()
    assert params_from_json("weather", '{"min_temp": 0, "max_temp": 110}').max_temp == 110.0
    assert params_from_json("trips", '{"expected_ride_id_length": 15}').expected_ride_id_length == 15
    for body, reason in [("  \n", "parse"), ('{"min_latitude": }', "parse"), ("[1]", "parse"),
                         ('{"valid_bike_type": ["x"]}', "unknown_key")]:
        with pytest.raises(ParamError) as err:
            params_from_json("trips", body)
        assert err.value.reason == reason
    assert params_from_json("weather", '{"city_names": ["nyc", "jcy"]}') == WeatherParams(city_names=("nyc", "jcy"))


def test_custom_parameters_change_the_kept_rows(spark):
    df = trips(spark, [{}, {"rideable_type": "docked_bike"}, {"ride_id": "0" * 15}])
    narrow = TripParams(valid_bike_types=("classic_bike",), expected_ride_id_length=15)
    kept = cleaning.clean_trips(df, narrow).collect()
    assert [r["ride_id"] for r in kept] == ["0" * 15]


def test_parameter_sets_count_like_cleaning_with_those_parameters(spark, data_dir):
    import os

    from pedalflow.plans import quality
    from pedalflow.sources.tables import read_table
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["set_id"]: (r["dataset"], r["kept"], r["rejected"])
           for r in quality.clean_custom_params(spark, folder).collect()}
    documents = read_table(spark, folder, "param_sets")
    sets = [(set_id, dataset, params) for dataset in ("trips", "weather")
            for set_id, params in quality.usable_param_sets(documents, dataset)]
    assert set(got) == {s for s, _, _ in sets}
    rides, weather = read_table(spark, folder, "rides"), read_table(spark, folder, "weather_hourly")
    for set_id, dataset, params in sets:
        table = rides if dataset == "trips" else weather
        clean = cleaning.clean_trips if dataset == "trips" else cleaning.clean_weather
        kept = clean(table, params).count() if params else 0
        assert got[set_id] == (dataset, kept, table.count() - kept)


def test_text_times_are_parsed_in_the_declared_form(spark):
    from pedalflow.functions.schemas import TRIP_TEXT_SCHEMA
    good = ("A" * 16, "classic_bike", "2024-01-01 09:00:00", "2024-01-01 09:10:00", "a", "AB123", "b", "AB124",
            40.7, -74.0, 40.7, -74.1, "member")
    rows = [good] + [good[:2] + (start,) + good[3:] for start in
                     ("2024-01-01 09:00:00.5", "2024-01-01T09:00:00", "2024-02-30 09:00:00", "oops")]
    df = spark.createDataFrame(rows, TRIP_TEXT_SCHEMA)
    assert [r["started_at"] for r in cleaning.clean_trips(df).collect()] == ["2024-01-01 09:00:00"]
    reasons = [r["reasons"] for r in cleaning.rejected_trips(df).collect()]
    assert all(r[0] == "timestamps" for r in reasons) and len(reasons) == 4


def test_parameter_documents_are_strict_json():
    from pedalflow.functions.params import document_problem
    bodies = {'{"min_temp": 10}': None, "{}": None, '{"min_temp": null}': None, '{"min_temp": "10"}': None,
              "{'min_temp': 10}": "parse", '{"min_temp": 10} x': "parse", '{"min_temp": NaN}': "parse", "[]": "parse",
              "": "parse", '{"Min_temp": 10}': "unknown_key"}
    assert {body: document_problem("weather", body) for body in bodies} == bodies
    assert document_problem("weather", None) == "parse"


def test_no_parameter_set_affects_another(spark, tmp_path):
    from pedalflow.plans import quality
    spark.createDataFrame([("nyc", "Jun 03, 2025", 50.0), ("nyc", "2025-06-03", 50.0)],
                          "name string, datetime string, temp double").write.parquet(str(tmp_path / "weather_hourly.parquet"))
    spark.createDataFrame([], "ride_id string").write.parquet(str(tmp_path / "rides.parquet"))
    bodies = ['{"expected_date_time_format": "%b %d, %Y"}', '{"expected_date_time_format": "%Y-%m-%d%z"}', '{"min_temp": "10"}',
              '{"min_temp": null}', '{"columns": ["temp"]}', '{"min_temp": 60, "expected_date_time_format": "%Y-%m-%d"}']
    spark.createDataFrame([(i, "weather", b) for i, b in enumerate(bodies)],
                          "set_id long, dataset string, body string").write.parquet(str(tmp_path / "param_sets.parquet"))
    got = sorted((r.set_id, r.kept, r.rejected) for r in quality.clean_custom_params(spark, str(tmp_path)).collect())
    assert got == [(0, 1, 1), (1, 1, 1), (2, 0, 2), (3, 0, 2), (4, 0, 2), (5, 0, 2)]


def test_formats_pass_what_they_write():
    from pedalflow.functions.timefmt import _some_time_writes
    good = [("Tuesday 14", "%A %H"), ("03/06/25", "%d/%m/%y"), ("02:05 PM", "%I:%M %p"), ("2025-22", "%Y-%U"), ("154", "%j"), ("5%", "%w%%")]
    assert all(_some_time_writes(text, fmt) for text, fmt in good)
    assert not any(_some_time_writes(text, fmt) for text, fmt in [("3/6/25", "%d/%m/%y"), ("tuesday", "%A"), ("2025-02-30", "%Y-%m-%d")])


def test_quarantine_with_one_side_or_both_empty(spark, data_dir, tmp_path):
    import os

    from pedalflow.plans import quality
    from pedalflow.sources.tables import read_table
    rides = read_table(spark, os.path.join(data_dir, "sf0.001"), "rides")
    parts = {"clean": cleaning.clean_trips(rides), "rejected": cleaning.rejected_trips(rides).drop("reasons"), "none": rides.limit(0)}
    for name, part in parts.items():
        part.write.parquet(str(tmp_path / name / "rides.parquet"))
        expected = part.count() if name == "rejected" else 0
        assert quality.quarantine_trips(spark, str(tmp_path / name)).count() == expected
