"""Sinks and loads: save modes, date partitions, key merges, JDBC and the weather CSV round trip."""

import datetime as dt
import os
import uuid

from pedalflow.plans import storage
from pedalflow.sources.tables import read_table


def test_jdbc_round_trip_keeps_rows_and_nulls(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 8), 1.5), ("b", dt.datetime(2024, 1, 3, 9), None),
            (None, dt.datetime(2024, 1, 2, 7), 2.0)]
    df = spark.createDataFrame(rows, "ride_id string, started_at timestamp_ntz, start_lat double")
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    back = storage.jdbc_roundtrip_frame(df, url, "TRIPS", num_partitions=3)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]


def test_weather_csv_round_trip_binds_by_name(spark, data_dir, tmp_path):
    weather = read_table(spark, os.path.join(data_dir, "sf0.001"), "weather_hourly")
    path = str(tmp_path / "weather_csv")
    storage.write_weather_csv(weather, path)
    back = storage.ingest_weather_file(spark, path, str(tmp_path / "raw_weather"))
    norm = lambda rows: sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows),
                               key=repr)
    assert norm(back.collect()) == norm(weather.collect())


def test_full_run_stops_on_existing_target(spark, data_dir, tmp_path):
    out = str(tmp_path / "etl")
    folder = os.path.join(data_dir, "sf0.001")
    n = storage.etl_full_run(spark, folder, out=out).count()
    assert n > 0
    try:
        storage.etl_full_run(spark, folder, out=out)
        raise AssertionError("a rerun into existing tables must fail by default")
    except Exception as err:
        assert "already exists" in str(err).lower() or "exist" in str(err).lower()
    again = storage.etl_full_run(spark, folder, mode="overwrite", out=out)
    assert again.count() == n


def test_trip_file_ingest_reports_bad_headers_and_refuses_to_overwrite(spark, tmp_path):
    from pedalflow.functions.schemas import TRIP_COLUMNS
    files = tmp_path / "exports"
    files.mkdir()
    row = "{},classic_bike,2024-01-01 09:00:00,2024-01-01 09:10:00,a,AB123,b,AB124,40.7,-74.0,40.7,-74.1,member"
    # invented export files for the test: one good, one with an unknown column
    (files / "good.csv").write_text("\n".join([",".join(TRIP_COLUMNS), row.format("A" * 16)]))
    (files / "bad.csv").write_text("\n".join([",".join(TRIP_COLUMNS) + ",bike_id", row.format("B" * 16) + ",7"]))
    target = str(tmp_path / "raw")
    result = storage.ingest_trip_files(spark, str(files), target)
    assert [r["ride_id"] for r in result.rows.collect()] == ["A" * 16]
    assert [(r["file_name"], r["extra"]) for r in result.rejected_files.collect()] == [("bad.csv", ["bike_id"])]
    try:
        storage.ingest_trip_files(spark, str(files), target)
        raise AssertionError("a second load into an existing table must fail by default")
    except Exception as err:
        assert "exist" in str(err).lower()
    assert spark.read.parquet(target).count() == 1


def test_clean_and_save_works_on_any_table(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from pedalflow.functions.rules import Rule
    from pedalflow.operators.contracts import Contract
    orders = read_table(spark, os.path.join(data_dir, "sf0.001"), "orders")
    contract = Contract("orders", {c: "any" for c in orders.columns})
    rules = [Rule("has_key", F.col("o_orderkey").isNotNull()), Rule("priced", F.col("o_totalprice") > 50000)]
    saved = storage.clean_and_save(orders, contract, rules, str(tmp_path / "orders_clean"))
    assert saved.count() == orders.where("o_totalprice > 50000").count()
    try:
        storage.clean_and_save(orders.drop("o_totalprice"), contract, rules, str(tmp_path / "other"))
        raise AssertionError("a missing column must fail the contract")
    except Exception as err:
        assert "missing" in str(err)
