"""Physical plans: no Python evaluation, broadcast weather lookups, pruned and pushed-down scans."""

import os

from pedalflow.operators import cleaning, enrich, reports
from pedalflow.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python_evaluation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trips = cleaning.clean_trips(read_table(spark, folder, "rides"))
    weather = cleaning.clean_weather(read_table(spark, folder, "weather_hourly"))
    enriched = enrich.trips_with_weather(trips, weather)
    for df in (trips, weather, enriched, reports.rides_by_temperature(enriched),
               cleaning.rejected_trips(read_table(spark, folder, "rides"))):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_enrichment_broadcasts_weather_and_does_not_shuffle_trips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trips = cleaning.clean_trips(read_table(spark, folder, "rides"))
    weather = cleaning.clean_weather(read_table(spark, folder, "weather_hourly"))
    text = plan_text(enrich.trips_with_weather(trips, weather))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


def test_large_weather_falls_back_to_a_shuffle_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trips = cleaning.clean_trips(read_table(spark, folder, "rides"))
    weather = cleaning.clean_weather(read_table(spark, folder, "weather_hourly"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich.trips_with_weather(trips, weather)
        assert "BroadcastHashJoin" not in plan_text(df)
        assert df.count() == enrich.trips_with_weather(trips, weather).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_read_only_their_columns_and_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(reports.rides_by_hour(read_table(spark, folder, "rides")))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "started_at" in read_schema and "start_lat" not in read_schema
    text = plan_text(cleaning.clean_trips(read_table(spark, folder, "rides")))
    assert "PushedFilters: [IsNotNull(ride_id)" in text
