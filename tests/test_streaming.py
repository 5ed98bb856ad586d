"""Streaming jobs: results equal the batch jobs and survive a restart without loss or repeats."""

import os

from pyspark.sql import functions as F

from pedalflow.functions.schemas import TRIP_COLUMNS
from pedalflow.operators import cleaning
from pedalflow.sources.tables import read_table
from pedalflow.streaming import jobs


def bag(df):
    return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=repr)


def test_clean_stream_restarts_exactly_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rides = read_table(spark, folder, "rides")
    landing, base, ck = (str(tmp_path / x) for x in ("landing", "status", "ck"))
    first, second = rides.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(landing + "/a")
    second_rows = second.collect()
    stream = jobs.clean_trip_stream(spark, landing + "/*", base, ck)
    jobs.finish(stream)
    spark.createDataFrame(second_rows, rides.schema).write.parquet(landing + "/b")
    jobs.finish(jobs.clean_trip_stream(spark, landing + "/*", base, ck))
    jobs.finish(jobs.clean_trip_stream(spark, landing + "/*", base, ck))  # nothing new: no change
    assert bag(jobs.clean_part(spark, base)) == bag(cleaning.clean_trips(rides))
    assert jobs.rejected_part(spark, base).count() == cleaning.rejected_trips(rides).count()


def test_running_counts_include_late_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rides = read_table(spark, folder, "rides")
    landing, target, ck = (str(tmp_path / x) for x in ("landing", "counts", "ck"))
    late, early = rides.randomSplit([0.3, 0.7], seed=5)
    early.write.parquet(landing + "/a")
    jobs.finish(jobs.hourly_ride_stream(spark, landing + "/*", target, ck))
    late.write.parquet(landing + "/b")
    jobs.finish(jobs.hourly_ride_stream(spark, landing + "/*", target, ck))
    from pedalflow.functions.timefmt import hour_start
    want = (cleaning.clean_trips(rides).groupBy(hour_start("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides")))
    assert bag(jobs.latest_result(spark, target)) == bag(want)


def test_export_stream_loads_each_file_once(spark, tmp_path):
    landing, target, ck = (str(tmp_path / x) for x in ("landing", "raw", "ck"))
    os.makedirs(landing)
    header = ",".join(TRIP_COLUMNS)
    row = "{id},classic_bike,2024-01-01 09:00:00,2024-01-01 09:10:00,a,AB123,b,AB124,40.7,-74.0,40.7,-74.1,member"
    for k in range(3):  # invented export files for the test
        with open(os.path.join(landing, f"tripdata_2024010{k}.csv"), "w") as fh:
            fh.write("\n".join([header] + [row.format(id=f"{k}{i:015d}") for i in range(5)]))
        jobs.finish(jobs.ingest_export_stream(spark, landing, target, ck))
    jobs.finish(jobs.ingest_export_stream(spark, landing, target, ck))
    assert jobs.raw_trip_table(spark, target).count() == 15
    assert sorted(tuple(r) for r in jobs.loaded_files(spark, target).collect()) == [
        (f"tripdata_2024010{k}.csv", 5) for k in range(3)]


def test_a_replayed_batch_replaces_its_earlier_partial_output(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rides = read_table(spark, folder, "rides")
    landing, base, ck = (str(tmp_path / x) for x in ("landing", "status", "ck"))
    rides.write.parquet(landing + "/a")
    # leftovers of a first attempt at batch 0 that failed before its commit was recorded
    stale = cleaning.trips_with_status(rides.limit(5)).withColumn("status", F.lit("clean"))
    stale.write.partitionBy("status").parquet(base + "/batch_id=0")
    jobs.finish(jobs.clean_trip_stream(spark, landing + "/*", base, ck))
    assert bag(jobs.clean_part(spark, base)) == bag(cleaning.clean_trips(rides))
