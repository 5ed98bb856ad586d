"""Structured Streaming versions of the ingest, clean, enrich and count jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are exactly-once: file sinks record their
commits, and ``foreachBatch`` writers replace the folder of their batch id,
so a batch replayed after a failure overwrites its own earlier attempt.
Running counts keep one state row per key and no watermark, so late trips
are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.schemas import TRIP_SCHEMA
from ..functions.timefmt import hour_start
from ..operators import cleaning, enrich
from ..sources import csv_tables, exports
from ..sources.tables import save, save_and_reload


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 second")


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop; re-raise its error."""
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()


# --- export files -------------------------------------------------------------------

def _ingest_batch(target: str):
    """Write a batch's trip rows, and how many each of its files gave, to folders of their own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = csv_tables.lines_with_numbers(batch)
        rows = save_and_reload(exports.trip_rows(lines, keep_file=True).drop("line_no"),
                               f"{_rows(target)}/batch_id={batch_id}", "overwrite")
        loaded = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
        files = exports.header_contract(lines).where("ok").select("file_name").join(loaded, "file_name", "left")
        save(files.fillna(0, "rows_loaded"), f"{_files(target)}/batch_id={batch_id}", "overwrite")
    return write


def _rows(target: str) -> str:
    return f"{target.rstrip('/')}/rows"


def _files(target: str) -> str:
    return f"{target.rstrip('/')}/files"


def ingest_export_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int = 1_000, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append the trip rows of export files landing in ``landing`` to the raw table ``target``.

    Each micro-batch reads whole new files, binds their lines by header name
    and writes them to the batch's own folder; the checkpoint records which
    files are done.
    """
    raw = (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
           .text(landing))
    stream = (raw.select(csv_tables.export_name(raw).alias("file_name"),
                      F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.col("value").alias("line")))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_ingest_batch(target))
    return _trigger(writer, available_now, processing_time).start()


def raw_trip_table(spark: SparkSession, target: str) -> DataFrame:
    """The raw trip rows written by :func:`ingest_export_stream` (provenance columns dropped)."""
    return spark.read.parquet(_rows(target)).drop("batch_id", "file_name")


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Each loaded file and its rows, files without a data line included."""
    return spark.read.parquet(_files(target)).select("file_name", "rows_loaded")


# --- trips --------------------------------------------------------------------------

def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _status_batch(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        status = cleaning.trips_with_status(batch)
        status = status.withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("rejected"))
        (status.write.mode("overwrite").partitionBy("status")
         .parquet(f"{base.rstrip('/')}/batch_id={batch_id}"))
    return write


def clean_trip_stream(spark: SparkSession, source: str, base: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Split arriving raw trips into clean rows and rejected rows with reasons, under ``base``."""
    writer = (trip_stream(spark, source, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(_status_batch(base)))
    return _trigger(writer, available_now, processing_time).start()


def clean_part(spark: SparkSession, base: str) -> DataFrame:
    return (spark.read.parquet(base).where(F.col("status") == "clean")
            .drop("batch_id", "status", "reasons"))


def rejected_part(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(base).where(F.col("status") == "rejected").drop("batch_id", "status")


def enrich_trip_stream(spark: SparkSession, source: str, weather: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean arriving trips and join them to a fixed clean weather table (stream-static join)."""
    trips = cleaning.clean_trips(trip_stream(spark, source, max_files_per_trigger))
    enriched = enrich.trips_with_weather(trips, weather)
    writer = (enriched.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, processing_time).start()


def _replace_table(target: str):
    """Keep the results of the two newest batches, so readers have a whole one while the next is written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        save(batch.withColumn("batch_id", F.lit(batch_id)), f"{target.rstrip('/')}/slot={batch_id % 2}", "overwrite")
    return write


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by a running-count query."""
    df = spark.read.parquet(target)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == newest).drop("batch_id", "slot")


def hourly_ride_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of clean trips per start hour; every batch writes the whole (small) result."""
    trips = cleaning.clean_trips(trip_stream(spark, source, max_files_per_trigger))
    counts = trips.groupBy(hour_start("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("rides"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_replace_table(target)))
    return _trigger(writer, available_now, processing_time).start()


def station_count_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running departures per start station of clean trips."""
    trips = cleaning.clean_trips(trip_stream(spark, source, max_files_per_trigger))
    counts = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("rides"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_replace_table(target)))
    return _trigger(writer, available_now, processing_time).start()
