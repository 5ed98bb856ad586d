"""Loading and storage jobs: export files, CSV ingest, JDBC, save modes, merges, full batch run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import Rule, all_of, trip_rules
from ..functions.timefmt import calendar_date, hour_start
from ..operators import cleaning, enrich
from ..operators.contracts import Contract, conform, require_contract
from ..session import fresh_dir
from ..sources import csv_tables, exports, sinks
from ..sources.stores import Catalog, Database, Folder, Store
from ..sources.tables import (read_table, read_table_in_order, register_views, save, save_and_reload,
                              with_position, with_split_location)
from .quality import clean_trips_frame, clean_weather_frame, raw_trips, raw_weather


# --- export lines ----------------------------------------------------------------

def export_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw lines of the trip export files."""
    return read_table(spark, tables, "ride_csv_lines").select("file_name", "line_no", "line")


def csv_header_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Each export file's header against the 13 trip names."""
    return exports.header_contract(export_lines(spark, tables))


def csv_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of good-header export files that are blank or have the wrong number of fields."""
    return exports.malformed_lines(export_lines(spark, tables))


def late_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that arrive in a later export file than trips that started after them."""
    return exports.late_rows(exports.trip_rows(export_lines(spark, tables), keep_file=True))


def trip_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What became of the lines of each export file: malformed, rejected, clean, and clean without weather.

    Files with a bad header are not read further and have NULL counts.
    """
    lines = export_lines(spark, tables)
    files = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") != 1).alias("lines"))
    files = files.join(exports.header_contract(lines).select("file_name", F.col("ok").alias("header_ok")), "file_name", "left")
    malformed = exports.malformed_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed"))
    trips = exports.trip_rows(lines, keep_file=True).drop("line_no")
    passes = all_of([rule.ok for rule in trip_rules(trips.drop("file_name"))])
    trips = cleaning.parse_trip_times(trips.withColumn("clean", passes)).select("file_name", "clean", "started_at", "ended_at")
    hours = enrich.weather_hours(clean_weather_frame(spark, tables))
    for column in ("started_at", "ended_at"):
        known = hours.select(F.col("_hour").alias(f"{column}_hour"))
        trips = trips.join(known, hour_start(column) == F.col(f"{column}_hour"), "left")
    lost = F.col("started_at_hour").isNull() | F.col("ended_at_hour").isNull()
    counts = trips.groupBy("file_name").agg(
        F.count_if(~F.col("clean")).alias("rejected"), F.count_if("clean").alias("clean"),
        F.count_if(F.col("clean") & lost).alias("no_weather"))
    joined = files.join(malformed, "file_name", "left").join(counts, "file_name", "left")
    ok = F.coalesce("header_ok", F.lit(False))
    return joined.select("file_name", ok.alias("header_ok"), "lines", *(
        F.when(ok, F.coalesce(c, F.lit(0))).alias(c) for c in ("malformed", "rejected", "clean", "no_weather")))


@dataclass
class IngestResult:
    rows: DataFrame
    rejected_files: DataFrame


def ingest_trip_files(spark: SparkSession, source: str, target: str, mode: str = "error") -> IngestResult:
    """Land export files under ``source`` as the raw trip table at ``target``.

    Files whose header is not the 13 trip names are left out and reported.
    The default mode refuses to replace an existing target.
    """
    lines = csv_tables.read_lines(spark, source)
    rejected_files = exports.header_contract(lines).where(~F.col("ok"))
    save(exports.trip_rows(lines), target, mode)
    return IngestResult(spark.read.parquet(target), rejected_files)


def read_weather_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A provider weather CSV with a header, bound by header name; text stays as written."""
    raw = csv_tables.read_csv_table(spark, path, "name string, datetime string, temp string")
    return raw.select("name", "datetime", F.col("temp").try_cast("double").alias("temp"))


def write_weather_csv(df: DataFrame, path: str) -> None:
    """Weather rows as one CSV file with header ``name,datetime,temp``; NULL as an empty field."""
    (df.select("name", "datetime", "temp").coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("escape", '"').mode("error").csv(path))


def ingest_weather_file(spark: SparkSession, source: str, target: str, mode: str = "error") -> DataFrame:
    """Land a weather CSV file as a table at ``target``."""
    return save_and_reload(read_weather_csv(spark, source), target, mode)


# --- JDBC ------------------------------------------------------------------------------

def jdbc_roundtrip_frame(df: DataFrame, url: str, table: str, partition_column: str = "started_at",
                         num_partitions: int = 4) -> DataFrame:
    """Write ``df`` to a new database table and read it back in parallel time-range reads."""
    sinks.write_jdbc(df, url, table, "error")
    bounds = df.agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")).first()
    spark = df.sparkSession
    predicates = None
    if bounds["lo"] is not None and bounds["hi"] > bounds["lo"]:
        predicates = sinks.time_range_predicates(partition_column, bounds["lo"], bounds["hi"], num_partitions)
    return sinks.read_jdbc(spark, url, table, predicates).select(*df.columns)


def jdbc_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips through an embedded in-memory database that only this process sees."""
    clean = save_and_reload(clean_trips_frame(spark, tables), fresh_dir(spark, "clean_trips"))
    url = f"jdbc:derby:memory:pedalflow_{uuid.uuid4().hex[:10]};create=true"
    return jdbc_roundtrip_frame(clean, url, "CLEAN_TRIPS")


# --- save modes, partitions, merges ----------------------------------------------

def sink_save_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows left after saving clean trips twice under each save mode."""
    clean = save_and_reload(clean_trips_frame(spark, tables), fresh_dir(spark, "clean_trips"))
    return sinks.save_mode_outcomes(clean, fresh_dir(spark, "save_modes"))


def partitioned_clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips written by start date in two batches, each replacing only the dates it contains."""
    clean = save_and_reload(clean_trips_frame(spark, tables), fresh_dir(spark, "clean_trips"))
    dated = clean.withColumn("ride_date", calendar_date("started_at"))
    early = dated.where(F.dayofmonth("ride_date") <= 15)
    late = dated.where(F.dayofmonth("ride_date") > 15)
    path = fresh_dir(spark, "trips_by_date")
    for batch in (early, late):
        sinks.write_date_partitions(batch, path, "ride_date")
    return (spark.read.parquet(path).groupBy("ride_date").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("ride_date"))


def _halves(df_in_order: DataFrame) -> tuple[DataFrame, DataFrame]:
    n = df_in_order.count()
    first = df_in_order.where(F.col("_order") < n // 2).drop("_order")
    second = df_in_order.where(F.col("_order") >= n // 2).drop("_order")
    return first, second


def upsert_enriched_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched trips of the first half of rides as the target, then the second half merged by ride id."""
    weather = save_and_reload(clean_weather_frame(spark, tables), fresh_dir(spark, "clean_weather"))
    first, second = _halves(read_table_in_order(spark, tables, "rides"))
    target_path = fresh_dir(spark, "enriched_v1")
    save(enrich.trips_with_weather(cleaning.clean_trips(first), weather), target_path)
    updates = save_and_reload(enrich.trips_with_weather(cleaning.clean_trips(second), weather),
                              fresh_dir(spark, "enriched_updates"))
    merged = sinks.merge_replacing_keys(spark.read.parquet(target_path), updates, "ride_id")
    return save_and_reload(merged, fresh_dir(spark, "enriched_v2"))


def weather_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Clean weather split in table order; the later half's last reading per city and time wins."""
    located = with_split_location(read_table(spark, tables, "weather_hourly"))
    clean = with_position(cleaning.clean_weather(located, carry=["_file", "_block"]), "_pos")
    n = clean.count()
    keys = ["name", "datetime"]
    target = sinks.last_per_key(clean.where(F.col("_pos") < n // 2), keys, "_pos")
    target_path = fresh_dir(spark, "weather_v1")
    save(target, target_path)
    updates = sinks.last_per_key(clean.where(F.col("_pos") >= n // 2), keys, "_pos")
    merged = sinks.merge_replacing_keys(spark.read.parquet(target_path), updates, keys)
    return save_and_reload(merged, fresh_dir(spark, "weather_v2")).select("name", "datetime", "temp")


# --- whole jobs -------------------------------------------------------------------------

def clean_and_save(df: DataFrame, contract: Contract, rules: Sequence[Rule], path: str,
                   mode: str = "error") -> DataFrame:
    """Check ``contract``, keep rows passing every named rule, save them and return the saved table."""
    require_contract(df, contract)
    df = conform(df, contract)
    return save_and_reload(cleaning.keep_valid(df, rules), path, mode)


def clean_table(spark: SparkSession, tables: str) -> DataFrame:
    """The general cleaner applied to the trips with the trip contract and rules."""
    from ..operators.contracts import TRIP_CONTRACT
    rides = raw_trips(spark, tables)
    return clean_and_save(rides, TRIP_CONTRACT, trip_rules(rides), fresh_dir(spark, "clean_table"))


def run_sql_file(spark: SparkSession, views: Mapping[str, DataFrame], path: str, store: Store, table: str,
                 mode: str = "error") -> DataFrame:
    """Register ``views``, run the one SQL statement in the file at ``path`` and save its result as ``table``."""
    register_views(spark, views)
    return store.save(spark.sql(Path(path).read_text(encoding="utf-8")), table, mode)


def packaged_sql(name: str) -> str:
    """The path of a SQL file shipped with the package."""
    return str(Path(__file__).parent / "sql" / name)


def sql_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Temperatures at each station's departures, by a SQL file over the enriched trips, as a named table."""
    views = {"trips_enriched": enrich.trips_with_weather(clean_trips_frame(spark, tables), clean_weather_frame(spark, tables))}
    name = f"station_temperatures_{uuid.uuid4().hex[:10]}"
    return run_sql_file(spark, views, packaged_sql("station_temperatures.sql"), Catalog(), name)


def run_batch(trips: DataFrame, weather: DataFrame, store: Store, mode: str = "error",
              statement: str | None = None, enriched: str = "enriched_trips") -> DataFrame:
    """Land raw trips and weather, clean both and enrich, each stage from the tables of the one before.

    Five tables are written to ``store``; the last, named ``enriched``, is
    returned. Text times of trips are parsed, and trips whose times are not
    real go. ``statement`` is the path of the enriching SQL file, which sees
    ``trips_clean`` and ``weather_clean``. A failed stage raises and later
    stages do not run.
    """
    trips = store.save(trips, "raw_trips", mode)
    weather = store.save(weather, "raw_weather", mode)
    trips = store.save(cleaning.parse_trip_times(cleaning.clean_trips(trips)), "clean_trips", mode)
    weather = store.save(cleaning.clean_weather(weather), "clean_weather", mode)
    if statement is None:
        return store.save(enrich.trips_with_weather(trips, weather), enriched, mode)
    views = {"trips_clean": trips, "weather_clean": weather}
    return run_sql_file(trips.sparkSession, views, statement, store, enriched, mode)


def etl_full_run(spark: SparkSession, tables: str, mode: str = "error", out: str | None = None) -> DataFrame:
    """The whole batch over the landed raw tables, written as Parquet; returns the enriched trips."""
    return run_batch(raw_trips(spark, tables), raw_weather(spark, tables), Folder(out or fresh_dir(spark, "etl")), mode)


def database_etl_run(spark: SparkSession, tables: str) -> DataFrame:
    """The whole batch from export-file lines and weather through an in-memory database that only this process sees."""
    database = Database(f"jdbc:derby:memory:pedalflow_{uuid.uuid4().hex[:10]};create=true")
    return run_batch(exports.trip_rows(export_lines(spark, tables)), raw_weather(spark, tables), database,
                     statement=packaged_sql("enrich_trips.sql"))
