"""Data-quality jobs over a folder of raw tables (``rides``, ``weather_hourly``, ``param_sets``).

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs whose purpose is a written table write it under the shared
work folder (``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.params import ParamError, document_problem, params_from_json
from ..functions.rules import all_of, trip_rules, weather_rules
from ..operators import cleaning, profile
from ..operators.contracts import TRIP_CONTRACT, WEATHER_CONTRACT, schema_problems
from ..session import fresh_dir
from ..sources.tables import read_table, save, save_and_reload


def raw_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trip table ``rides``."""
    return read_table(spark, tables, "rides")


def raw_weather(spark: SparkSession, tables: str) -> DataFrame:
    """The raw weather table ``weather_hourly``."""
    return read_table(spark, tables, "weather_hourly")


def clean_trips_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips as a lazy DataFrame (no table written)."""
    return cleaning.clean_trips(raw_trips(spark, tables))


def clean_weather_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Clean weather as a lazy DataFrame (no table written)."""
    return cleaning.clean_weather(raw_weather(spark, tables))


# --- contract and cleaning jobs ---------------------------------------------------

def clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Check the trip contract, keep rows passing every trip rule, write the clean table."""
    return save_and_reload(clean_trips_frame(spark, tables), fresh_dir(spark, "clean_trips"))


def clean_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Check the weather contract, keep valid readings with parsed times, write the clean table."""
    return save_and_reload(clean_weather_frame(spark, tables), fresh_dir(spark, "clean_weather"))


def schema_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Every contract problem of ``rides`` (trip contract) and ``weather_hourly`` (weather contract)."""
    rows = (schema_problems(raw_trips(spark, tables).schema, TRIP_CONTRACT)
            + schema_problems(raw_weather(spark, tables).schema, WEATHER_CONTRACT))
    return spark.createDataFrame(rows, "column string, problem string")


def rejected_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips breaking at least one rule, with the names of every rule they break."""
    return cleaning.rejected_trips(raw_trips(spark, tables))


def rejected_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Raw weather readings breaking at least one rule, with the broken rule names."""
    return cleaning.rejected_weather(raw_weather(spark, tables))


def rule_violation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows breaking each trip and weather rule, with the input row counts."""
    return (cleaning.trip_violation_counts(raw_trips(spark, tables))
            .unionByName(cleaning.weather_violation_counts(raw_weather(spark, tables))))


def quarantine_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Split raw trips into a clean table and a quarantine with reasons, in one pass.

    Both land in one folder partitioned by ``status`` (``clean`` or
    ``rejected``), so the input is scanned and written once.
    """
    base = fresh_dir(spark, "quarantine_trips")
    status = cleaning.trips_with_status(raw_trips(spark, tables))
    status = status.withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("rejected"))
    save(status, base, partition_by=["status"])
    return quarantine_part(spark, base, status.schema, "rejected")


def quarantine_part(spark: SparkSession, base: str, schema: T.StructType, status: str) -> DataFrame:
    """The ``clean`` or ``rejected`` part of a table written by :func:`quarantine_trips`; either may be empty."""
    return spark.read.schema(schema).parquet(base).where(F.col("status") == status).drop("status")


# --- single-rule filters ----------------------------------------------------------

def _keep_trips(spark, tables, rule, legacy_axes=False):
    return cleaning.keep_trips_by(raw_trips(spark, tables), rule, legacy_axes=legacy_axes)


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips with no NULL column and no NaN position."""
    return _keep_trips(spark, tables, "complete")


def valid_ride_id_length(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips whose ride id has exactly 16 characters."""
    return _keep_trips(spark, tables, "ride_id_length")


def valid_ride_id_chars(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips whose ride id is only Unicode letters or digits."""
    return _keep_trips(spark, tables, "ride_id_chars")


def valid_bike_type(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips with a known bike type."""
    return _keep_trips(spark, tables, "bike_type")


def valid_trip_order(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips that start strictly before they end."""
    return _keep_trips(spark, tables, "trip_order")


def valid_station_names(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips whose start and end station names are not empty."""
    return _keep_trips(spark, tables, "station_names")


def valid_station_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips whose station ids are two capitals and three digits."""
    return _keep_trips(spark, tables, "station_ids")


def valid_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips whose latitudes lie in [-90, 90] and longitudes in [-180, 180]."""
    return _keep_trips(spark, tables, "coordinates")


def valid_coordinates_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips by the historic check that swapped the start longitude and end latitude bounds."""
    return _keep_trips(spark, tables, "coordinates", legacy_axes=True)


def valid_user_type(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips ridden by a member or a casual rider."""
    return _keep_trips(spark, tables, "user_type")


def valid_trip_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Trips whose two times are valid: typed times must be present, text must parse."""
    df = raw_trips(spark, tables)
    return df.where(cleaning.valid_times(df))


def valid_city(spark: SparkSession, tables: str) -> DataFrame:
    """Raw weather readings of an allowed city (by default nyc)."""
    return cleaning.keep_weather_by(raw_weather(spark, tables), "city")


def valid_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Raw weather readings between -148 and 212 Fahrenheit."""
    return cleaning.keep_weather_by(raw_weather(spark, tables), "temperature")


def valid_weather_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Raw weather readings whose time text is a real time in the declared form."""
    return cleaning.keep_weather_by(raw_weather(spark, tables), "timestamp")


# --- rule parameters ----------------------------------------------------------------

def param_set_status(param_sets: DataFrame) -> DataFrame:
    """``(set_id, dataset, usable, reason)`` for each parameter document.

    A body is usable when it is one JSON object whose keys are all known for
    its dataset; reason is ``parse`` or ``unknown_key`` otherwise.
    """
    @F.pandas_udf("string")
    def problem(dataset: pd.Series, body: pd.Series) -> pd.Series:
        return pd.Series([document_problem(d, b) for d, b in zip(dataset, body)], dtype=object)

    return (param_sets.select("set_id", "dataset", problem("dataset", "body").alias("reason"))
            .select("set_id", "dataset", F.col("reason").isNull().alias("usable"), "reason"))


def param_set_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each rule-parameter document can be used, and why not."""
    return param_set_status(read_table(spark, tables, "param_sets"))


#: Parameter sets that one scan of a table counts together.
SETS_PER_SCAN = 25


def usable_param_sets(param_sets: DataFrame, dataset: str) -> Iterator[tuple[int, object | None]]:
    """Usable documents of a dataset as ``(set_id, params)``; None for a value of another kind than its default."""
    usable = param_set_status(param_sets).where("usable").select("set_id")
    rows = param_sets.where(F.col("dataset") == dataset).join(usable, "set_id").orderBy("set_id")
    for row in rows.select("set_id", "body").toLocalIterator():
        try:
            yield row["set_id"], params_from_json(dataset, row["body"])
        except ParamError:
            yield row["set_id"], None


def _kept_counts(df: DataFrame, dataset: str, sets: list, rules_for) -> DataFrame:
    """kept and rejected rows of each set in one scan: one conditional count per set."""
    def kept(params):
        if params is None or set(params.columns) != set(df.columns):
            return F.lit(0).cast("bigint")  # a broken contract keeps nothing
        return F.count_if(all_of([r.ok for r in rules_for(df, params)]))

    totals = df.agg(F.count(F.lit(1)).alias("_n"), *(kept(params).alias(f"_k{i}") for i, (_, params) in enumerate(sets)))
    per_set = F.array(*(F.struct(F.lit(set_id).cast("bigint").alias("set_id"), F.col(f"_k{i}").alias("kept"))
                        for i, (set_id, _) in enumerate(sets)))
    return (totals.select("_n", F.inline(per_set))
            .select("set_id", F.lit(dataset).alias("dataset"), "kept", (F.col("_n") - F.col("kept")).alias("rejected")))


def clean_custom_params(spark: SparkSession, tables: str) -> DataFrame:
    """Rows kept and rejected by trip or weather cleaning under each usable parameter set.

    A set with other columns than the table's, or with a value of another kind
    than its default, keeps nothing.
    """
    param_sets = read_table(spark, tables, "param_sets")
    parts = [spark.createDataFrame([], "set_id bigint, dataset string, kept bigint, rejected bigint")]
    for dataset, df, rules_for in (("trips", raw_trips(spark, tables), trip_rules),
                                   ("weather", raw_weather(spark, tables), weather_rules)):
        sets = list(usable_param_sets(param_sets, dataset))
        parts += [_kept_counts(df, dataset, sets[i:i + SETS_PER_SCAN], rules_for)
                  for i in range(0, len(sets), SETS_PER_SCAN)]
    return reduce(DataFrame.unionByName, parts)


# --- profiles -------------------------------------------------------------------------

def distinct_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips with exact repeats collapsed."""
    return raw_trips(spark, tables).distinct()


def duplicate_ride_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ride ids occurring in more than one raw row, with their row and version counts."""
    return profile.duplicate_keys(raw_trips(spark, tables), "ride_id")


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw trip column: NULLs, NaNs, empty strings and exact distinct values."""
    return profile.null_profile(raw_trips(spark, tables))


def distinct_ride_ids_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct ride ids among raw and among clean trips."""
    raw = raw_trips(spark, tables)
    return profile.approx_distinct(raw, cleaning.clean_trips(raw), "ride_id")
