"""Cleaning: keep rows that pass every rule, explain rows that do not.

All rules of a dataset are evaluated in one projection, so keeping,
rejecting and counting each take a single scan with no shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.params import TripParams, WeatherParams
from ..functions.rules import Rule, all_of, trip_rules, weather_rules
from ..functions.schemas import TRIP_COLUMNS
from ..functions.timefmt import as_wall_clock, strftime_to_spark
from .contracts import TRIP_CONTRACT, WEATHER_CONTRACT, conform, require_contract


def passes_all(rules: Sequence[Rule]) -> Column:
    return all_of([r.ok for r in rules])


def reasons(rules: Sequence[Rule]) -> Column:
    """Names of the broken rules, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(~r.ok, F.lit(r.name)) for r in rules]))


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.where(passes_all(rules))


def with_reasons(df: DataFrame, rules: Sequence[Rule], column: str = "reasons") -> DataFrame:
    return df.withColumn(column, reasons(rules))


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with the list of broken rule names."""
    return with_reasons(df, rules).where(F.size("reasons") > 0)


def violation_counts(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: rows breaking it and the input row count, in one pass."""
    aggs = [F.count_if(~r.ok).alias(f"_f{i}") for i, r in enumerate(rules)]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_f{i}").alias("failures"))
        for i, r in enumerate(rules)
    ])
    return totals.select(F.lit(dataset).alias("dataset"), F.inline(per_rule), "rows")


# --- trips --------------------------------------------------------------------

def trip_contract(params: TripParams = TripParams()):
    return TRIP_CONTRACT.with_columns(params.columns)


def clean_trips(df: DataFrame, params: TripParams = TripParams(), legacy_axes: bool = False) -> DataFrame:
    """Rows passing every trip rule, columns unchanged. Raises on a broken contract."""
    require_contract(df, trip_contract(params))
    df = conform(df, trip_contract(params))
    return keep_valid(df, trip_rules(df, params, legacy_axes))


def rejected_trips(df: DataFrame, params: TripParams = TripParams(), legacy_axes: bool = False) -> DataFrame:
    require_contract(df, trip_contract(params))
    df = conform(df, trip_contract(params))
    return rejected(df, trip_rules(df, params, legacy_axes))


def trips_with_status(df: DataFrame, params: TripParams = TripParams(), legacy_axes: bool = False) -> DataFrame:
    """Every row with its ``reasons``; an empty list marks a clean row."""
    require_contract(df, trip_contract(params))
    df = conform(df, trip_contract(params))
    return with_reasons(df, trip_rules(df, params, legacy_axes))


def trip_violation_counts(df: DataFrame, params: TripParams = TripParams()) -> DataFrame:
    require_contract(df, trip_contract(params))
    df = conform(df, trip_contract(params))
    return violation_counts(df, trip_rules(df, params), "trips")


def keep_trips_by(df: DataFrame, rule_name: str, params: TripParams = TripParams(),
                  legacy_axes: bool = False) -> DataFrame:
    """Rows passing one named trip rule (for checking a rule on its own)."""
    rules = {r.name: r for r in trip_rules(df, params, legacy_axes)}
    return df.where(rules[rule_name].ok)


def valid_times(df: DataFrame, params: TripParams = TripParams()) -> Column:
    """Both trip times present, and for text times, real times in the declared form."""
    pattern = strftime_to_spark(params.expected_datetime_format)
    types = {f.name: f.dataType for f in df.schema.fields}
    start = as_wall_clock("started_at", types["started_at"], pattern)
    end = as_wall_clock("ended_at", types["ended_at"], pattern)
    return F.coalesce(start.isNotNull() & end.isNotNull(), F.lit(False))


def parse_trip_times(df: DataFrame, params: TripParams = TripParams()) -> DataFrame:
    """Text times parsed to ``TIMESTAMP_NTZ`` in the declared form (NULL where they do not parse)."""
    pattern = strftime_to_spark(params.expected_datetime_format)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: as_wall_clock(c, types[c], pattern) for c in ("started_at", "ended_at")})


# --- weather ------------------------------------------------------------------

def weather_contract(params: WeatherParams = WeatherParams()):
    return WEATHER_CONTRACT.with_columns(params.columns)


def clean_weather(df: DataFrame, params: WeatherParams = WeatherParams(), carry: Sequence[str] = ()) -> DataFrame:
    """Readings passing every weather rule as ``(name, datetime, temp)`` with parsed times.

    Columns named in ``carry`` (such as a row position) are left out of the
    contract check and passed through after the three weather columns.
    """
    checked = df.drop(*carry)
    require_contract(checked, weather_contract(params))
    df = conform(df, weather_contract(params))
    pattern = strftime_to_spark(params.expected_date_time_format)
    types = {f.name: f.dataType for f in df.schema.fields}
    return keep_valid(df, weather_rules(checked, params)).select(
        "name", as_wall_clock("datetime", types["datetime"], pattern).alias("datetime"), "temp", *carry)


def rejected_weather(df: DataFrame, params: WeatherParams = WeatherParams()) -> DataFrame:
    require_contract(df, weather_contract(params))
    df = conform(df, weather_contract(params))
    return rejected(df, weather_rules(df, params)).select("name", "datetime", "temp", "reasons")


def weather_violation_counts(df: DataFrame, params: WeatherParams = WeatherParams()) -> DataFrame:
    require_contract(df, weather_contract(params))
    df = conform(df, weather_contract(params))
    return violation_counts(df, weather_rules(df, params), "weather")


def keep_weather_by(df: DataFrame, rule_name: str, params: WeatherParams = WeatherParams()) -> DataFrame:
    rules = {r.name: r for r in weather_rules(df, params)}
    return df.where(rules[rule_name].ok)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows with no NULL in ``columns`` and no NaN in their floating columns."""
    from ..functions.rules import not_null_or_nan
    return df.where(F.coalesce(not_null_or_nan(df, [c for c in columns if c in df.columns]), F.lit(False)))
