"""Named row rules as Spark column predicates.

A rule is a name plus a Boolean column that is never NULL: a NULL or NaN
input makes the rule fail, so every row lands on exactly one side of a
keep/reject split. All rules are built-in expressions, so a conjunction of
them stays inside whole-stage code generation and can reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .params import TripParams, WeatherParams
from .timefmt import as_column, as_wall_clock, strftime_to_spark, written_as

# Ride ids: one or more Unicode letters or digits, nothing else.
RIDE_ID_CHARS_PATTERN = r"\A[\p{L}\p{N}]+\z"
# Station ids: two ASCII capitals, three Unicode decimal digits, at most one final line feed.
STATION_ID_PATTERN = r"\A[A-Z]{2}\p{Nd}{3}\n?\z"


@dataclass(frozen=True)
class Rule:
    name: str
    ok: Column

    def __post_init__(self):
        object.__setattr__(self, "ok", F.coalesce(self.ok, F.lit(False)))


def all_of(preds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


# --- general predicates -----------------------------------------------------

def not_null_or_nan(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """No listed column is NULL and no floating column among them is NaN."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    preds = []
    for c in columns:
        preds.append(F.col(c).isNotNull())
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            preds.append(~F.isnan(F.col(c)))
    return all_of(preds)


def has_length(c: Column | str, n: int) -> Column:
    return F.length(as_column(c)) == F.lit(n)


def matches(c: Column | str, pattern: str) -> Column:
    return as_column(c).rlike(pattern)


def one_of(c: Column | str, values: Sequence[str]) -> Column:
    return as_column(c).isin(list(values))


def within(c: Column | str, lo: float, hi: float) -> Column:
    """Closed range; NaN and infinities outside the bounds fail."""
    return as_column(c).between(F.lit(float(lo)), F.lit(float(hi)))


def not_empty(c: Column | str) -> Column:
    return as_column(c) != F.lit("")


# --- trip rules ---------------------------------------------------------------

TRIP_RULE_NAMES = (
    "complete", "ride_id_length", "ride_id_chars", "bike_type", "trip_order",
    "station_names", "station_ids", "coordinates", "user_type",
)


def _time_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def coordinate_check(params: TripParams = TripParams(), legacy_axes: bool = False) -> Column:
    """Both endpoints inside the latitude and longitude bounds.

    ``legacy_axes=True`` reproduces the historic check that bounded the start
    longitude by the latitude limits and the end latitude by the longitude
    limits.
    """
    lat = (params.min_latitude, params.max_latitude)
    lng = (params.min_longitude, params.max_longitude)
    if legacy_axes:
        return (within("start_lat", *lat) & within("start_lng", *lat)
                & within("end_lat", *lng) & within("end_lng", *lng))
    return (within("start_lat", *lat) & within("end_lat", *lat)
            & within("start_lng", *lng) & within("end_lng", *lng))


def trip_rules(df: DataFrame, params: TripParams = TripParams(), legacy_axes: bool = False) -> list[Rule]:
    """The trip rules in report order. Text times add a ``timestamps`` rule."""
    types = _time_types(df)
    texts = any(isinstance(types[c], T.StringType) for c in ("started_at", "ended_at"))
    pattern = strftime_to_spark(params.expected_datetime_format) if texts else ""
    start = as_wall_clock("started_at", types["started_at"], pattern)
    end = as_wall_clock("ended_at", types["ended_at"], pattern)
    present = [c for c in params.columns if c in types]
    rules = [
        Rule("complete", not_null_or_nan(df, present)),
        Rule("ride_id_length", has_length("ride_id", params.expected_ride_id_length)),
        Rule("ride_id_chars", matches("ride_id", RIDE_ID_CHARS_PATTERN)),
        Rule("bike_type", one_of("rideable_type", params.valid_bike_types)),
    ]
    if texts:
        rules.append(Rule("timestamps", start.isNotNull() & end.isNotNull()))
    rules += [
        Rule("trip_order", start < end),
        Rule("station_names", not_empty("start_station_name") & not_empty("end_station_name")),
        Rule("station_ids", matches("start_station_id", STATION_ID_PATTERN)
             & matches("end_station_id", STATION_ID_PATTERN)),
        Rule("coordinates", coordinate_check(params, legacy_axes)),
        Rule("user_type", one_of("member_casual", params.valid_user_types)),
    ]
    return rules


# --- weather rules ----------------------------------------------------------

WEATHER_RULE_NAMES = ("complete", "temperature", "city", "timestamp")


def weather_rules(df: DataFrame, params: WeatherParams = WeatherParams()) -> list[Rule]:
    types = _time_types(df)
    dt_type = types["datetime"]
    if isinstance(dt_type, T.StringType):
        time_ok = written_as("datetime", params.expected_date_time_format)
    else:
        time_ok = F.col("datetime").isNotNull()
    present = [c for c in params.columns if c in types]
    return [
        Rule("complete", not_null_or_nan(df, present)),
        Rule("temperature", within("temp", params.min_temp, params.max_temp)),
        Rule("city", one_of("name", params.city_names)),
        Rule("timestamp", time_ok),
    ]
