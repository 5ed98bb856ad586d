"""Immutable rule parameters for trip and weather cleaning.

Overrides arrive as JSON objects. Keys must be known for the dataset; keys
may be left out, in which case the default stays.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields, replace

from .schemas import TRIP_COLUMNS, WEATHER_COLUMNS


@dataclass(frozen=True)
class TripParams:
    """Limits of a valid trip row."""

    columns: tuple[str, ...] = TRIP_COLUMNS
    expected_ride_id_length: int = 16
    min_latitude: float = -90.0
    max_latitude: float = 90.0
    min_longitude: float = -180.0
    max_longitude: float = 180.0
    valid_bike_types: tuple[str, ...] = ("classic_bike", "electric_bike", "docked_bike")
    expected_datetime_format: str = "%Y-%m-%d %H:%M:%S"
    valid_user_types: tuple[str, ...] = ("member", "casual")


@dataclass(frozen=True)
class WeatherParams:
    """Limits of a valid weather reading."""

    columns: tuple[str, ...] = WEATHER_COLUMNS
    expected_date_time_format: str = "%Y-%m-%dT%H:%M:%S"
    city_names: tuple[str, ...] = ("nyc",)
    min_temp: float = -148.0
    max_temp: float = 212.0


PARAM_CLASSES = {"trips": TripParams, "weather": WeatherParams}


def known_keys(dataset: str) -> tuple[str, ...]:
    cls = PARAM_CLASSES.get(dataset)
    return tuple(f.name for f in fields(cls)) if cls else ()


class ParamError(ValueError):
    """A parameter document that cannot be used; ``reason`` is parse or unknown_key."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def _coerce(value, default):
    if isinstance(default, tuple):
        if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
            raise ParamError("parse", f"expected a list of strings, got {value!r}")
        return tuple(value)
    if isinstance(default, bool) or value is None:
        raise ParamError("parse", f"unexpected value {value!r}")
    if isinstance(default, int):
        if isinstance(value, bool) or not isinstance(value, (int, float)) or int(value) != value:
            raise ParamError("parse", f"expected a whole number, got {value!r}")
        return int(value)
    if isinstance(default, float):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise ParamError("parse", f"expected a number, got {value!r}")
        return float(value)
    if not isinstance(value, str):
        raise ParamError("parse", f"expected text, got {value!r}")
    return value


def _not_json(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def _document(dataset: str | None, body: str | None) -> dict:
    """The JSON object in ``body``, if all its keys are known for ``dataset``."""
    try:
        doc = json.loads(body or "", parse_constant=_not_json)
    except ValueError as exc:
        raise ParamError("parse", f"not JSON: {exc}") from exc
    if not isinstance(doc, dict):
        raise ParamError("parse", "the body is not a JSON object")
    unknown = sorted(set(doc) - set(known_keys(dataset)))
    if unknown:
        raise ParamError("unknown_key", f"unknown keys for {dataset}: {unknown}")
    return doc


def document_problem(dataset: str | None, body: str | None) -> str | None:
    """Why a parameter document can't be used: ``parse``, ``unknown_key`` or None."""
    try:
        _document(dataset, body)
    except ParamError as exc:
        return exc.reason
    return None


def params_from_json(dataset: str, body: str | None):
    """Defaults of ``dataset`` with the overrides in ``body`` applied."""
    cls = PARAM_CLASSES.get(dataset)
    if cls is None:
        raise ParamError("unknown_key", f"unknown dataset {dataset!r}")
    doc, defaults = _document(dataset, body), cls()
    return replace(defaults, **{k: _coerce(v, getattr(defaults, k)) for k, v in doc.items()})
