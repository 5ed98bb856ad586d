"""Schema contracts: compare a table's columns and types with what a job needs.

Checking a contract touches only metadata, so it runs before any row work
and a failed contract stops a job before it writes anything.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.schemas import TRIP_COLUMNS, TRIP_POSITION_COLUMNS, TRIP_TIME_COLUMNS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Declared kinds and the Spark types each one accepts. Whole numbers widen to
# double; wall-clock times may arrive zoned, unzoned or as text to be parsed.
ACCEPTED = {
    "string": (T.StringType,),
    "double": (T.DoubleType,) + _INTEGRAL,
    "timestamp": (T.TimestampType, T.TimestampNTZType, T.StringType),
    "any": (T.DataType,),
}


@dataclass(frozen=True)
class Contract:
    name: str
    kinds: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.kinds)

    def with_columns(self, columns: Sequence[str]) -> "Contract":
        """The same contract over another list of names; unknown names accept any type."""
        return Contract(self.name, {c: self.kinds.get(c, "any") for c in columns})


TRIP_CONTRACT = Contract("trips", {
    c: "timestamp" if c in TRIP_TIME_COLUMNS else "double" if c in TRIP_POSITION_COLUMNS else "string"
    for c in TRIP_COLUMNS
})
WEATHER_CONTRACT = Contract("weather", {"name": "string", "temp": "double", "datetime": "timestamp"})


class ContractError(ValueError):
    def __init__(self, contract: Contract, problems: list[tuple[str, str]]):
        detail = ", ".join(f"{c}: {p}" for c, p in problems)
        super().__init__(f"{contract.name} contract broken: {detail}")
        self.problems = problems


def schema_problems(schema: T.StructType, contract: Contract) -> list[tuple[str, str]]:
    """``(column, problem)`` pairs; problem is ``missing``, ``extra`` or ``type``.

    Names compare case-sensitively and order is ignored.
    """
    present = {f.name: f.dataType for f in schema.fields}
    problems = [(c, "missing") for c in contract.columns if c not in present]
    problems += [(c, "extra") for c in present if c not in contract.kinds]
    for c, kind in contract.kinds.items():
        if c in present and not isinstance(present[c], ACCEPTED[kind]):
            problems.append((c, "type"))
    return problems


def schema_problems_frame(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    rows = schema_problems(df.schema, contract)
    return spark.createDataFrame(rows, "column string, problem string")


def require_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`ContractError`."""
    problems = schema_problems(df.schema, contract)
    if problems:
        raise ContractError(contract, problems)
    return df


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast accepted whole-number columns to double, keeping column order."""
    out = []
    for f in df.schema.fields:
        kind = contract.kinds.get(f.name)
        if kind == "double" and isinstance(f.dataType, _INTEGRAL):
            out.append(df[f.name].cast("double").alias(f.name))
        else:
            out.append(df[f.name])
    return df.select(*out)
