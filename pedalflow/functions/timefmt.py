"""Time helpers that do not depend on the session time zone.

Trip and weather times are local wall-clock values without an offset, so
they are kept as ``TIMESTAMP_NTZ``. Hour keys are rebuilt from the calendar
fields instead of ``date_trunc``, which would turn them into zoned values.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# strftime codes and the Spark datetime pattern letters they stand for.
STRFTIME_TO_SPARK = {
    "Y": "yyyy", "m": "MM", "d": "dd", "H": "HH", "M": "mm", "S": "ss",
    "y": "yy", "b": "MMM", "B": "MMMM", "a": "EEE", "A": "EEEE", "I": "hh",
    "p": "a", "j": "DDD", "f": "SSSSSS", "%": "%",
}
# Codes whose text a Spark pattern checks exactly.
EXACT_CODES = set("YmdHMS%")

WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def strftime_to_spark(fmt: str) -> str:
    """Translate a ``%``-code format such as ``%Y-%m-%dT%H:%M:%S`` into a Spark pattern.

    Literal text is quoted, so ``T`` becomes ``'T'``. Unknown codes raise.
    """
    out: list[str] = []
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(text if all(not ch.isalpha() for ch in text) else f"'{text}'")
            literal.clear()

    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code not in STRFTIME_TO_SPARK:
                raise ValueError(f"unsupported format code %{code} in {fmt!r}")
            if code == "%":
                literal.append("%")
            else:
                flush()
                out.append(STRFTIME_TO_SPARK[code])
            i += 2
        else:
            literal.append(ch)
            i += 1
    flush()
    return "".join(out)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(c: Column | str) -> Column:
    """The wall-clock hour a time falls in, as ``TIMESTAMP_NTZ``."""
    c = as_column(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def calendar_date(c: Column | str) -> Column:
    return F.to_date(as_column(c))


def weekday_label(c: Column | str) -> Column:
    """Three-letter English weekday name, independent of locale."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.dayofweek(as_column(c)))


def year_month(c: Column | str) -> Column:
    c = as_column(c)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    micros = micros_between(start, end)
    return (F.signum(micros) * F.floor(F.abs(micros) / 1_000_000)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock, whatever the session's zone does between them."""
    start, end = as_column(start), as_column(end)
    return F.datediff(end, start).cast("bigint") * 86_400_000_000 + _micros_of_day(end) - _micros_of_day(start)


def _micros_of_day(c: Column) -> Column:
    minutes = F.hour(c) * 60 + F.minute(c)
    return minutes.cast("bigint") * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def written_as(c: Column | str, fmt: str) -> Column:
    """True when the text is what the ``%``-code format ``fmt`` writes for some real time."""
    codes = set(re.findall("%(.)", fmt, re.DOTALL))
    if {"Y", "m", "d"} <= codes <= EXACT_CODES:
        return text_time_is_valid(c, strftime_to_spark(fmt))

    @F.pandas_udf("boolean")
    def written(texts: pd.Series) -> pd.Series:
        known = {text: _some_time_writes(text, fmt) for text in texts.dropna().unique()}
        return texts.map(known).astype("boolean")

    return written(as_column(c))


def _some_time_writes(text: str, fmt: str) -> bool:
    """Whether some local time, which has no zone to write, gives exactly ``text`` under ``fmt``."""
    fmt = re.sub("%([zZ%])", lambda code: "%%" if code[1] == "%" else "", fmt)
    try:
        found = datetime.strptime(text, fmt)
        if found.strftime(fmt) == text:
            return True
    except ValueError:
        return False
    # Weekdays and week numbers don't settle a date by themselves: look for a day that fits. Without a
    # year, the calendar repeats after 28 years.
    years = [found.year] if re.search("%[YyGcxD]", fmt) else range(2000, 2028)
    days = (datetime(year, 1, 1) + timedelta(days=n) for year in years for n in range(-3, 369))
    return any(datetime.combine(day, found.time()).strftime(fmt) == text for day in days)


def text_time_is_valid(c: Column | str, pattern: str) -> Column:
    """True when the text is a real calendar time written exactly in ``pattern``."""
    return F.try_to_timestamp(as_column(c), F.lit(pattern)).isNotNull()


def parse_wall_clock(c: Column | str, pattern: str) -> Column:
    """Parse text in ``pattern`` to ``TIMESTAMP_NTZ``; NULL where it does not parse."""
    c = as_column(c)
    return F.when(text_time_is_valid(c, pattern), F.to_timestamp_ntz(c, F.lit(pattern)))


def as_wall_clock(c: Column | str, data_type: T.DataType, pattern: str) -> Column:
    """A time column as ``TIMESTAMP_NTZ``, whether it arrives typed or as text."""
    c = as_column(c)
    if isinstance(data_type, T.StringType):
        return parse_wall_clock(c, pattern)
    if isinstance(data_type, T.TimestampNTZType):
        return c
    return c.cast(T.TimestampNTZType())
